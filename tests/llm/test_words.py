import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.llm.words import (
    HASH_BASE,
    tokenize_without_punctuation,
    rolling_hashes,
    tokenize_on_whitespace,
)
from tests.llm.corpora import split_lowercase_words

TEXTS = st.lists(st.none() | st.text(st.sampled_from("aZé \t\n\x00\x1c "), max_size=40))


def group_words_by_text(words):
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_reference_regex_and_map_one_to_one_to_hashes(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert group_words_by_text(words) == [split_lowercase_words(text) for text in texts]
    pairs = set(zip(words.spellings().to_pylist(), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_word_hashes_depend_on_chunk_order():
    texts = pa.array(
        ["xxxxxxxxaaaaaaaabbbbbbbb xxxxxxxxbbbbbbbbaaaaaaaa aaaaaaaaxxxxxxxxbbbbbbbb"]
    )
    assert len(set(tokenize_on_whitespace(texts).hashes())) == 3


def test_tokenizer_lowercases_and_strips_punctuation():
    texts = pa.array(["«Été», ¿QUÉ?—“no” 42", None, "end"])
    assert group_words_by_text(tokenize_without_punctuation(texts)) == [
        ["été", "qué", "no", "42"],
        [],
        ["end"],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 12))
def test_rolling_hashes_match_polynomial_hash(tokens, width):
    windows = [
        tokens[start : start + width] for start in range(len(tokens) - width + 1)
    ]
    expected = [
        sum(x * int(HASH_BASE) ** n for n, x in enumerate(w[::-1])) % 2**64
        for w in windows
    ]
    assert rolling_hashes(np.array(tokens, np.uint64), width).tolist() == expected
