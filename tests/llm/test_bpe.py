import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull, when
from tokenizers import Tokenizer, models, pre_tokenizers

from ladle.llm import bpe, jobs
from ladle.llm.token_counts import context_limits, length_histogram
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, create_df
from tests.support import collect_tuples

EDGE_CASE_CHARS = list("aB1 .'\n\t\"/<|>≠́  \x85\x1cΣİ한가😀")
EDGE_CASE_CHARS += [
    "'s",
    "'LL",
    "  ",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=4), max_size=25
).map("".join)
SIZES = st.integers(1, 20)


@pytest.fixture(scope="module")
def both(tokenizer_file):
    return bpe.BytePairCodec(tokenizer_file), Tokenizer.from_file(tokenizer_file)


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference(codec, reference, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    ids_per_text = [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    actual = list(zip(ids_per_text, codec.decode_all(ids, offsets).to_pylist()))
    assert actual == [reference_round_trip(reference, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encode_and_decode_match_reference(both, texts):
    assert_matches_reference(*both, texts)


def test_trailing_whitespace_is_independent_of_next_text(both):
    assert_matches_reference(*both, ["end\n\n", "next", "", "\n\n\n\n", None, "last"])


def test_words_spanning_multiple_windows_match_reference(both):
    rng = random.Random(0)
    size = 3 * both[0].transducer.window
    alphabets = "a", "ha", "etaoinshr", "=-*", "é漢"
    assert_matches_reference(
        *both, ["".join(rng.choices(letters, k=size)) for letters in alphabets]
    )


@settings(deadline=None, max_examples=200)
@given(
    text=TEXTS | st.text("aZ7'sяか\u3099漢가\u11a8。，\u3000\xa0=\u0338 ", max_size=60),
    size=SIZES,
)
def test_encode_stream_is_independent_of_chunk_size(both, text, size):
    codec, reference = both
    stream = codec.encode_stream(
        text[start : start + size] for start in range(0, len(text), size)
    )
    assert (
        np.concatenate(list(stream)).tolist()
        == reference_round_trip(reference, text)[0]
    )


def test_encode_stream_yields_incrementally_without_spaces(both):
    chunks = iter(["漢字かな。a1+b2<|endoftext|>"] * 100)
    assert len(next(both[0].encode_stream(chunks))) > 0 and len(list(chunks)) >= 98


def test_long_text_without_spaces_matches_reference(both):
    rng = random.Random(0)
    alphabets = ([*"abXY019+=", "<|endoftext|>"], "漢字かな交じり文。、")
    assert_matches_reference(
        *both, ["".join(rng.choices(letters, k=70_000)) for letters in alphabets]
    )


def test_lookahead_bound_covers_merge_chain():
    # Merging "de" determines whether "cd" merges, which in turn affects "bc" and then "ab".
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert bpe.compute_lookahead_bound(chain) == 4
    assert bpe.compute_lookahead_bound(chain[::-1]) == 1


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_at_minimum_window_size(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: rng.choice([3, 6, 20])], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab_tokens = sorted({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
    vocab = {token: token_id for token_id, token in enumerate(vocab_tokens)}
    transducer = bpe.Transducer(vocab, merges, "")
    transducer.window = transducer.lookahead + max(map(len, tokens))
    word = "".join(rng.choices("abc", k=600))
    ids, _ = transducer.transduce(
        np.frombuffer(word.encode(), np.uint8), np.array([0, 600])
    )
    assert ids.tolist() == [
        token.id for token in models.BPE(vocab, merges).tokenize(word)
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000), max_size=30))
def test_incremental_decode_matches_reference(both, ids):
    codec, reference = both
    text = "".join(codec.decode(np.array([token_id]) for token_id in ids))
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_file(tokenizer_file, tmp_path):
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file) | {"normalizer": {"type": "Strip"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        bpe.BytePairCodec(tmp_path / "other.json")


def test_column_functions_match_reference(spark, both):
    codec, reference = both
    docs_df = create_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "ids", bpe.encode("text", codec)
    )
    docs_df = docs_df.withColumn(
        "decoded", bpe.decode(when(isnotnull("text"), docs_df.ids), codec)
    )
    expected = {
        doc_id: reference_round_trip(reference, text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert collect_by_doc_id(docs_df, "ids", "decoded") == expected


def test_token_digests_match_reference(spark, sample_dir, sample_documents):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER)
    )
    expected = {}
    for doc_id, text in sample_documents:
        ids, decoded = reference_round_trip(reference, text)
        contents = np.array(ids, "<u4").tobytes(), decoded.encode()
        expected[doc_id] = len(ids), *(
            hashlib.sha256(content).hexdigest() for content in contents
        )
    result_df = jobs.token_digests(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_context_limits_match_brute_force(spark, both, sample_documents):
    codec, reference = both
    texts = [text for _, text in sample_documents[:150]] + 2 * EDGE_CASE_TEXTS
    lengths = np.sort([len(reference_round_trip(reference, text)[0]) for text in texts])
    quantiles = {p: lengths[-(-p * len(lengths) // 100) - 1] for p in range(1, 101)}
    expected = [
        (
            limit,
            (lengths == limit).sum(),
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
            (lengths <= limit).mean(),
            [percent for percent, length in quantiles.items() if length == limit],
            len(lengths),
            lengths.sum(),
        )
        for limit in range(lengths[-1] + 1)
    ]
    histogram = length_histogram(create_df(spark, enumerate(texts)), codec)
    assert sorted(collect_tuples(context_limits(histogram))) == expected
