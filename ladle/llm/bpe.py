"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

A word's leading tokens depend on a bounded number of subsequent bytes, the merge list's
*lookahead* (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder
therefore buffers one window per word, emits the tokens that end at least one lookahead before the
end of the window, and advances. Encoding is vectorised across the distinct words of a batch.

The ``tokenizers`` library is used only for normalisation and pre-tokenisation, so that its Unicode
tables apply. Long runs without spaces, such as Chinese prose or encoded files, are passed to it in
chunks.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from ladle.llm import arrays
from ladle.llm.corpus import make_chunked_arrow_udf, expand_struct

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = np.r_[0:256, np.setdiff1d(np.arange(256), _PRINTABLE_BYTES)].astype(
    np.uint8
)
# The split pattern, besides the byte-level default, for which ``_split_into_fragments`` is safe.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Common letters, whitespace and punctuation that never combine with the preceding character.
_LETTERS = "A-Za-zА-яぁ-ゖァ-ヺ一-龥가-힣"
_MARKS = r"\t\n\r -/:-@\[-`{-~\xa0\u3000、。！，？"
# Matches word boundaries that hold regardless of the surrounding context.
_SPLIT_BOUNDARY_PATTERN = re.compile(
    f"(?<=[{_LETTERS}])[0-9{_MARKS}]|(?<=[0-9])[{_LETTERS}{_MARKS}]"
)
_MAX_CACHE_BYTES = 48 << 20
_ENCODE_CHUNK_CHARS = 1 << 16
_DECODE_CHUNK_TOKENS = 1 << 16


def compute_lookahead_bound(merges: Sequence[Sequence[str]]) -> int:
    """Return how many bytes before a split point can have their tokens changed by later input.

    A change propagates left by one token when a merge joins that token to a changed neighbour.
    Each step requires a later merge whose right operand starts with the previous step's token.
    """
    lookaheads: dict[str, int] = {}
    for left, right in merges:
        right_lookahead = max(
            lookaheads.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
    return max(lookaheads.values(), default=0)


class Transducer:
    """Converts word bytes to tokens, buffering at most ``window`` bytes per word."""

    def __init__(
        self, vocab: dict[str, int], merges: Sequence[Sequence[str]], word_suffix: str
    ):
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            token_ranks.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("a merge uses a token that a later merge makes")
        self.lookahead = compute_lookahead_bound(merges)
        self.window = 4 * self.lookahead + max(map(len, vocab))

        byte_to_char = {
            byte: chr(code) for code, byte in enumerate(_CHAR_TO_BYTE.tolist())
        }
        self._inner = np.array([vocab[byte_to_char[byte]] for byte in range(256)])
        self._final = np.array(
            [vocab[byte_to_char[byte] + word_suffix] for byte in range(256)]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.append(np.argsort(pairs), len(merges))

    def transduce(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise non-empty words, returning the concatenated tokens and per-word offsets."""
        cursors = offsets[:-1].copy()
        words = np.arange(len(offsets) - 1)
        emitted = [np.zeros((2, 0), np.int64)]
        while len(words):
            word_ends = offsets[words + 1]
            window_ends = np.minimum(cursors[words] + self.window, word_ends)
            window_offsets = arrays.lengths_to_offsets(window_ends - cursors[words])
            positions = arrays.concat_ranges(cursors[words], np.diff(window_offsets))
            tokens = self._inner[data[positions]]
            is_last = window_ends == word_ends
            tokens[window_offsets[1:][is_last] - 1] = self._final[
                data[word_ends[is_last] - 1]
            ]
            stable_ends = np.where(is_last, word_ends, window_ends - self.lookahead)
            for tokens, token_ends, windows in self._merge(
                tokens, positions + 1, window_offsets
            ):
                is_stable = token_ends <= stable_ends[windows]
                emitted.append(np.stack([token_ends[is_stable], tokens[is_stable]]))
                np.maximum.at(cursors, words[windows[is_stable]], token_ends[is_stable])
            words = words[~is_last]
        token_ends, tokens = np.concatenate(emitted, axis=1)
        order = np.argsort(token_ends, kind="stable")
        return tokens[order], np.searchsorted(token_ends[order], offsets, "right")

    def _merge(
        self, tokens: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Repeatedly apply each window's lowest-rank merge, yielding windows with none left."""
        windows = arrays.offsets_to_segment_ids(offsets)
        no_merge_rank = self._ranks[-1]
        ranks = self._rank(tokens, windows, np.arange(len(tokens)))
        while len(tokens):
            offsets = arrays.run_offsets(windows)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            done = np.flatnonzero(min_ranks == no_merge_rank)
            yield tokens[done], ends[done], windows[done]

            keep_mask = min_ranks != no_merge_rank
            idx = np.flatnonzero(keep_mask & (ranks == min_ranks))
            # Pairs overlap within a run of identical tokens, so merge only every other pair.
            run_lengths = np.diff(arrays.run_offsets(idx - np.arange(len(idx))))
            idx = idx[
                arrays.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            tokens[idx + 1], keep_mask[idx], ranks[idx + 1] = (
                self._merged[ranks[idx]],
                False,
                -1,
            )
            keep = np.flatnonzero(keep_mask)
            tokens = tokens[keep]
            ends = ends[keep]
            windows = windows[keep]
            ranks = ranks[keep]
            stale_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.append(stale_idx, np.maximum(stale_idx - 1, 0))
            ranks[stale_idx] = self._rank(tokens, windows, stale_idx)

    def _rank(
        self, tokens: np.ndarray, windows: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(tokens) - 1)
        idx = arrays.find_sorted_indices(
            self._pairs, tokens[left] << 32 | tokens[right]
        )
        return self._ranks[
            np.where((right > left) & (windows[right] == windows[left]), idx, -1)
        ]


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE file, matching the ``tokenizers`` library.

    It does not add tokens, truncate or pad, but recognises special tokens that appear in the text.
    The file is read on the driver, and its lookup tables are shipped to executors with the tasks.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.transducer = Transducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter_spec = json.dumps(spec | empty_model | {"post_processor": None})

        # Without a decoder, tokens decode to their literal strings, separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        token_to_id = model["vocab"] | self._special
        pieces = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and token not in self._special
            piece = (
                _byte_level_chars_to_bytes(token).tobytes()
                if is_byte_level
                else token.encode()
            )
            pieces[token_id] = self._separator + piece
        self._pieces = pa.array(pieces, pa.binary())
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def __getstate__(self) -> dict:
        state = {
            name: value for name, value in vars(self).items() if name != "_splitter"
        }
        return state | {"_memo": {}, "_memo_bytes": 0}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        fragments, offsets = _split_into_fragments(texts)
        fragments = pc.dictionary_encode(fragments)
        packed = self._encode_distinct(
            fragments.dictionary.cast(pa.string()).to_pylist()
        )
        ids, token_offsets = arrays.packed_view(packed.take(fragments.indices), "<u4")
        return ids, token_offsets[offsets]

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield token ids for a streamed text, buffering incomplete words between chunks."""
        buffer = ""
        for chunk in chunks:
            buffer += chunk
            if boundary := self._last_seam(buffer, len(chunk)):
                yield arrays.packed_view(self._encode_new([buffer[:boundary]]), "<u4")[
                    0
                ]
                buffer = buffer[boundary:]
        yield arrays.packed_view(self._encode_new([buffer]), "<u4")[0]

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode a stream of token ids, buffering at most three bytes between chunks.

        Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip = len(self._separator)
        for ids in chunks:
            pieces = self._pieces.take(ids[(ids >= 0) & (ids < len(self._pieces))])
            if size := pieces.total_values_length:
                yield decoder.decode(pieces.buffers()[2][skip:size].to_pybytes())
                skip = 0
        yield decoder.decode(b"", final=True)

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to a string."""

        def iter_chunks(start: int, stop: int) -> Iterator[np.ndarray]:
            for pos in range(start, stop, _DECODE_CHUNK_TOKENS):
                yield ids[pos : min(pos + _DECODE_CHUNK_TOKENS, stop)]

        texts = map(
            self.decode, map(iter_chunks, offsets[:-1].tolist(), offsets[1:].tolist())
        )
        return pa.array(list(map("".join, texts)), pa.string())

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitter_spec)

    def _last_seam(self, text: str, n_new_chars: int) -> int:
        """Return the last word boundary known to be outside any special token, or 0 if none.

        Only positions that the last ``n_new_chars`` characters make decidable are checked.
        """
        last_pos = len(text) - max(map(len, self._special), default=1)
        for pos in range(last_pos, max(last_pos - n_new_chars, 0), -1):
            if _SPLIT_BOUNDARY_PATTERN.match(text, pos) and not any(
                token in text[max(pos - len(token) + 1, 0) : pos + len(token) - 1]
                for token in self._special
            ):
                return pos
        return 0

    def _encode_distinct(self, fragments: list[str]) -> pa.Array:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache = self._memo
        if misses := [
            text
            for text in fragments
            if text not in cache and len(text) <= _ENCODE_CHUNK_CHARS
        ]:
            packed = self._encode_new(misses)
            cache.update(zip(misses, packed.to_numpy(zero_copy_only=False)))
            self._memo_bytes += 2 * packed.nbytes + 120 * len(misses)
        encoded = [
            cache[text] if text in cache else self._encode_long(text)
            for text in fragments
        ]
        return pa.array(encoded, pa.binary())

    def _encode_long(self, fragment: str) -> bytes:
        chunks = (
            fragment[i : i + _ENCODE_CHUNK_CHARS]
            for i in range(0, len(fragment), _ENCODE_CHUNK_CHARS)
        )
        return b"".join(ids.tobytes() for ids in self.encode_stream(chunks))

    def _encode_new(self, fragments: list[str]) -> pa.Array:
        normalizer = self._splitter.normalizer
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        normalise = normalizer.normalize_str if normalizer is not None else str
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        split_on_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})").split
        words, word_offsets, special_ids = [], [0], {}
        for fragment in fragments:
            for part in split_on_special(fragment):
                if part in self._special:
                    # A one-byte placeholder yields exactly one token, which is overwritten below.
                    special_ids[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += [word for word, _ in split(normalise(part))]
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = _byte_level_chars_to_bytes("".join(words))
        ids, token_offsets = self.transducer.transduce(
            data, arrays.lengths_to_offsets(lengths)
        )
        ids[token_offsets[list(special_ids)]] = list(special_ids.values())
        return arrays.packed_array(ids.astype("<u4"), token_offsets[word_offsets])


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text column as arrays of token ids. Null or empty text gives an empty array."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        return arrays.list_array(ids.astype(np.int32), offsets)

    return make_chunked_arrow_udf(encode_batch, "array<int>")(text)


def decode(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token id arrays. A null or empty array gives an empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.list_view(id_lists)
        return codec.decode_all(np.nan_to_num(ids, nan=-1).astype(np.int64), offsets)

    return make_chunked_arrow_udf(decode_batch, "string")(token_ids)


def encoded_length(text: Column | str, codec: BytePairCodec) -> Column:
    """Count the tokens in each text without transferring the token ids out of the UDF."""
    return make_chunked_arrow_udf(
        lambda texts: pa.array(np.diff(codec.encode(texts)[1])), "long"
    )(text)


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and then decode each text, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, as in training shards. Null or
    empty text has no ids and decodes to an empty string.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        return arrays.struct_array(
            n_tokens=np.diff(offsets),
            packed_ids=arrays.packed_array(ids, offsets),
            decoded=codec.decode_all(ids, offsets),
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    return expand_struct(docs, make_chunked_arrow_udf(round_trip_batch, schema)("text"))


def _byte_level_chars_to_bytes(chars: str) -> np.ndarray:
    return _CHAR_TO_BYTE[np.frombuffer(chars.encode("utf-16-le"), "<u2")]


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into cacheable fragments without affecting normalisation or pre-tokenisation.

    Splits fall before the last whitespace preceding a word, and between a letter and punctuation.
    """
    data, offsets = arrays.byte_view(texts)
    current, following = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    starts_word = (
        (following > 0x20) & (following != 0xC2) & (following - np.uint8(0xE1) > 2)
    )
    is_boundary[: len(current)] = (
        (current == ord(" ")) | (current == ord("\n"))
    ) & starts_word
    # Don't split before a text's last byte: the word that follows belongs to the next text.
    is_boundary[offsets - 1] = False
    is_punctuation = np.logical_or.reduce([following == byte for byte in b'.,;:!?/"'])
    is_boundary[1 : len(data)] |= (
        (current | 0x20) - np.uint8(ord("a")) < 26
    ) & is_punctuation
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def _check_supported(spec: dict) -> None:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return spec[section].get(steps_key, [spec[section]]) if spec[section] else []

    model = spec["model"]
    splitters = get_steps("pre_tokenizer", "pretokenizers")
    special_tokens = pa.array(
        [token["content"] for token in spec["added_tokens"]], pa.string()
    )
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step["type"] in ("NFC", "Lowercase")
            or (step == _COLLAPSE_SPACES and len(splitters) == 2)
            for step in get_steps("normalizer", "normalizers")
        ),
        "pre_tokenizer": [
            step.get("pattern", step.get("use_regex", True)) for step in splitters
        ]
        in ([True], [{"Regex": _WORD_PATTERN}, False])
        and (splitters[-1]["type"], splitters[-1].get("add_prefix_space"))
        == ("ByteLevel", False),
        "added_tokens": len(_split_into_fragments(special_tokens)[0])
        == len(special_tokens)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and spec["normalizer"])
            for token in spec["added_tokens"]
        ),
        "decoder": all(
            step["type"] == "ByteLevel" for step in get_steps("decoder", "decoders")
        ),
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer settings in: {', '.join(unsupported)}")
