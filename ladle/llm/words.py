"""Vectorised tokenization and hashing of text batches, with words represented as byte ranges."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladle.llm.arrays import (
    binary_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets[t:t + 2]`` bounds text ``t``'s words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def _eights(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each range of ``data`` into a uint64."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        starts, lengths = self.starts, self.lengths
        hashes = mix64(
            self.packed(starts, lengths) - lengths.astype(np.uint64) * HASH_BASE
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_chunks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_chunks)
            offsets = 8 * concat_ranges(np.ones_like(long_words), n_chunks)
            chunks = self.packed(
                starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            chunks = mix64(chunks + offsets.astype(np.uint64) * HASH_BASE)
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(chunks, lengths_to_offsets(n_chunks)[:-1])
            )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = byte_view(texts)
    data = data | (_in_char_range(data, "A", "Z").view(np.uint8) << 5)
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_without_punctuation(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII, Latin-1 and typographic punctuation."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # In UTF-8, U+0080 to U+00BF begin with C2, and U+2000 to U+203F with E2 80.
    latin = np.flatnonzero(data[:-1] == 0xC2)
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[data[general + 1] == 0x80]
    word_mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return _words_from_mask(data, offsets, word_mask)


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of every window of ``width`` token hashes."""
    n_windows = max(len(tokens) - width + 1, 0)
    if width == 1 or not n_windows:
        return tokens[:n_windows]
    half = width // 2
    half_hashes = rolling_hashes(tokens, half)
    hashes = (
        half_hashes[:n_windows] * np.uint64(pow(int(HASH_BASE), half, 1 << 64))
        + half_hashes[half:][:n_windows]
    )
    return hashes * HASH_BASE + tokens[width - 1 :] if width % 2 else hashes


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
