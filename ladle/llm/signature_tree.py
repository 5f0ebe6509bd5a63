"""Set-similarity self-join within one cell, using dual traversal of a signature tree.

Each leaf is a set hashed into a bitmap. Each node holds the OR of its children's bitmaps and the
range of their sizes. A node pair is expanded only if the upper bound on the overlap of their sets
meets the threshold at the minimum set sizes, so pruning produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ladle.llm import arrays

FAN_OUT = 4
_BITS_PER_TOKEN = 8
_TREE_BITS = 1 << 28
_WORDS_PER_BATCH = 1 << 18


class _TreeLevel(NamedTuple):
    """One tree level. ``hidden`` is the maximum number of tokens a set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    lowest_group: np.ndarray
    highest_group: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (
            np.bitwise_or,
            np.minimum,
            np.maximum,
            np.maximum,
            np.minimum,
            np.maximum,
        )
        return _TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """An index of non-empty sets of sorted hashes. Pruning works best if similar sets are adjacent.

    Sets with the same ID in ``groups`` are already known to be connected and are not compared.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
        self._sets = np.split(tokens, offsets[1:-1])
        self._groups = groups
        sizes = np.diff(offsets)
        n_words = (
            int(min(_BITS_PER_TOKEN * sizes.max(), _TREE_BITS // len(sizes))) // 64 + 1
        )
        word_indices = (tokens >> np.uint64(32)) * np.uint64(n_words) >> np.uint64(32)
        flat_indices = arrays.offsets_to_segment_ids(
            offsets
        ) * n_words + word_indices.view(np.int64)
        run_starts = arrays.run_offsets(flat_indices)[:-1]
        bitmaps = np.zeros((len(sizes), n_words), np.uint64)
        bits = np.uint64(1) << (tokens & np.uint64(63))
        bitmaps.flat[flat_indices[run_starts]] = np.bitwise_or.reduceat(
            bits, run_starts
        )

        self._levels = [
            _TreeLevel(
                bitmaps, sizes, sizes, sizes - _count_bits(bitmaps), groups, groups
            )
        ]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf pairs that are not pruned at any level, with the lower index first."""
        left = right = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        for nodes in reversed(self._levels[:-1]):
            left = (FAN_OUT * left[:, None] + left_child).ravel()
            right = (FAN_OUT * right[:, None] + right_child).ravel()
            is_valid = (left <= right) & (right < len(nodes.smallest))
            left, right = _prune_node_pairs(
                nodes, left[is_valid], right[is_valid], threshold
            )
        return left[left < right], right[left < right]

    def links(
        self, threshold: Fraction, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs with their exact Jaccard similarity.

        With ``spanning``, pairs that are already transitively connected are skipped. The result is
        a spanning forest, with fewer edges than sets and the same connected components.
        """
        groups, (left, right) = self._groups.copy(), self.candidates(threshold)
        for run in arrays.iter_run_slices(
            left[(order := np.argsort(left, kind="stable"))]
        ):
            a = int(left[order[run.start]])
            neighbors = right[order[run]]
            for b in neighbors[groups[neighbors] != groups[a]].tolist():
                if groups[a] == groups[b]:
                    continue
                overlap = len(
                    np.intersect1d(self._sets[a], self._sets[b], assume_unique=True)
                )
                union = len(self._sets[a]) + len(self._sets[b]) - overlap
                if overlap * threshold.denominator >= union * threshold.numerator:
                    yield a, b, overlap / union
                    if spanning:
                        groups[groups == groups[b]] = groups[a]


def _prune_node_pairs(
    nodes: _TreeLevel, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple:
    def filter_pairs(max_overlap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_union = nodes.smallest[left] + nodes.smallest[right] - max_overlap
        meets_threshold = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        return left[meets_threshold], right[meets_threshold]

    min_group = np.minimum(nodes.lowest_group[left], nodes.lowest_group[right])
    is_cross_group = min_group < np.maximum(
        nodes.highest_group[left], nodes.highest_group[right]
    )
    left, right = filter_pairs(
        is_cross_group * np.minimum(nodes.largest[left], nodes.largest[right])
    )

    max_overlap = np.minimum(nodes.hidden[left], nodes.hidden[right])
    batch_size = _WORDS_PER_BATCH // nodes.bitmaps.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        max_overlap[batch] += _count_bits(
            nodes.bitmaps[left[batch]] & nodes.bitmaps[right[batch]]
        )
    return filter_pairs(max_overlap)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
