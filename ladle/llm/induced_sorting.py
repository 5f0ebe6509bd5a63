"""Build the suffix array and LCP (longest common prefix) array of a shard by external SA-IS.

A suffix is L-type (``FALLING``) if it is larger than the next one and S-type (``RISING``)
otherwise; an S-type suffix after an L-type one is leftmost S-type, or LMS (``VALLEY``). Once the
LMS suffixes are sorted, an ascending pass through a priority queue induces the order of the L-type
suffixes, and a descending pass that of the S-type ones. The LMS suffixes are sorted by naming
(ranking) the LMS substrings and recursing on the names (Nong, Zhang and Chan, 2009). Queue entries
carry their LCP through every pass and recursion level (Bingmann, Fischer and Osipov, "Inducing
suffix and LCP arrays in external memory", 2013).

Every array that grows with the shard is allocated by ``ScratchStorage`` and processed in blocks,
so memory usage does not depend on the shard size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from ladle.llm.arrays import run_start_mask, concat_ranges, run_offsets

FALLING, RISING, VALLEY = 1, 2, 3

# The start position of each suffix, and its LCP with the preceding entry.
Suffixes = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ScratchStorage:
    """Allocator for temporary arrays, memory-mapped in ``folder`` or in memory if it is None.

    Queues are file-backed at any size; other arrays spill to disk above ``memory_items``. The files
    are anonymous, so they are deleted when their arrays are freed or the process is killed.
    """

    folder: str | None
    memory_items: int = 1 << 22
    block_items: int = 1 << 16

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, in memory if it is small."""
        return (
            np.zeros(size, dtype)
            if size <= self.memory_items
            else self.file(size, dtype)
        )

    def file(self, size: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled, memory-mapped array that the OS pages in and out as needed."""
        if self.folder is None or not size:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Return the slices that split an array of ``size`` items into blocks."""
        step = self.block_items
        return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def sort_suffixes(
    text: np.ndarray, depth: int, scratch: ScratchStorage, alphabet_size: int = 256
) -> Suffixes:
    """Sort the suffixes of ``text`` by their first ``depth`` symbols, capping LCPs at ``depth``."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    level = _RecursionLevel(text, alphabet_size, depth, scratch)
    reduced_text, n_distinct = level.name_stretches()
    # Each LMS substring covers at least two symbols.
    reduced_depth = (depth + 1) // 2
    if 3 * len(reduced_text) <= scratch.memory_items:
        reduced_suffixes = _sort_in_memory(reduced_text, reduced_depth)
    else:
        reduced_suffixes = sort_suffixes(
            reduced_text, reduced_depth, scratch, n_distinct
        )
    return level.induce(level.expand(reduced_suffixes), with_prefixes=True)


class SuffixQueue:
    """A disk-backed monotone priority queue of (position, LCP) entries.

    Each priority gets a preallocated bucket in the backing files, sized by ``capacities``.
    Buckets are appended to and read sequentially, so equal priorities are popped in FIFO order.
    """

    def __init__(
        self,
        capacities: np.ndarray,
        dtypes: tuple[np.dtype, np.dtype],
        scratch: ScratchStorage,
    ):
        self._block_items = scratch.block_items
        self._heads, self._tails = (
            scratch.zeros(len(capacities) + 1, np.int64) for _ in "ht"
        )
        np.cumsum(capacities, out=self._heads[1:])
        self._tails[:] = self._heads
        self.positions, self.prefixes = (
            scratch.file(self._heads[-1], dtype) for dtype in dtypes
        )
        self.positions.fill(-1)

    def unused(self, priorities: np.ndarray) -> np.ndarray:
        """Return a mask of the priorities that have not received an entry yet."""
        return self._tails[priorities] == self._heads[priorities]

    def push(
        self, priorities: np.ndarray, counts: np.ndarray, suffixes: Suffixes
    ) -> None:
        """Push the next ``counts[i]`` entries at ``priorities[i]``. Priorities must be distinct."""
        slots = concat_ranges(self._tails[priorities], counts)
        self.positions[slots], self.prefixes[slots] = suffixes
        self._tails[priorities] += counts

    def drain(self) -> Iterator[Suffixes]:
        """Pop entries in blocks, stopping each block before any slot a later push could fill."""
        front, lookahead = 0, self._block_items
        while front < len(self.positions):
            is_unfilled = self.positions[front : front + lookahead] < 0
            ready = slice(
                front, front + (int(is_unfilled.argmax()) or len(is_unfilled))
            )
            yield self.positions[ready], self.prefixes[ready]
            front, lookahead = ready.stop, min(
                self._block_items, 4096 + 4 * (ready.stop - front)
            )


class _LcpTracker:
    """Tracks the LCP of each popped suffix with the last one that induced the same symbol."""

    def __init__(self, alphabet_size: int, depth: int, scratch: ScratchStorage):
        # Rank 0 is reserved for the empty suffix, which induces the last suffix of the text.
        self._popped = 1
        self._last_inducer = scratch.zeros(alphabet_size, np.int64)
        # For each length, the rank of the last popped entry whose LCP was at most that length.
        self._last_within = np.full(depth, -1)
        self._lengths = np.arange(depth, dtype=np.min_scalar_type(depth))

    def advance(self, lcps, inducers, symbols, offsets) -> np.ndarray:
        """Consume a popped block and return the LCP of each inducing suffix.

        The entries at ``inducers[offsets[i]:offsets[i + 1]]`` induce ``symbols[i]``.
        """
        run_starts = offsets[:-1]
        range_starts = np.zeros_like(inducers)
        range_starts[1:] = inducers[:-1] + 1
        range_starts[run_starts] = 0
        min_lcps = _range_minima(lcps, range_starts, inducers + 1)
        carried_lcps = self._last_within.searchsorted(
            self._last_inducer[symbols], "right"
        )
        min_lcps[run_starts] = np.minimum(min_lcps[run_starts], carried_lcps)

        self._last_inducer[symbols] = self._popped + inducers[offsets[1:] - 1]
        stops = np.minimum.accumulate(lcps[::-1])[::-1].searchsorted(
            self._lengths, "right"
        )
        np.copyto(self._last_within, stops + (self._popped - 1), where=stops > 0)
        self._popped += len(lcps)
        return min_lcps


class _RecursionLevel:
    """The text and suffix types for one level of the SA-IS recursion."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, depth: int, scratch: ScratchStorage
    ):
        self.text = text
        self.symbols = alphabet_size
        self.depth = depth
        self.scratch = scratch
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self.prefix_type = np.min_scalar_type(depth + 1)
        # Each code is 4 * symbol + suffix type. The trailing 0 is a sentinel for index -1.
        self.codes = scratch.zeros(len(text) + 1, np.min_scalar_type(4 * alphabet_size))
        self.counts = scratch.zeros(4 * alphabet_size, np.int64)
        self.longest_runs = scratch.zeros(4 * alphabet_size, np.int64)
        self._classify()
        self.n_valleys = int(self.counts[VALLEY::4].sum())
        self.valleys = scratch.zeros(self.n_valleys + 1, self.index_type)
        self.valley_numbers = scratch.zeros(len(text) // 2 + 1, self.index_type)
        self._list_valleys()

    def _classify(self) -> None:
        # State carried from the following block. The end-of-text sentinel sorts below any symbol.
        next_symbol = -1
        next_is_s_type = False
        next_run_length = 0
        for block in reversed(self.scratch.blocks(len(self.text))):
            symbols = np.append(self.text[block].astype(np.int64), next_symbol)
            offsets = run_offsets(symbols)
            lengths = np.diff(offsets)
            run_symbols = symbols[offsets[:-1]]
            is_s_type = np.repeat(
                np.append(run_symbols[:-1] < run_symbols[1:], next_is_s_type), lengths
            )
            offsets[-1] += next_run_length - 1
            run_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
            prev_symbols = np.append(
                self.text[max(block.start - 1, 0)], self.text[block]
            )
            codes = (
                4 * symbols
                + FALLING
                + is_s_type
                + (is_s_type & (prev_symbols > symbols))
            )[:-1]
            self.codes[block] = codes
            np.add.at(self.counts, codes, 1)
            np.maximum.at(self.longest_runs, codes, run_remaining[:-1])
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            next_run_length = run_remaining[0]

    def _list_valleys(self) -> None:
        offset = 0
        for block in self.scratch.blocks(len(self.text)):
            lms_positions = block.start + np.flatnonzero(
                self.codes[block] & 3 == VALLEY
            )
            self.valleys[offset : offset + len(lms_positions)] = lms_positions
            self.valley_numbers[lms_positions >> 1] = np.arange(
                offset, offset + len(lms_positions)
            )
            offset += len(lms_positions)
        self.valleys[-1] = len(self.text)

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        lms_blocks = (
            self.valleys[block] for block in self.scratch.blocks(self.n_valleys)
        )
        sorted_blocks = (lms[_stable_argsort(self.text[lms])] for lms in lms_blocks)
        seeds = ((lms, np.zeros(len(lms), self.prefix_type)) for lms in sorted_blocks)
        positions, _ = self.induce(seeds, with_prefixes=False)

        ranks = self.scratch.zeros(self.n_valleys, self.index_type)
        n_distinct = 0
        last_start = last_length = 0
        for block in self.scratch.blocks(len(positions)):
            starts = positions[block].astype(np.intp)
            if not len(starts := starts.compress(self.codes[starts] & 3 == VALLEY)):
                continue
            lms_indices = self.valley_numbers[starts >> 1].astype(np.intp)
            lengths = self.valleys[lms_indices + 1] - starts + 1
            limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            is_new = (
                self._compare(np.append(last_start, starts[:-1]), starts, limits)
                < lengths
            )
            ranks[lms_indices] = n_distinct - 1 + np.cumsum(is_new)
            n_distinct = n_distinct + is_new.sum()
            last_start = starts[-1]
            last_length = lengths[-1]
        return ranks, int(n_distinct)

    def expand(self, reduced_suffixes: Suffixes) -> Iterator[Suffixes]:
        """Map the sorted suffixes of the reduced text to the sorted LMS suffixes of this text."""
        lms_indices, reduced_lcps = reduced_suffixes
        last_start = len(self.text)
        for block in self.scratch.blocks(len(lms_indices)):
            starts = self.valleys[lms_indices[block]].astype(np.intp)
            lcps = self.valleys[lms_indices[block] + reduced_lcps[block]] - starts
            prev_starts = np.append(last_start, starts[:-1])
            lcps += self._compare(prev_starts + lcps, starts + lcps, self.depth - lcps)
            yield starts, np.minimum(lcps, self.depth)
            last_start = starts[-1]

    def induce(self, lms_suffixes: Iterable[Suffixes], with_prefixes: bool) -> Suffixes:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        l_queue = self._sweep(FALLING, lms_suffixes, with_prefixes)
        s_queue = self._sweep(RISING, self._falling_suffixes(l_queue), with_prefixes)
        lcps = self.scratch.zeros(len(self.text), self.prefix_type)
        lcps[1:] = s_queue.prefixes[:0:-1]
        return s_queue.positions[::-1], lcps

    def _falling_suffixes(self, queue: SuffixQueue) -> Iterator[Suffixes]:
        """Yield L-type suffixes in descending order, each with its LCP to the next larger entry."""
        for block in reversed(self.scratch.blocks(len(queue.positions))):
            is_l_type = self.codes.take(queue.positions[block]) & 3 == FALLING
            ranks = block.start + np.flatnonzero(is_l_type)[::-1]
            yield queue.positions[ranks], queue.prefixes.take(ranks + 1, mode="clip")

    def _sweep(
        self, suffix_type: int, seeds: Iterable[Suffixes], with_prefixes: bool
    ) -> SuffixQueue:
        """Pop suffixes in order, pushing each one's text predecessor if it has ``suffix_type``."""
        queue = self._seeded_queue(suffix_type, seeds)
        tracker = _LcpTracker(self.symbols, self.depth, self.scratch)
        for positions, lcps in queue.drain():
            codes = self.codes.take(positions - 1)
            inducers = np.flatnonzero(
                codes & 3 == FALLING if suffix_type == FALLING else codes & 2 > 0
            )
            symbols = codes[inducers] >> 2
            order = _stable_argsort(symbols)
            inducers = inducers[order]
            symbols = symbols[order]
            offsets = run_offsets(symbols)
            run_starts = offsets[:-1]
            symbols = symbols[run_starts].astype(np.intp)
            priorities = self._priorities(suffix_type, symbols)
            new_lcps = 0
            if with_prefixes:
                new_lcps = tracker.advance(lcps, inducers, symbols, offsets)
                new_lcps += new_lcps < self.depth
                new_lcps[run_starts[queue.unused(priorities)]] = 0
            queue.push(
                priorities,
                offsets[1:] - run_starts,
                (positions[inducers] - 1, new_lcps),
            )
        return queue

    def _seeded_queue(self, suffix_type: int, seeds: Iterable[Suffixes]) -> SuffixQueue:
        """Build a seeded queue with two buckets per symbol: induced suffixes first, then seeds."""
        bucket_types = (
            ([FALLING], [VALLEY])
            if suffix_type == FALLING
            else ([RISING, VALLEY], [FALLING])
        )
        capacities = self.scratch.zeros(2 * self.symbols, np.int64)
        for block in self.scratch.blocks(self.symbols):
            priorities = self._priorities(
                suffix_type, np.arange(block.start, block.stop)
            )
            for bucket, types in enumerate(bucket_types):
                capacities[priorities + bucket] = sum(
                    self.counts[t::4][block] for t in types
                )
        queue = SuffixQueue(
            capacities, (self.index_type, self.prefix_type), self.scratch
        )

        for positions, lcps in seeds:
            offsets = run_offsets(symbols := self.text.take(positions))
            symbols = symbols[offsets[:-1]].astype(np.intp)
            priorities = self._priorities(suffix_type, symbols) + 1
            # An L-type and an S-type suffix share at most a run of their first symbol, and the
            # suffixes with the longest runs are adjacent at the bucket boundary.
            is_first = queue.unused(priorities)
            max_runs = self.longest_runs.reshape(-1, 4)[symbols[is_first]]
            boundary_lcps = np.minimum(
                *(max_runs[:, types].max(axis=1) for types in bucket_types)
            )
            lcps[offsets[:-1][is_first]] = np.minimum(boundary_lcps, self.depth)
            queue.push(priorities, np.diff(offsets), (positions, lcps))
        if suffix_type == FALLING:
            last_suffix_priority = self._priorities(
                suffix_type, self.text[-1:].astype(np.intp)
            )
            queue.push(
                last_suffix_priority, np.ones(1, np.intp), (len(self.text) - 1, 0)
            )
        return queue

    def _priorities(self, suffix_type: int, symbols: np.ndarray) -> np.ndarray:
        return 2 * (symbols if suffix_type == FALLING else self.symbols - 1 - symbols)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes, capped at ``limits``."""
        limits = np.minimum(limits, len(self.text) - np.maximum(left, right))
        lcps = np.zeros(len(left), np.intp)
        active = np.flatnonzero(limits > 0)
        step = 0
        while len(active):
            shifted_text, step = self.text[step:], step + 1
            active = active.compress(
                shifted_text[left[active]] == shifted_text[right[active]]
            )
            lcps[active] = step
            active = active.compress(limits[active] > step)
        return lcps


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    # Sorting with the index packed into the low bits is several times faster than a stable argsort.
    bits = len(symbols).bit_length()
    return (
        np.sort(symbols.astype(np.int64) << bits | np.arange(len(symbols)))
        & (1 << bits) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:stop])`` per range via a sparse table. Ranges must be non-empty."""
    size = len(values)
    table = np.empty((size.bit_length(), size), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    rows = np.frexp(stops - starts)[1].astype(np.intp) - 1
    offsets = rows * size
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << rows))
    )


def _sort_in_memory(text: np.ndarray, depth: int) -> Suffixes:
    """Sort suffixes by prefix doubling. Used as the base case once the text fits in memory."""
    size = len(text)
    order, ranks = np.argsort(text), [np.append(text + 1, 0).astype(np.int32)]
    while (width := 1 << len(ranks) - 1) < depth and ranks[-1].max() < size:
        keys = ranks[-1][order].astype(np.int64) << 32 | ranks[-1].take(
            order + width, mode="clip"
        )
        key_order = np.argsort(keys)
        order = order[key_order]
        ranks.append(np.zeros(size + 1, np.int32))
        ranks[-1][order] = np.cumsum(run_start_mask(keys[key_order]), dtype=np.int32)

    lcps = np.zeros(size, np.intp)
    for power, rank in reversed(list(enumerate(ranks))):
        left, right = (
            rank.take(pos + lcps[1:], mode="clip") for pos in (order[:-1], order[1:])
        )
        lcps[1:] += (left == right) << power
    return order, np.minimum(lcps, depth)
