"""Exchange clustering: move words between classes while the class bigram likelihood improves.

Bigram counts are stored as a table of blocks, each holding the successors and predecessors of a
subset of the words. Class assignments are a second table, joined to the first in every sweep. Each
block then reassigns its own words, starting from the same class bigram totals, and the moves are
applied together (Kneser and Ney, 1993; Uszkoreit and Brants, 2008). Only the class totals are
collected to the driver.

A sweep scans the bigram counts once. The resulting change in the totals, for all blocks or any
subset of them, is derived from the bigrams of the moved words.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)

from ladle.llm import arrays
from ladle.llm.corpus import store
from ladle.session import session_settings, small_table_tasks, task_count
from ladle.sources.scratch import release

_PARTIAL_COUNTS_SCHEMA = "block bigint, side int, size bigint, pairs binary"
_BLOCKS_SCHEMA = "block bigint, numbers binary, own binary, routes binary, after binary, before binary"
# Classes of the words owned by ``owner`` and referenced by ``block``, ordered by word ID.
_CLASSES_SCHEMA = "block bigint, owner bigint, classes binary"
# ``moves`` is ``proposed`` with 0 for unmoved words. Rows where ``block == owner`` also hold the
# delta to the totals if no other block moves (``effect``) and the moved words' ``followers``.
_PROPOSALS_SCHEMA = (
    f"{_CLASSES_SCHEMA}, proposed binary, moves binary, effect binary, followers binary"
)
# Delta to a ``cell`` of the totals if both ``block`` and ``partner`` (possibly the same) move.
_DELTAS_SCHEMA = "block int, partner int, cell bigint, n double"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOCK_TOKENS = 1 << 20
_MERGE_PAIRS = 1 << 21
_SEED_WORDS_PER_CLASS = 16
# A block updates its totals after this many words, or once they cover this fraction of all tokens.
_STEP_WORDS, _STEP_SHARE = 1024, 1 / 1024
# Neighbours that always move simultaneously oscillate, so most sweeps skip a fraction of the words.
_SKIP_PROBABILITY = 0.3
# One job aggregates deltas for this many groups of blocks, or fewer if there are many classes.
_TRIAL_SHARES, _TRIAL_CELLS = 16, 1 << 20
# Minimum words in a step for it to be worth pruning by bounds before computing exact gains.
_BOUNDED_WORDS = 256
# The bounds use float32: its rounding error bound per term and token, valid up to this count.
_ROUNDING, _EXACT_COUNTS = 8e-6, 1 << 24
_CACHED_ROWS = 64


class _AdjacencyList(NamedTuple):
    """Successors or predecessors by word: word ``i`` has ``lengths[i]`` neighbours with counts."""

    lengths: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


class Bigrams:
    """Block-partitioned bigram counts for the ``n_words`` distinct words in the texts.

    ``encode_texts`` returns the IDs of the distinct words in a batch of texts, and the texts as one
    stream of indices into those IDs. Each text ends with word 0. Word ``w`` is owned by block
    ``w % n_blocks``, and a block references its own words and their neighbours.
    """

    def __init__(
        self,
        texts: DataFrame,
        encode_texts: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        n_words: int,
        n_tokens: int,
    ):
        # Split a small corpus into several blocks too, if its vocabulary is large enough.
        self.n_blocks = n_blocks = 1 + max(
            n_tokens // _BLOCK_TOKENS, min(n_words // 2048, 23)
        )

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.rechunk_text_batches(batches, 4 * arrays.CHUNK_BYTES):
                yield from _pieces(*encode_texts(chunk["text"]), n_blocks)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, partials in arrays.iter_consecutive_groups(batches, "block"):
                sides = [
                    _merge_pair_counts(side)
                    for _, side in arrays.iter_consecutive_groups(partials, "side")
                ]
                yield _build_block(block, sides, n_blocks)

        self.partitions = min(task_count(texts.sparkSession), n_blocks)
        self.tasks = min(small_table_tasks(texts.sparkSession), n_blocks)
        partials = self._by_block(
            texts.mapInArrow(count_bigrams, _PARTIAL_COUNTS_SCHEMA)
        )
        self.stored = store(
            partials.sortWithinPartitions("block", "side").mapInArrow(
                build_blocks, _BLOCKS_SCHEMA
            )
        )
        self.blocks = self._by_block(self.stored)

    def __enter__(self) -> Bigrams:
        # Persist the partitioned blocks so that each sweep's join does not reshuffle them.
        self.blocks.persist(StorageLevel.DISK_ONLY).count()
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()
        release(self.stored)

    def first_classes(self, n_classes: int) -> DataFrame:
        """Materialise the initial classes, assigning the lowest word IDs round-robin.

        All other words start in one class, as spreading them out would add noise to every context.
        """

        def initialise_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, (word_ids,), routes in _read_blocks(batches):
                seed_classes = np.where(
                    word_ids > 0, 1 + (word_ids - 1) % (n_classes - 1), 0
                )
                classes = np.where(
                    word_ids < _SEED_WORDS_PER_CLASS * n_classes,
                    seed_classes,
                    n_classes - 1,
                )
                yield _route_class_assignments(
                    block, routes, classes=classes.astype(np.min_scalar_type(n_classes))
                )

        blocks = self.blocks.select("block", "numbers", "routes").coalesce(self.tasks)
        return store(blocks.mapInArrow(initialise_classes, _CLASSES_SCHEMA))

    def class_bigrams(self, classes: DataFrame, n_classes: int) -> np.ndarray:
        """Count how often each class (row) is followed by each class (column)."""

        def count_class_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_classes, n_classes))
            for local_classes, _, (own,), successors in _read_joined_blocks(
                batches, n_classes
            ):
                lengths, neighbours, counts = successors
                source_classes = np.repeat(
                    local_classes[own].astype(np.intp), lengths.astype(np.intp)
                )
                totals += _sum_by_class(
                    source_classes,
                    local_classes[neighbours],
                    counts,
                    n_classes,
                    n_classes,
                )
            yield pa.record_batch({"totals": [totals.tobytes()]})

        return _sum_across_partitions(
            self._joined(classes, "own", "after"), count_class_bigrams, n_classes
        )

    def better_classes(
        self,
        classes: DataFrame,
        totals: np.ndarray,
        sweep: int,
        skip_probability: float,
    ) -> DataFrame:
        """Materialise each word's current class and the class ``proposed`` by its block.

        Words are skipped with probability ``skip_probability``, resampled in each ``sweep``.
        """

        def propose_moves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for local_classes, block, (own,), routes, *sides in _read_joined_blocks(
                batches, len(totals)
            ):
                sides, rng = [
                    _AdjacencyList(*side) for side in sides
                ], np.random.default_rng([sweep, block])
                new_classes, new_totals = _run_exchange_sweep(
                    own, sides, local_classes, totals, skip_probability, rng
                )
                old, new = local_classes[own], new_classes[own]
                rows = _route_class_assignments(
                    block, routes, classes=old, proposed=new, moves=new * (new != old)
                )
                owner_selector = pa.array(
                    np.zeros(len(rows), int), mask=routes[0] != block
                )
                for name, value in (
                    ("effect", (new_totals - totals).tobytes()),
                    (
                        "followers",
                        _pack(
                            *_get_moved_word_successors(
                                sides[0], local_classes, old, new
                            )
                        ),
                    ),
                ):
                    rows = rows.append_column(
                        name, pa.array([value]).take(owner_selector)
                    )
                yield rows

        joined = self._joined(classes, "own", "routes", "after", "before")
        return store(joined.mapInArrow(propose_moves, _PROPOSALS_SCHEMA))

    def joint_effect(self, proposals: DataFrame, n_classes: int) -> np.ndarray:
        """Return the delta to the totals from applying every block's moves."""

        def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_classes**2)
            for _, _, cells, deltas in _read_deltas(batches, n_classes):
                totals += np.bincount(cells, deltas, len(totals))
            yield pa.record_batch({"totals": [totals.tobytes()]})

        return _sum_across_partitions(self._moves(proposals), sum_deltas, n_classes)

    def block_effects(self, proposals: DataFrame, n_classes: int) -> DataFrame:
        """Materialise the contribution of each block or pair of blocks to ``joint_effect``."""

        def sum_block_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, partners, cells, deltas in _read_deltas(batches, n_classes):
                keys, inverse = np.unique(
                    partners * n_classes**2 + cells, return_inverse=True
                )
                partners, cells = np.divmod(keys, n_classes**2)
                blocks = np.full(len(keys), block, np.int32)
                deltas = np.bincount(inverse, deltas)
                columns = [
                    blocks,
                    partners.astype(np.int32),
                    cells,
                    deltas.astype(float),
                ]
                yield pa.record_batch(columns, ["block", "partner", "cell", "n"])

        return store(
            self._moves(proposals).mapInArrow(sum_block_deltas, _DELTAS_SCHEMA)
        )

    def word_classes(self, classes: DataFrame, n_classes: int) -> DataFrame:
        """Materialise one row per word with its ID (``number``) and ``class``."""

        def unpack_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for local_classes, _, (own,), (word_ids,) in _read_joined_blocks(
                batches, n_classes
            ):
                columns = [
                    word_ids.astype(np.int64),
                    local_classes[own].astype(np.int32),
                ]
                yield pa.record_batch(columns, ["number", "class"])

        joined = self._joined(classes, "own", "numbers")
        return store(joined.mapInArrow(unpack_assignments, "number bigint, class int"))

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.partitions, "block")

    def _moves(self, proposals: DataFrame) -> DataFrame:
        moves = self._by_block(proposals.drop("classes", "proposed"))
        return moves.coalesce(self.tasks).sortWithinPartitions("block", "owner")

    def _joined(self, classes: DataFrame, *columns: str) -> DataFrame:
        classes_by_owner = sort_array(collect_list(struct("owner", "classes")))[
            "classes"
        ]
        local_classes = (
            self._by_block(classes)
            .groupBy("block")
            .agg(classes_by_owner.alias("known"))
        )
        joined = self.blocks.select("block", *columns).join(
            local_classes.hint("shuffle_hash"), "block"
        )
        return joined.coalesce(self.tasks)


class _ProposalEvaluator:
    """Computes the totals that result from applying a sweep's proposals for a subset of blocks.

    Spark aggregates the deltas over a few groups of blocks, and the cached sums serve every trial
    that consists of whole groups. Blocks in group -1 are excluded.
    """

    def __init__(self, bigrams: Bigrams, proposals: DataFrame, totals: np.ndarray):
        self.bigrams = bigrams
        self.proposals = proposals
        self.totals = totals
        self.blocks = np.arange(bigrams.n_blocks)
        self.effects = None
        self.groups = np.full(bigrams.n_blocks, -1)
        self.sums = np.zeros((0, 0, *totals.shape))
        self.width = _TRIAL_SHARES
        while self.width > 1 and self.width**2 * totals.size > _TRIAL_CELLS:
            self.width //= 2

    def __enter__(self) -> _ProposalEvaluator:
        return self

    def __exit__(self, *_: object) -> None:
        if self.effects is not None:
            release(self.effects)

    def totals_with(self, stride: int, remainders: list[int]) -> np.ndarray:
        """Return the totals after the moves of blocks with ``block % stride`` in ``remainders``."""
        if (stride, remainders) == (1, [0]):
            return self.totals + self.bigrams.joint_effect(
                self.proposals, len(self.totals)
            )
        block_mask = np.isin(self.blocks % stride, remainders)
        if not np.array_equal(
            block_mask, np.isin(self.groups, self._groups_of(block_mask))
        ):
            self.groups = self._looking_ahead(block_mask, stride, remainders[-1])
            self.sums = self._sums_by_group()
        group_ids = self._groups_of(block_mask)
        return self.totals + self.sums[np.ix_(group_ids, group_ids)].sum(axis=(0, 1))

    def _sums_by_group(self) -> np.ndarray:
        if self.effects is None:
            self.effects = self.bigrams.block_effects(self.proposals, len(self.totals))
        n_groups = int(self.groups.max()) + 1
        groups = from_json(lit(str(self.groups.tolist())), "array<bigint>")
        block_group = groups[col("block")]
        partner_group = groups[col("partner")]
        flat_idx = (
            (block_group * n_groups + partner_group) * self.totals.size + col("cell")
        ).alias("place")
        grouped = self.effects.filter(
            (block_group >= 0) & (partner_group >= 0)
        ).groupBy(flat_idx)
        with session_settings(self.effects.sparkSession, _SHUFFLE_CLEANUP_CONF):
            aggregated = grouped.agg(F.sum("n").alias("n")).toArrow()
        sums = np.zeros((n_groups, n_groups, *self.totals.shape))
        sums.put(aggregated["place"].to_numpy(), aggregated["n"].to_numpy())
        return sums

    def _groups_of(self, block_mask: np.ndarray) -> np.ndarray:
        return np.unique(self.groups[block_mask & (self.groups >= 0)])

    def _looking_ahead(
        self, block_mask: np.ndarray, stride: int, remainder: int
    ) -> np.ndarray:
        """Assign blocks to groups that cover this trial and those likely to follow it."""
        if self.width % stride == 0:
            return self.blocks % self.width
        distance = (self.blocks - remainder) % stride
        return np.where(
            distance < self.width, 1 + distance, np.where(block_mask, 0, -1)
        )


def cluster_words(bigrams: Bigrams, n_classes: int, tolerance: float) -> tuple:
    """Return a table of each word's ID (``number``) and ``class``, and the class bigram counts.

    Class 0 is reserved for word 0. Iteration stops when a sweep that skips no words gains no more
    than ``tolerance`` nats per token.
    """
    with bigrams:
        classes = stored = bigrams.first_classes(n_classes)
        totals = bigrams.class_bigrams(classes, n_classes)
        gain, min_gain = math.inf, tolerance * totals.sum()
        for sweep in itertools.count():
            skip_probability = (
                _SKIP_PROBABILITY if gain > min_gain and bigrams.n_blocks > 1 else 0
            )
            previous, stored = stored, bigrams.better_classes(
                classes, totals, sweep, skip_probability
            )
            release(previous)
            with _ProposalEvaluator(bigrams, stored, totals) as evaluator:
                stride, remainders, new_totals = accept_moves(
                    evaluator.totals_with, totals, bigrams.n_blocks, min_gain
                )
            gain = log_likelihood(new_totals) - log_likelihood(totals)
            classes, totals = (
                _apply_moves(stored, (col("owner") % stride).isin(remainders)),
                new_totals,
            )
            if gain <= min_gain and not skip_probability:
                break
        assignments = bigrams.word_classes(classes, n_classes)
        release(stored)
    return assignments, totals


def accept_moves(
    compute_totals: Callable, totals: np.ndarray, n_blocks: int, min_gain: float
) -> tuple:
    """Return the accepted blocks, as a stride and remainders modulo it, and the resulting totals.

    If individually beneficial moves conflict, each half of the blocks is tried in turn. Rejected
    halves are bisected again, down to single blocks, until the gain exceeds ``min_gain``.
    """
    stride, accepted, pending, baseline = 1, [], [0], log_likelihood(totals)
    while True:
        rejected = []
        for remainder in pending:
            trial_totals = compute_totals(stride, [*accepted, remainder])
            if log_likelihood(trial_totals) >= log_likelihood(totals):
                accepted, totals = [*accepted, remainder], trial_totals
            elif remainder + stride < n_blocks:
                rejected.append(remainder)
        if not rejected or log_likelihood(totals) - baseline > min_gain:
            return stride, accepted, totals
        accepted += [remainder + stride for remainder in accepted]
        pending = rejected + [remainder + stride for remainder in rejected]
        stride *= 2


def log_likelihood(totals: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(totals).sum() - 2 * _x_log_x(totals.sum(axis=1)).sum()


def _apply_moves(proposals: DataFrame, is_accepted: Column) -> DataFrame:
    classes = when(is_accepted, col("proposed")).otherwise(col("classes"))
    return proposals.select("block", "owner", classes.alias("classes"))


def _pieces(
    numbers: np.ndarray, tokens: np.ndarray, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a token stream's (word, neighbour, count) triples, compressed per block and side."""
    order, ranks = _argsort_with_ranks(numbers, numbers % n_blocks)
    numbers, tokens = numbers[order], ranks[tokens]
    blocks = numbers % n_blocks
    for side, shift in enumerate((-1, 1)):
        pairs, counts = np.unique(
            tokens << 32 | np.roll(tokens, shift), return_counts=True
        )
        triples = np.stack([numbers[pairs >> 32], numbers[pairs & 0xFFFFFFFF], counts])
        offsets = arrays.run_offsets(owners := blocks[pairs >> 32])
        parts = np.split(triples, offsets[1:-1], axis=1)
        yield pa.record_batch(
            {
                "block": owners[offsets[:-1]],
                "side": np.full(len(parts), side, np.int32),
                "size": [part.nbytes for part in parts],
                "pairs": [
                    pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts
                ],
            }
        )


def _merge_pair_counts(partials: Iterable[pa.RecordBatch]) -> pa.Table:
    """Merge partial counts, summing ``n`` by ``word`` and ``neighbour``."""
    names, tables, pending_rows = ["word", "neighbour", "n"], [], 0

    def merge_tables() -> pa.Table:
        groups = pa.concat_tables(tables).group_by(names[:2], use_threads=False)
        return (
            groups.aggregate([("n", "sum")])
            .select([*names[:2], "n_sum"])
            .rename_columns(names)
        )

    for batch in partials:
        for size, pairs in zip(batch["size"].to_pylist(), batch["pairs"]):
            triples = np.frombuffer(
                pa.decompress(pairs.as_buffer(), size, "zstd"), np.int64
            )
            tables.append(pa.table(list(triples.reshape(3, -1)), names))
            if (pending_rows := pending_rows + len(tables[-1])) > max(
                _MERGE_PAIRS, len(tables[0])
            ):
                tables, pending_rows = [merge_tables()], 0
    return merge_tables()


def _build_block(block: int, sides: list[pa.Table], n_blocks: int) -> pa.RecordBatch:
    """Build a block's row: owned words by descending count, referenced words by owner and ID."""
    columns = [
        side[name].to_numpy() for name in ("word", "neighbour") for side in sides
    ]
    encoded = pc.dictionary_encode(pa.array(np.concatenate(columns)))
    vocab = encoded.dictionary.to_numpy()
    order, ranks = _argsort_with_ranks(vocab, vocab % n_blocks)
    vocab = vocab[order]
    counts = [side["n"].to_numpy() for side in sides]
    local_ids = np.split(
        ranks[encoded.indices.to_numpy()], np.cumsum(list(map(len, columns[:-1])))
    )
    owners = vocab % n_blocks
    order, word_to_row = _argsort_with_ranks(
        -np.bincount(local_ids[0], counts[0], len(vocab))
    )
    own = order[: np.count_nonzero(owners == block)]

    # Adjacency is symmetric, so a block can derive which blocks reference each of its words.
    packed_sides, routes = {}, [block << 32 | own]
    for name, words, neighbours, n in zip(
        ("after", "before"), local_ids[:2], local_ids[2:], counts
    ):
        row_order = np.argsort(rows := word_to_row[words], kind="stable")
        packed_sides[name] = [
            _pack(np.bincount(rows), neighbours[row_order], n[row_order])
        ]
        routes.append(owners[neighbours] << 32 | words)
    routes = np.sort(np.concatenate(routes))
    routes = routes[arrays.run_start_mask(routes)]
    offsets = arrays.run_offsets(routes >> 32)
    return pa.record_batch(
        {
            "block": [block],
            "numbers": [_pack(vocab[own], narrow=False)],
            "own": [_pack(own)],
            "routes": [
                _pack(
                    routes[offsets[:-1]] >> 32,
                    offsets,
                    word_to_row[routes & 0xFFFFFFFF],
                )
            ],
            **packed_sides,
        }
    )


def _argsort_with_ranks(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order (the last key is primary) and each item's rank in that order."""
    order = np.lexsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return order, ranks


def _pack(*columns: np.ndarray, narrow: bool = True) -> bytes:
    """Serialise non-negative integer arrays, by default each in the smallest dtype that fits."""
    if narrow:
        columns = [
            column.astype(np.min_scalar_type(column.max(initial=0)))
            for column in columns
        ]
    lists = [
        arrays.list_array(column, np.array([0, len(column)])) for column in columns
    ]
    batch = pa.record_batch(lists, list(map(str, range(len(lists)))))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.Scalar) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(value.as_py()).read_next_batch()
    return [column.values.to_numpy() for column in batch.columns]


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for block, *values in zip(*batch.columns):
            yield block.as_py(), *map(_unpack, values)


def _read_joined_blocks(
    batches: Iterable[pa.RecordBatch], n_classes: int
) -> Iterator[tuple]:
    for batch in batches:
        for packed_classes, block in zip(
            batch["known"], _read_blocks([batch.drop_columns("known")])
        ):
            yield _class_view(packed_classes.values, n_classes)[0], *block


def _class_view(
    packed_classes: pa.Array, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.packed_view(packed_classes, np.min_scalar_type(n_classes))


def _route_class_assignments(
    owner: int, routes: list[np.ndarray], **classes: np.ndarray
) -> pa.RecordBatch:
    """Pack the classes of ``owner``'s words into one row per block that references them."""
    blocks, offsets, rows = (column.astype(np.int64) for column in routes)
    packed = {
        name: arrays.packed_array(values.take(rows), offsets)
        for name, values in classes.items()
    }
    return pa.record_batch(
        {"block": blocks, "owner": np.full(len(blocks), owner), **packed}
    )


def _sum_by_class(rows, classes, counts, n_rows: int, n_classes: int) -> np.ndarray:
    return np.bincount(rows * n_classes + classes, counts, n_rows * n_classes).reshape(
        n_rows, -1
    )


def _slice_adjacency(
    side: _AdjacencyList, offsets: np.ndarray, words: slice
) -> _AdjacencyList:
    span = slice(offsets[words.start], offsets[words.stop])
    return _AdjacencyList(side.lengths[words], side.neighbours[span], side.counts[span])


def _take_adjacency(side: _AdjacencyList, words: np.ndarray) -> _AdjacencyList:
    lengths = side.lengths[words].astype(np.intp)
    pair_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(side.lengths)[words], lengths
    )
    return _AdjacencyList(lengths, side.neighbours[pair_idx], side.counts[pair_idx])


def _pairs(side: _AdjacencyList) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.arange(len(side.lengths)).repeat(side.lengths),
        side.neighbours,
        side.counts,
    )


def _get_moved_word_successors(
    adjacency: _AdjacencyList, local_classes, old, new
) -> tuple[np.ndarray, ...]:
    """Return moved words' old and new classes, and successor lists with classes and counts."""
    lengths, successors, counts = _take_adjacency(
        adjacency, moved := np.flatnonzero(old != new)
    )
    return (
        old[moved],
        new[moved],
        lengths,
        successors,
        local_classes.take(successors),
        counts,
    )


def _read_deltas(batches: Iterable[pa.RecordBatch], n_classes: int) -> Iterator[tuple]:
    """Yield the unaggregated ``_DELTAS_SCHEMA`` columns for each block of sorted proposals."""
    for block, block_batches in arrays.iter_consecutive_groups(batches, "block"):
        rows = pa.Table.from_batches(block_batches)
        owners, (moves, offsets) = rows["owner"].to_numpy(), _class_view(
            rows["moves"], n_classes
        )
        own_row = int(owners.searchsorted(block))
        old, new, lengths, successors, classes, counts = _unpack(
            rows["followers"][own_row]
        )
        changed = np.flatnonzero(
            local_delta := np.frombuffer(rows["effect"][own_row].as_py())
        )

        # Correct for bigrams whose words move in different blocks: each assumed the other was fixed.
        both_moved = np.flatnonzero(moves.take(successors) > 0)
        partners = owners.repeat(np.diff(offsets)).take(successors[both_moved])
        both_moved, partners = (
            both_moved[partners != block],
            partners[partners != block],
        )
        lengths, n = lengths.astype(np.intp), counts[both_moved].astype(float)
        old_base, new_base = (
            labels.repeat(lengths)[both_moved].astype(np.intp) * n_classes
            for labels in (old, new)
        )
        old_col = classes[both_moved]
        new_col = moves.take(successors[both_moved])
        yield (
            block,
            np.concatenate([np.full(len(changed), block), *[partners] * 4]),
            np.concatenate(
                [
                    changed,
                    new_base + new_col,
                    new_base + old_col,
                    old_base + new_col,
                    old_base + old_col,
                ]
            ),
            np.concatenate([local_delta[changed], n, -n, -n, n]),
        )


def _sum_across_partitions(
    rows: DataFrame, sum_partition: Callable, n_classes: int
) -> np.ndarray:
    # Collects one matrix per task, and there are no more tasks than cores.
    partials = rows.mapInArrow(sum_partition, "totals binary")
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        totals = partials.select("totals").toArrow()["totals"]
    matrices, _ = arrays.packed_view(totals, np.float64)
    return matrices.reshape(-1, n_classes, n_classes).sum(axis=0)


def _run_exchange_sweep(
    own, sides: list[_AdjacencyList], classes, totals, skip_probability: float, rng
) -> tuple:
    """Move ``own`` words to their highest-gain classes and return the new classes and totals."""
    classes, totals, n_classes = classes.copy(), totals.copy(), len(totals)
    sides = [side._replace(lengths=side.lengths.astype(np.intp)) for side in sides]
    own = own.astype(np.intp)
    offsets = [arrays.lengths_to_offsets(side.lengths) for side in sides]
    counts = np.add.reduceat(sides[0].counts, offsets[0][:-1], dtype=np.int64)
    weights = np.maximum(counts / (_STEP_SHARE * totals.sum()), 1 / _STEP_WORDS)
    for step in arrays.iter_bounded_slices(weights, 1):
        if rng.random() < skip_probability:
            continue
        words, n = own[step], counts[step]
        contexts = [
            _slice_adjacency(side, bounds, step) for side, bounds in zip(sides, offsets)
        ]
        if len(words) >= _BOUNDED_WORDS:
            if not len(
                candidates := np.flatnonzero(
                    _may_move(words, contexts, n, classes, totals)
                )
            ):
                continue
            words, n, contexts = (
                words[candidates],
                n[candidates],
                [_take_adjacency(x, candidates) for x in contexts],
            )
        gains = _compute_likelihood_gains(
            words, list(map(_pairs, contexts)), n, classes, totals
        )
        gains[:, 0] = -np.inf
        word_idx = np.arange(len(words))
        old = classes[words].astype(np.intp)
        best = gains.argmax(1)
        moves = np.flatnonzero(
            (old > 0) & (gains[word_idx, best] > gains[word_idx, old] + 1e-9 * n)
        )
        if not len(moves):
            continue

        old, new = old[moves], best[moves]
        outgoing, incoming = (_pairs(_take_adjacency(side, moves)) for side in contexts)
        next_classes = classes.take(outgoing[1])
        prev_classes = classes.take(incoming[1])
        classes[words[moves]] = new
        # If both words of a bigram move, count it only on the first word's side.
        unmoved_counts = incoming[2] * (classes.take(incoming[1]) == prev_classes)
        for sign, labels, next_labels in (
            (-1, old, next_classes),
            (1, new, classes.take(outgoing[1])),
        ):
            totals += sign * _sum_by_class(
                labels[outgoing[0]], next_labels, outgoing[2], n_classes, n_classes
            )
            totals += (
                sign
                * _sum_by_class(
                    labels[incoming[0]],
                    prev_classes,
                    unmoved_counts,
                    n_classes,
                    n_classes,
                ).T
            )
    return classes, totals


def _may_move(
    words, sides: list[_AdjacencyList], counts, classes, totals: np.ndarray
) -> np.ndarray:
    """Return False for words whose current class provably maximises ``_compute_likelihood_gains``.

    A word changes no total by more than twice its count. The derivatives of x log x at the ends of
    that range bound each bigram's gain: from above in other classes, from below in the current one.
    """
    n_words = len(words)
    n_classes = len(totals)
    old = classes[words].astype(np.intp)
    word_idx = np.arange(n_words)
    max_delta = 2 * counts.max()
    size_slopes = _x_log_x_derivative(totals.sum(axis=1))
    upper, lower = (
        np.concatenate([slopes.T, slopes]) - size_slopes
        for slopes in (
            _x_log_x_derivative(totals + max_delta),
            _x_log_x_derivative(totals - max_delta),
        )
    )
    upper = upper.astype(np.float32)
    current_bounds = 0
    contexts = []
    for side_offset, (lengths, neighbours, n) in zip((0, n_classes), sides):
        rows = word_idx.repeat(lengths)
        context = classes.take(neighbours).astype(np.intp) + side_offset
        current_bounds += np.bincount(
            rows, lower.take(context * n_classes + old[rows]) * n, n_words
        )
        # The bounds do not cover self-bigrams, where both ends change class together.
        current_bounds[rows[neighbours == words[rows]]] = -np.inf
        contexts.append((rows, context, n))

    if max_delta == 2:
        move_bounds = upper.take(contexts[0][1], axis=0)
        move_bounds += upper.take(contexts[1][1], axis=0)
    else:
        context_counts = np.zeros(n_words * len(upper), np.float32)
        for rows, context, n in contexts:
            np.add.at(context_counts, rows * len(upper) + context, n.astype(np.float32))
        move_bounds = context_counts.reshape(n_words, -1) @ upper
    move_bounds[:, 0] = move_bounds[word_idx, old] = -np.inf
    best = move_bounds[word_idx, move_bounds.argmax(axis=1)]
    return (best + _ROUNDING * len(upper) * counts >= current_bounds) | (
        counts > _EXACT_COUNTS
    )


def _x_log_x_derivative(counts: np.ndarray) -> np.ndarray:
    """Return the derivative of ``_x_log_x``."""
    return np.log(np.maximum(counts, 1.0)) + (counts >= 1)


def _compute_likelihood_gains(
    words, pairs, counts, classes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood gain per class, after removing only it from the totals.

    ``pairs`` holds the words' successors, then their predecessors, as (rows, neighbours, counts).
    """
    n_words = len(words)
    n_classes = len(totals)
    old = classes[words].astype(np.intp)
    diagonal = totals.diagonal().copy()
    sizes = totals.sum(axis=1)
    rows, neighbours, n = pairs[0]
    self_pairs = np.flatnonzero(neighbours == words.take(rows))
    self_counts = np.bincount(rows[self_pairs], n[self_pairs], n_words)
    # Word-by-class matrices are flattened because NumPy's 1-D indexing is much faster than 2-D.
    current_idx = np.arange(n_words) * n_classes + old
    outgoing, incoming = (
        _sum_by_class(word_idx, classes.take(adjacent), n, n_words, n_classes).ravel()
        for word_idx, adjacent, n in pairs
    )
    outgoing[current_idx] -= self_counts
    incoming[current_idx] -= self_counts

    unique_counts, inverse = np.unique(counts, return_inverse=True)
    gains = (
        (-2 * _x_log_x_delta(sizes, unique_counts[:, None]))
        .take(inverse, axis=0)
        .ravel()
    )
    n_within = outgoing[current_idx] + incoming[current_idx] + self_counts
    current_gains = _x_log_x_delta(
        diagonal[old] - n_within, n_within
    ) - 2 * _x_log_x_delta(sizes[old] - counts, counts)
    overlap_mask = np.ones(len(gains), bool)
    for side, opposite, cells in (
        (outgoing, incoming, totals.T.copy()),
        (incoming, outgoing, totals),
    ):
        nonzero = np.flatnonzero(is_nonzero := side > 0)
        overlap_mask &= is_nonzero
        rows, n = nonzero // n_classes, side[nonzero]
        context_class = nonzero - rows * n_classes
        current_class = old[rows]
        gains += _sum_x_log_x_deltas(cells, rows, context_class, n, n_words).ravel()
        cell = cells.take(context_class * n_classes + current_class)
        current_gains += np.bincount(
            rows,
            _x_log_x_delta(cell - n, n) * (context_class != current_class),
            n_words,
        )
        # Correct cells that lose the word's bigrams on this side and gain those on the other side.
        affected = np.flatnonzero((added := opposite[current_idx][rows]) > 0)
        cell, added = cell[affected], added[affected]
        gains[nonzero[affected]] += _x_log_x_delta(
            cell - n[affected], added
        ) - _x_log_x_delta(cell, added)

    # Outgoing, incoming and self-bigrams all add to the same diagonal cell.
    overlap_mask.reshape(n_words, n_classes)[self_counts > 0] = True
    rows = (nonzero := np.flatnonzero(overlap_mask)) // n_classes
    cell = diagonal[nonzero - rows * n_classes]
    n_out = outgoing[nonzero]
    n_in = incoming[nonzero]
    gains[nonzero] += _x_log_x_delta(
        cell + n_out, n_in + self_counts[rows]
    ) - _x_log_x_delta(cell, n_in)
    gains[current_idx] = current_gains
    return gains.reshape(n_words, n_classes)


def _sum_x_log_x_deltas(
    cells: np.ndarray, rows, classes, counts, n_rows: int
) -> np.ndarray:
    """Sum ``_x_log_x_delta(cells[class], count)`` by row. ``rows`` must be sorted."""
    terms, inverse = np.unique(
        counts.astype(np.int64) * len(cells) + classes, return_inverse=True
    )
    # Append a zero term, used to pad rows that have fewer terms than others.
    added, term_classes = np.divmod(np.append(terms, 0), len(cells))
    deltas = _x_log_x(cells.take(term_classes, axis=0) + added.astype(float)[:, None])
    deltas -= _x_log_x(cells).take(term_classes, axis=0)
    lengths = np.bincount(rows, minlength=n_rows)
    padded = np.full((lengths.max(), n_rows), len(terms))
    sums = np.empty((n_rows, len(cells)))
    padded[np.arange(len(rows)) - arrays.lengths_to_offsets(lengths)[rows], rows] = (
        inverse
    )
    for start in range(0, n_rows, _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        deltas.take(padded[: lengths[chunk].max(), chunk], axis=0).sum(
            axis=0, out=sums[chunk]
        )
    return sums


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    return np.multiply(np.log(terms, out=terms), counts, out=terms)
