"""Skew-tolerant ordered window functions over groups of any size.

A standard window sorts each group in a single task, which fails when a bot session or a major
account holds a third of a table. This module detects such hot groups from a small sample and
range-partitions each into consecutive *slices*. Windows run per slice, and a one-row summary of
each slice is carried forward to later slices. The sample only determines the slice boundaries:
results are exact wherever they fall. Other groups are not split, and without hot groups the plan
is a standard window.

For large tables, the shuffle partition count scales with the row count, so neither the slice size
nor a task's share of the unsplit groups grows with the table.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    expr,
    from_json,
    get,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from ladle.functions.ordering import asc_nulls_last, sort_key
from ladle.operators.joins import (
    broadcast_if_small,
    max_type_size_bytes,
    shuffled,
    shuffled_once,
)
from ladle.operators.running import RunningMeasure, Rank, RowNumber, RunningSum
from ladle.session import session_settings, small_table_tasks, task_count
from ladle.sources.scratch import materialise

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.ladle.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
ROWS_PER_TASK_SETTING = "spark.ladle.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Shuffle blocks grow quadratically with the task count, so only session config can exceed this cap.
MAX_TASKS = 32_768

# Caps the sample at about MAX_SLICE_BOUNDARIES * SAMPLES_PER_SLICE rows, regardless of table size.
MAX_SLICE_BOUNDARIES = 32_768
SAMPLES_PER_SLICE = 64
SLICES_PER_TASK = 8

# Collapsed duplicates are expanded back into rows in batches of this size.
_RUN_ROWS = 10_000
# Keep microseconds; JSON would otherwise round boundary timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries of the hot groups, as sorted JSON-encoded positions."""

    positions: list[str]
    position_type: str
    hot_groups: set[int]
    has_heavy_ties: bool
    longest_key_bytes: int

    def every(self, start: int = 0, step: int = 1) -> Column:
        """Return every ``step``-th boundary from ``start`` as a constant array."""
        json_array = f"[{','.join(self.positions[start::step])}]"
        return from_json(
            lit(json_array), f"array<{self.position_type}>", _JSON_TIMESTAMP_OPTIONS
        )


class SlicedGroups:
    """A table grouped by ``keys``, with each group sorted by ``order`` ascending, nulls last.

    The constructor counts ``rows`` and samples those columns, so pass a DataFrame that is cheap
    to scan. Methods accept that DataFrame or any derived from it that retains the columns.
    The count and sample are reused for ``other_orders``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *other_orders: Sequence[str],
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.row_count = rows.count()
        sort_orders = [tuple(columns) for columns in (order, *other_orders)]
        self._spark = rows.sparkSession
        self._tasks = _choose_partition_count(self._spark, self.row_count)
        num_partitions = self._tasks or task_count(self._spark)
        boundaries = _find_slice_boundaries(
            rows, self.row_count, num_partitions, self.keys, sort_orders
        )
        self._cuts_by_order = dict(zip(sort_orders, boundaries))

    def in_order(self, order: Sequence[str]) -> SlicedGroups:
        """Return a copy that sorts the same groups by one of the ``other_orders``."""
        reordered = copy.copy(self)
        reordered.order = list(order)
        return reordered

    @property
    def has_hot_groups(self) -> bool:
        """Whether any group is split into slices."""
        return self._cuts is not None

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice in the output of ``arrange``."""
        return [*self.keys, SLICE]

    def arrange(self, rows: DataFrame, shared: bool = False) -> DataFrame:
        """Repartition by slice so that deduplication and ``running`` share a single shuffle.

        If duplicates of one row would overflow a slice, the shuffle is left to the subsequent
        aggregation, which combines them map-side. Set ``shared`` when several branches of a plan
        read the rows in full; see ``shuffled_once``.
        """
        labelled = self._label(rows)
        if not (keys := self._window_keys) or (
            self._cuts and self._cuts.has_heavy_ties
        ):
            return labelled
        return (shuffled_once if shared else shuffled)(
            labelled, *keys, tasks=self._tasks
        )

    def sized_shuffles(self) -> AbstractContextManager[None]:
        """Return a context whose actions aggregate and join with the windows' partition count."""
        settings = {
            "spark.sql.shuffle.partitions": str(self._tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        return session_settings(self._spark, settings if self._tasks else {})

    def finish(self, result: DataFrame) -> DataFrame:
        """Apply ``sized_shuffles`` to a result, materialising it eagerly if the table is large."""
        with self.sized_shuffles():
            return materialise(result) if self._tasks else result

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Assign unique row numbers from 1 within each group, even to duplicate rows."""
        tiebreakers = [
            column for column in rows.columns if column not in self.keys + self.order
        ]
        if not (self._cuts and self._cuts.has_heavy_ties):
            return self.running(rows, then_by=tiebreakers, **{name: RowNumber()})

        # Collapse duplicates for numbering, then expand them in batches spread across tasks.
        deduplicated = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
        cumulative = self.running(
            deduplicated, then_by=tiebreakers, _last=RunningSum("_copies")
        )
        start = col("_last") - col("_copies") + 1
        batches = cumulative.withColumn(
            "_run", explode(sequence(start, "_last", lit(_RUN_ROWS)))
        )
        row_numbers = sequence("_run", least(col("_run") + (_RUN_ROWS - 1), "_last"))
        repartitioned = batches.repartition(
            task_count(rows.sparkSession), *self.keys, "_run"
        )
        return repartitioned.select(*rows.columns, explode(row_numbers).alias(name))

    def rank_in_slice(
        self, rows: DataFrame, name: str, then_by: Sequence[str] = ()
    ) -> DataFrame:
        """Rank rows within each slice, for callers that then aggregate per slice.

        Unlike ``running``, this needs no second pass over the hot groups.
        """
        window = Window.partitionBy(*self._window_keys).orderBy(
            *asc_nulls_last(*self.order, *then_by)
        )
        return self._label(rows).withColumn(name, Rank().local(window))

    def running(
        self, rows: DataFrame, then_by: Sequence[str] = (), **measures: RunningMeasure
    ) -> DataFrame:
        """Add one column per measure. ``then_by`` breaks ties among otherwise distinct rows."""
        order = [*self.order, *then_by]
        columns = [name for name in rows.columns if name != SLICE]
        if self._cuts is None:
            window = Window.partitionBy(*self.keys).orderBy(*asc_nulls_last(*order))
            if self._tasks and self.keys and SLICE not in rows.columns:
                rows = shuffled(rows, *self.keys, tasks=self._tasks)
            return rows.select(
                *columns, *[m.local(window).alias(n) for n, m in measures.items()]
            )

        # Rows on a boundary all tie, so the slice summary covers them and they need not be colocated.
        salt_ties = self._cuts.has_heavy_ties and not then_by
        all_tied = col(SLICE) % 2 == 1 if salt_ties else lit(False)
        labelled = self._label(rows)
        window_df, window_keys = labelled, self.partition
        if salt_ties:
            window_df = labelled.withColumn(
                "_part", when(all_tied, spark_partition_id())
            )
            window_keys = [*window_keys, "_part"]
        window = Window.partitionBy(*window_keys).orderBy(*asc_nulls_last(*order))
        local_exprs = {name: m.local(window) for name, m in measures.items()}
        byte_sizes = [
            max_type_size_bytes(dtype)
            for _, dtype in window_df.select(*local_exprs.values()).dtypes
        ]
        if all(byte_sizes) and SLICE not in rows.columns:
            window_df = labelled = shuffled_once(
                window_df, *window_keys, tasks=self._tasks
            )
        elif self._tasks and SLICE not in rows.columns:
            window_df = shuffled(window_df, *window_keys, tasks=self._tasks)

        result_columns = []
        for name, measure in measures.items():
            carry = col(f"_carried_{name}")
            result = measure.combine(carry, col(name))
            if measure.includes_ties:
                result = when(all_tied, carry).otherwise(result)
            result_columns.append(result.alias(name))
        carry_df = self._carries(labelled, order, measures, all_tied)
        if all(byte_sizes):
            # A group with n boundaries has at most 2n + 1 slices.
            row_bytes = (
                sum(byte_sizes)
                + self._cuts.longest_key_bytes
                + max_type_size_bytes("int")
            )
            carry_df = broadcast_if_small(
                carry_df, 3 * len(self._cuts.positions) * row_bytes
            )
        else:
            carry_df = broadcast_if_small(materialise(carry_df))
        join_condition = [
            col(key).eqNullSafe(col(f"_of_{key}")) for key in self.partition
        ]
        joined = window_df.withColumns(local_exprs).join(
            carry_df, join_condition, "left"
        )
        return joined.select(*columns, *result_columns)

    @property
    def _cuts(self) -> _SliceBoundaries | None:
        return self._cuts_by_order[tuple(self.order)]

    @property
    def _window_keys(self) -> list[str]:
        return self.partition if self._cuts else self.keys

    def _label(self, rows: DataFrame) -> DataFrame:
        """Add the slice id: twice the number of boundaries below the row, plus 1 if on a boundary."""
        if SLICE in rows.columns:
            return rows
        if self._cuts is None:
            return rows.withColumn(SLICE, lit(0))

        # Binary search, with one projection per step so that it stays in codegen.
        position = _sort_position(self.keys, self.order).cast(self._cuts.position_type)
        search_df = rows.withColumns({"_position": position, SLICE: lit(0)})
        for bit in reversed(range(len(self._cuts.positions).bit_length())):
            midpoint = get(self._cuts.every(2**bit - 1, 2 ** (bit + 1)), SLICE)
            search_df = search_df.withColumn("_cut", midpoint)
            search_df = search_df.withColumn(
                SLICE, expr(f"2 * {SLICE} + IF(_cut < _position, 1, 0)")
            )
        search_df = search_df.withColumn("_cut", get(self._cuts.every(), SLICE))
        slice_id = expr(f"2 * {SLICE} + IF(_cut = _position, 1, 0)")
        return search_df.select(*rows.columns, slice_id.alias(SLICE))

    def _carries(
        self,
        labelled: DataFrame,
        order: list[str],
        measures: dict[str, RunningMeasure],
        all_tied: Column,
    ) -> DataFrame:
        """Return one row per hot-group slice, with each measure's carry from preceding slices."""
        row_window = Window.partitionBy(*self.partition).orderBy(
            *asc_nulls_last(*order)
        )
        summaries = (
            labelled.withColumn("_group", _group_hash(self.keys))
            .filter(f"_group IN ({', '.join(map(str, self._cuts.hot_groups))})")
            .withColumns(
                {name: m.contribution(row_window) for name, m in measures.items()}
            )
            .groupBy(*self.partition)
            .agg(
                *[
                    m.summarise(col(n), sort_key(*order)).alias(n)
                    for n, m in measures.items()
                ]
            )
        )
        # A group's summaries all go to one task, but the boundary count limits how many there are.
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        columns = [col(key).alias(f"_of_{key}") for key in self.partition]
        for name, measure in measures.items():
            carry = measure.carry(col(name), slice_window)
            if measure.includes_ties:
                carry = when(all_tied, measure.combine(carry, col(name))).otherwise(
                    carry
                )
            columns.append(carry.alias(f"_carried_{name}"))
        return summaries.select(*columns)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: those groups just share slice boundaries."""
    return xxhash64(lit(0), *keys)


def _sort_position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_group_hash(keys).alias("group"), sort_key(*order).alias("key"))


def _choose_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the shuffle partition count for ``row_count`` rows, or None if one per core suffices."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = min(math.ceil(row_count / rows_per_task), MAX_TASKS)
    return (
        max(num_partitions, task_count(spark))
        if num_partitions > small_table_tasks(spark)
        else None
    )


def _find_slice_boundaries(
    rows: DataFrame,
    row_count: int,
    num_partitions: int,
    keys: list[str],
    sort_orders: list[tuple[str, ...]],
) -> list[_SliceBoundaries | None]:
    """Pick boundaries at a fixed stride through each group's sample; small groups get none."""
    spark = rows.sparkSession
    rows_per_slice = math.ceil(
        row_count / min(MAX_SLICE_BOUNDARIES, SLICES_PER_TASK * num_partitions)
    )
    if keys:
        min_slice_rows = spark.conf.get(
            MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
        )
        rows_per_slice = max(rows_per_slice, int(min_slice_rows))
    if row_count <= rows_per_slice:
        return [None] * len(sort_orders)

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    columns = dict.fromkeys(name for names in (keys, *sort_orders) for name in names)
    positions = {
        f"position_{i}": _sort_position(keys, order)
        for i, order in enumerate(sort_orders)
    }
    sample = rows.select(*columns).sample(stride / rows_per_slice, seed=0)
    sample = sample.withColumns({"_group": _group_hash(keys), **positions})
    row_numbers = [
        F.row_number().over(Window.partitionBy("_group").orderBy(p)) for p in positions
    ]
    boundary_rows = (
        sample.select(
            col("_group").alias("group"),
            octet_length(to_json(struct("_group", *keys))).alias("key_bytes"),
            array(*row_numbers).alias("numbers"),
            array(
                *[to_json(position, _JSON_TIMESTAMP_OPTIONS) for position in positions]
            ).alias("texts"),
        )
        .filter(exists("numbers", lambda row_number: row_number % stride == 0))
        .collect()
    )
    if not boundary_rows:
        return [None] * len(sort_orders)

    hot_groups = {row.group for row in boundary_rows}
    key_bytes = max(row.key_bytes for row in boundary_rows)
    results = []
    for i, position in enumerate(positions):
        candidates = sorted(
            (row.group, row.numbers[i], row.texts[i]) for row in boundary_rows
        )
        boundaries = [
            position_json
            for _, row_number, position_json in candidates
            if row_number % stride == 0
        ]
        distinct = list(dict.fromkeys(boundaries))
        dtype = sample.schema[position].dataType.simpleString()
        results.append(
            _SliceBoundaries(
                distinct, dtype, hot_groups, len(distinct) < len(boundaries), key_bytes
            )
        )
    return results
