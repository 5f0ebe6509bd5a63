"""A stored table that applies one upsert per micro-batch with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ladle.sources.scratch import materialise
from ladle.sources.stored import Layer, StoredTable, flatten


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, stored as layers of per-batch changes.

    Each batch uses its batch ID as the version number, so replays after a restart are detected.
    A layer is compacted only once newer layers hold ``growth`` times its row count. Small batches
    therefore leave most of the table untouched, and both the layer count and write amplification
    grow logarithmically with table size.

    Files are sorted by key and can be partitioned by some of the key columns, so lookups can skip
    irrelevant key ranges.
    """

    stored: StoredTable
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    growth: int = 2

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self.stored.latest() is None

    def has_batch(self, batch_id: int) -> bool:
        """Return True if this batch has already been committed."""
        latest = self.stored.latest()
        return latest is not None and latest.number >= batch_id

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.stored.read()

    def rows_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame | None:
        """Look up the non-null keys in ``keys_df`` in the snapshot preceding ``batch_id``.

        Returns None if there is no earlier batch. ``keys_df`` is evaluated more than once.
        """
        if not (layers := self.stored.layers(before=batch_id)):
            return None
        in_range = build_range_filter(keys_df)
        distinct_keys_df = keys_df.distinct()
        matched_dfs = (
            layer.rows.filter(in_range).join(distinct_keys_df, keys_df.columns, "semi")
            for layer in layers
        )
        return flatten(
            [layer._replace(rows=df) for layer, df in zip(layers, matched_dfs)]
        )

    def with_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch with the previously stored rows for its keys, using the batch's columns."""
        if self.is_empty():
            return df
        df = materialise(df)
        existing_df = self.rows_before(batch_id, df.select(*self.key))
        return df if existing_df is None else df.union(existing_df.select(*df.columns))

    def insert_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the distinct keys not seen in any earlier batch."""
        new_keys_df = materialise(df.select(*self.key).distinct())
        if (existing_df := self.rows_before(batch_id, new_keys_df)) is not None:
            new_keys_df = materialise(
                new_keys_df.join(existing_df, list(self.key), "anti")
            )
        self.upsert(new_keys_df, batch_id)
        return new_keys_df

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have unique keys. No-op if the batch is committed."""
        if self.has_batch(batch_id):
            return
        layers = self.stored.layers()
        sizes = [max(layer.row_count, 1) for layer in layers]
        compaction_candidates = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= self.growth * size
        )
        num_retained = next(compaction_candidates, len(layers))
        df = flatten(
            [*layers[num_retained:], Layer(changes_df, list(self.key))]
        ).select(*changes_df.columns)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df = df.sortWithinPartitions(*self.partition_by, *self.key)
        layer, label = (
            (Layer(df, list(self.key)), "changes")
            if num_retained
            else (Layer(df), "full")
        )
        first_version = (
            layers[num_retained].first if num_retained < len(layers) else batch_id
        )
        self.stored.add(
            layer._replace(first=first_version), batch_id, self.partition_by, label
        )


def build_range_filter(df: DataFrame) -> Column:
    """Build a predicate from the min and max of each column in ``df``, so scans can skip files."""
    min_max_exprs = [
        agg_fn(name).cast("string") for name in df.columns for agg_fn in (F.min, F.max)
    ]
    bounds = iter(df.agg(*min_max_exprs).first())
    in_range = lit(True)
    for name, dtype in df.dtypes:
        in_range &= col(name).between(
            *(lit(next(bounds)).cast(dtype) for _ in range(2))
        )
    return in_range
