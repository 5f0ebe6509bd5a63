"""Skew-tolerant joins and helpers for broadcasts, shuffles and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id, xxhash64

BROADCAST_LIMIT_SETTING = "spark.ladle.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def max_type_size_bytes(dtype: str) -> int | None:
    """Return an upper bound on the value size for a Spark type string, or None if unbounded."""
    if any(
        type_name in dtype
        for type_name in ("string", "binary", "array", "map", "variant")
    ):
        return None
    return _BYTES_PER_FIELD * (1 + dtype.count(":"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its uncompressed size, erring on the high side."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if max_type_size_bytes(dtype) is None:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Broadcast the lookup side of a join if it is within the threshold, else rebalance it.

    Scans ``df`` to estimate its size unless the caller provides an upper bound in ``size_bytes``.
    """
    if size_bytes is None:
        size_bytes = estimate_size_bytes(df)
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        return broadcast(df)
    return prepare_for_skew_join(df)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated join side so that adaptive query execution can split hot keys.

    Spark splits a skewed partition only if both sides come straight from a shuffle. A side that
    was just grouped by the join key skips that shuffle, which would leave all of the other side's
    rows for a hot key in one task.
    """
    return df.hint("rebalance")


def join_to_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame aggregated by the join keys."""
    return rows.join(
        prepare_for_skew_join(agg_df),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def shuffled(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into exactly ``tasks`` partitions, or use the session default."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def shuffled_once(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` so that all downstream branches reuse the same exchange and scan.

    Spark reuses only identical exchanges, and would push each branch's filters and projections
    below this one. An always-true, non-deterministic predicate on all columns blocks that pushdown.
    """
    pushdown_barrier = (spark_partition_id() >= 0) | (xxhash64(*rows.columns) == 0)
    return shuffled(rows, *keys, tasks=tasks).filter(pushdown_barrier)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
