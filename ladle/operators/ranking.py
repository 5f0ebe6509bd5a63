"""Select the top-k rows per group and pivot ranks into columns.

A rank filter directly above its window lets Spark apply the limit within each task before the
shuffle, so a skewed group shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, rank, row_number

from ladle.functions import ColumnLike


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
    with_ties: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    If ``with_ties`` is set, tied rows share a rank and leave a gap after it, so a group may return
    more than ``k`` rows.
    """
    rank_expr = rank() if with_ties else row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k}").withColumn(
        rank_col, expr(f"bigint({rank_col})")
    )


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], item_col: str, cost_col: str, k: int
) -> DataFrame:
    """Return each group's ``k`` distinct items with the lowest minimum cost, breaking ties by item."""
    df = df.select(*keys, item_col, cost_col)
    if k > 1:
        df = df.groupBy(*keys, item_col).agg(F.min(cost_col).alias(cost_col))
    return top_k(df, keys, [cost_col, item_col], k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_first").drop("_first")


def most_common(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Return the weighted mode of each group, ignoring nulls and taking the lowest value on ties.

    If ``keys`` is empty, all rows form one group.
    """
    totals = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.sum(weight).alias(weight))
    )
    order_by = [desc(weight), value_col]
    modes = (
        first_per_group(totals, keys, order_by)
        if keys
        else totals.orderBy(*order_by).limit(1)
    )
    return modes.drop(weight)


def value_at_rank(value_col: str, target_rank: int, rank_col: str = "rank") -> Column:
    """Return an aggregate for the maximum value at ``target_rank``, or null if no row has it."""
    return expr(f"max(CASE WHEN {rank_col} = {target_rank} THEN {value_col} END)")


def concat_by_rank(value_col: str, rank_col: str = "rank") -> Column:
    """Return an aggregate that concatenates top-k values by rank, then value, keeping duplicates."""
    return expr(
        f"listagg(CAST({value_col} AS STRING), ', ') WITHIN GROUP (ORDER BY {rank_col}, {value_col})"
    )
