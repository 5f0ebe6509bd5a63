"""Exact medians from value counts, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its ``count`` and a median flag, ``is_middle``.

    Rows are aggregated first, so the window sees only a group's distinct values. Use this for
    values with a bounded range, such as rounded miles or the seconds of a reporting period.
    Nulls are counted like any other value but are excluded from the median.
    """
    group_window = Window.partitionBy(*keys)
    weight = when(isnotnull(value_col), col("count"))
    running_total = F.sum(weight).over(group_window.orderBy(value_col))
    total = F.sum(weight).over(group_window)
    is_middle = (2 * running_total >= total) & (2 * (running_total - weight) <= total)
    return df.groupBy(*keys, value_col).count().withColumn("is_middle", is_middle)


def histogram_median(value_col: str) -> Column:
    """Aggregate ``build_histogram`` output to the middle value, or the mean of the middle two."""
    return avg(when(col("is_middle"), col(value_col)))


def histogram_mean(value_col: str) -> Column:
    """Aggregate ``build_histogram`` output to the mean of the non-null values."""
    weight = when(isnotnull(value_col), col("count"))
    return F.sum(col(value_col).cast("double") * weight) / F.sum(weight)
