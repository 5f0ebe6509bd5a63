"""Sort orders. Throughout the library null sorts as the largest value, unlike Spark's default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ``orderBy`` expressions that sort each column ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts in ``asc_nulls_last`` order, preserving the column names.

    ``F.min(sort_key(...))`` selects a group's first row with a plain aggregation.
    """
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
