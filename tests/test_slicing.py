"""Test that sliced windows match native windows and split skewed groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    last,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from ladle.functions.ordering import asc_nulls_last
from ladle.operators.running import (
    RunningMax,
    PreviousNonNull,
    RunningMin,
    PrecedingValues,
    Rank,
    RunningSum,
)
from ladle.operators.slicing import MIN_SLICE_ROWS_SETTING, SlicedGroups
from ladle.session import session_settings
from tests.support import assert_rows, collect_tuples

# SQL expressions that derive the partition key and sort key from ``id``. Null and 0 are hot keys.
KEY_EXPRESSION = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 500 END"
SORT_EXPRESSIONS = {
    "spread": "nullif(pmod(hash(id), 100000), 7)",
    "mostly one value": "IF(id % 10 = 0, pmod(hash(id), 9), 4)",
    "mostly null": "IF(id % 10 = 0, id, NULL)",
}


@pytest.fixture(params=SORT_EXPRESSIONS)
def rows(spark, as_if_large, request):
    value_expr = "nullif(pmod(hash(id, 1), 50), 3)"
    return spark.range(0, 6000, numPartitions=16).selectExpr(
        "id",
        f"{KEY_EXPRESSION} AS key",
        f"{SORT_EXPRESSIONS[request.param]} AS step",
        f"{value_expr} AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_and_running_aggregates_match_native_window_with_ties(rows, keys):
    sliced_df = SlicedGroups(rows, keys, ["step"]).running(
        rows,
        rank=Rank(),
        total=RunningSum("id"),
        low=RunningMin("value"),
        high=RunningMax("id"),
    )
    window = Window.partitionBy(*keys).orderBy(*asc_nulls_last("step"))
    native_exprs = [rank(), F.sum("id"), F.min("value"), F.max("id")]
    assert_rows(
        sliced_df,
        collect_tuples(rows.select("*", *[expr.over(window) for expr in native_exprs])),
    )


@pytest.mark.parametrize("kept", ["true", "id % 97 = 0"])
def test_lookback_spans_small_and_empty_slices(rows, kept):
    sparse_id = when(col("id") % 485 == 0, col("id"))
    sliced_df = SlicedGroups(rows, ["key"], ["step"]).running(
        rows.filter(kept),
        then_by=["id"],
        last=PreviousNonNull(sparse_id),
        before=PrecedingValues("id", 3),
    )
    window = Window.partitionBy("key").orderBy(*asc_nulls_last("step", "id"))
    expected_df = rows.filter(kept).select(
        "*",
        last(sparse_id, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        collect_list("id").over(window.rowsBetween(-3, -1)),
    )
    assert_rows(sliced_df, collect_tuples(expected_df))


def test_duplicate_rows_get_consecutive_row_numbers(rows, monkeypatch):
    monkeypatch.setattr("ladle.operators.slicing._RUN_ROWS", 70)
    duplicates_df = rows.select("key", "step")
    numbered_df = SlicedGroups(duplicates_df, ["key"], ["step"]).number(
        duplicates_df, "number"
    )
    window = Window.partitionBy("key").orderBy(*asc_nulls_last("step"))
    assert_rows(
        numbered_df,
        collect_tuples(duplicates_df.select("*", row_number().over(window))),
    )


def test_slicing_scales_to_large_shuffle_partition_counts(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr("id", "id % 2 AS key")
    settings = {"spark.sql.shuffle.partitions": "8192", MIN_SLICE_ROWS_SETTING: "1"}
    with session_settings(spark, settings):
        groups = SlicedGroups(df, ["key"], ["id"])
    assert groups.arrange(df).select(*groups.partition).distinct().count() > 20_000
    assert (
        groups.running(df, rank=Rank()).filter("rank = id div 2 + 1").count() == 200_000
    )


@pytest.mark.parametrize("order", SORT_EXPRESSIONS)
def test_skewed_group_is_split_across_partitions(spark, order):
    df = spark.range(0, 1_500_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{SORT_EXPRESSIONS[order]} AS step"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        ranked_df = SlicedGroups(df, ["key"], ["step"]).running(df, rank=Rank())
        by_partition = ranked_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        row_counts = [
            count
            for _, count in collect_tuples(by_partition.agg(count_if(col("rank") > 0)))
        ]
    assert sum(row_counts) == 1_500_000
    assert max(row_counts) < 0.15 * sum(row_counts)
