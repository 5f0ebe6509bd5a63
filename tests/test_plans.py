"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, spark_partition_id

from ladle.extracts import orders as order_extracts
from ladle.operators import similarity
from ladle.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_to_aggregate,
)
from ladle.operators.slicing import MIN_SLICE_ROWS_SETTING
from ladle.plans import delivery, quality, recipes, reports, sessions
from ladle.plans.inputs import read_events
from ladle.session import session_settings
from tests.support import get_executed_plan, collect_tuples

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 300_000, numPartitions=16)
    df = df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    small_partition_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | small_partition_settings):
        joined_df = join_to_aggregate(df, df.groupBy("key").count(), "key")
        result_df = joined_df.agg(F.sum(col("id") * col("count")))
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("text_length, is_broadcast", [(10, True), (10_000, False)])
def test_table_is_broadcast_only_below_size_limit(spark, text_length, is_broadcast):
    lookup_df = spark.range(100).selectExpr(
        "id", f"array(repeat('x', {text_length})) AS texts"
    )
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_LIMIT_SETTING: "100000"}
    ):
        joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "job",
    [reports.nearest_supplier, reports.affected_customers, delivery.distance_matrix],
)
def test_lookup_over_size_limit_is_not_broadcast(spark, messy_dir, as_if_large, job):
    assert "Broadcast" not in get_executed_plan(job(spark, messy_dir))


@pytest.mark.parametrize(
    "job",
    [reports.top_urgent_lines, reports.customer_preferences, reports.nearest_supplier],
)
def test_per_customer_window_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit \[customer_.*Partial",
        get_executed_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize("job", [sessions.sequence_events, quality.event_lateness])
def test_unused_payload_column_is_pruned(spark, sample_dir, job):
    assert "event_details" not in get_executed_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        sessions.searches_before_view,
        sessions.inactivity_visits,
        sessions.burst_sessions,
    ],
)
def test_events_are_shuffled_once_without_session_skew(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("Exchange ") == 1


@pytest.mark.parametrize(
    "job, most_scans",
    [
        (reports.site_metrics, 2),
        (reports.session_summary, 1),
        (sessions.sequence_events, 1),
        (sessions.human_session_summary, 2),
        (quality.load_activity, 1),
    ],
)
def test_sliced_events_are_counted_and_sampled_once_with_bounded_scans(
    spark, sample_dir, job, most_scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = read_events(spark, sample_dir)
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        job(
            spark,
            {"website_activity": events_df.mapInArrow(count_rows, events_df.schema)},
        ).toArrow()
    assert 3 <= rows_read.value / events_df.count() <= 2 + most_scans


@pytest.mark.parametrize("job", [quality.load_activity, quality.broken_references])
def test_payloads_are_parsed_once(spark, messy_dir, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    job(spark, messy_dir)
    assert "".join(plans).count("from_json(") == 1


def _get_broadcast_columns(spark, source, monkeypatch, job):
    """Return the names of the columns broadcast in a job's intermediate and final plans."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_broadcast_columns(df):
        nodes = [df._jdf.queryExecution().sparkPlan()]
        for node in nodes:
            nodes.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
            if node.nodeName().startswith("Broadcast"):
                build_side = (
                    node.left()
                    if node.buildSide().toString() == "BuildLeft"
                    else node.right()
                )
                column_names.update(build_side.schema().fieldNames())

    def record_columns_and_write(writer, *args):
        record_broadcast_columns(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_columns_and_write)
    record_broadcast_columns(job(spark, source))
    return column_names


def test_recipe_families_broadcast_only_size_checked_counts(
    spark, sample_dir, monkeypatch
):
    broadcast_columns = _get_broadcast_columns(
        spark, sample_dir, monkeypatch, recipes.recipe_families
    )
    assert broadcast_columns == {"member", "count", "signature", "parts"}


def test_similar_recipes_broadcast_only_size_checked_counts(
    spark, sample_dir, monkeypatch
):
    broadcast_columns = _get_broadcast_columns(
        spark, sample_dir, monkeypatch, recipes.similar_recipes
    )
    assert broadcast_columns == {"member", "count", "signature", "parts"}


def test_common_tags_alone_generate_no_candidate_pairs(spark):
    """Each recipe has eight tags shared by all recipes and two tags each shared with three others."""
    common_tags = [lit(f"common {n}") for n in range(8)]
    rare_tags = [expr("concat('a', id div 4)"), expr("concat('b', id % 5000)")]
    sets_df = (
        spark.range(20_000)
        .select("id", array(*common_tags, *rare_tags))
        .toDF("set_id", "members")
    )
    assert similarity.generate_candidate_pairs(sets_df, 0.8).count() == 3 * 20_000


@pytest.mark.parametrize("tied_price", ["1000000D", "NULL"])
def test_lines_with_tied_prices_are_distributed_across_partitions(spark, tied_price):
    lineitem_df = spark.range(0, 120_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id div 6 + 1) AS l_orderkey",
        "IF(id % 3 = 0, 0, id % 5000 + 1) AS l_partkey",
        "double(id) AS l_quantity",
        f"IF(id % 3 = 0, {tied_price}, double(id)) AS l_extendedprice",
    )
    best_sales_df = order_extracts.best_sales(spark, {"lineitem": lineitem_df})
    by_partition = best_sales_df.withColumn("task", spark_partition_id()).groupBy(
        "task"
    )
    tie_counts = [
        count
        for _, count in collect_tuples(by_partition.agg(count_if(col("part_key") == 0)))
    ]
    assert sum(tie_counts) == 40_000 and max(tie_counts) < 4000

    highlights_df = order_extracts.order_highlights(spark, {"lineitem": lineitem_df})
    assert "partial_count" in get_executed_plan(highlights_df).rpartition("Exchange")[2]
    assert collect_tuples(highlights_df.filter("order_key = 0"))[0][1:3] == (
        0,
        119_997.0,
    )


def test_distance_matrix_uses_single_join(spark, messy_dir):
    assert (
        get_executed_plan(delivery.distance_matrix(spark, messy_dir)).count("Join") == 1
    )
