"""Test that task count scales with web log size, regardless of spark.sql.shuffle.partitions."""

import uuid

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ladle.operators.running import RunningMax
from ladle.operators.slicing import (
    MIN_SLICE_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    SlicedGroups,
)
from ladle.plans import learning, recipes, sessions
from ladle.session import session_settings
from tests.support import assert_rows, collect_tuples

EVENTS, TASKS = 3600, 12
LARGE_LOG_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    ROWS_PER_TASK_SETTING: str(EVENTS // TASKS),
    MIN_SLICE_ROWS_SETTING: "100",
}


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """Write a synthetic web log with short sessions and one bot session with 10% of the events."""
    event_type_sql = (
        "elt(1 + pmod(hash(id), 4), 'search', 'view_recipe', 'save_recipe', 'pageview')"
    )
    fields_sql = f"'event', {event_type_sql}, 'query', string(id % 7), 'recipe_id', string(id % 41)"
    data_dir = tmp_path_factory.mktemp("log")
    spark.range(0, EVENTS, numPartitions=1).selectExpr(
        "id AS event_id",
        "IF(id % 10 = 0, 'robot', string(id div 8)) AS session_id",
        "timestampadd(SECOND, IF(id % 10 = 0, id div 10, id * 600), TIMESTAMP_NTZ '2024-02-05')"
        " AS event_timestamp",
        f"to_json(map({fields_sql})) AS event_details",
        "id div 16 AS customer_id",
    ).write.parquet(str(data_dir / "website_activity.parquet"))
    return str(data_dir)


def assert_parallelism(spark, log_dir, job, stages):
    """Assert that the job scales out under LARGE_LOG_SETTINGS without changing its results.

    At least `stages` stages must each complete exactly TASKS tasks.
    """
    expected = collect_tuples(job(spark, log_dir))
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, LARGE_LOG_SETTINGS):
            assert_rows(job(spark, log_dir), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]
    assert expected and task_counts.count(TASKS) >= stages


@pytest.mark.parametrize("key", ["id div 8", "IF(id % 3 = 0, -1, id div 8)"])
@pytest.mark.parametrize("value", ["id", "lpad(string(id), 4, '0')"])
def test_rows_per_window_task_are_bounded(spark, key, value):
    df = spark.range(EVENTS).selectExpr("id", f"{key} AS key", f"{value} AS value")
    with session_settings(spark, LARGE_LOG_SETTINGS):
        running_max_df = SlicedGroups(df, ["key"], ["id"]).running(
            df, high=RunningMax("value")
        )
        by_task = running_max_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        row_counts = [
            count
            for _, count in collect_tuples(by_task.agg(expr("count_if(high = value)")))
        ]
    assert sum(row_counts) == EVENTS
    assert max(row_counts) < 3 * EVENTS / TASKS


def test_session_facts_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.session_facts, stages=3)


def test_save_propensity_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, learning.save_propensity, stages=3)


def test_burst_sessions_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.burst_sessions, stages=4)


def test_recipe_dwell_time_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, recipes.recipe_dwell_time, stages=4)


def test_search_attribution_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.search_attribution, stages=4)


def test_paths_to_recipe_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.paths_to_recipe, stages=4)


def test_searches_before_view_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.searches_before_view, stages=3)


def test_human_session_summary_parallelism(spark, log_dir):
    assert_parallelism(spark, log_dir, sessions.human_session_summary, stages=7)
