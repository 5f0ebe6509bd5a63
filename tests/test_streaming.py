"""Test that streaming output is consistent regardless of batching, crashes and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from ladle.session import session_settings
from ladle.sources.stored import StoredTable
from ladle.sources.tables import create_literal_table
from ladle.streaming import customers, web
from ladle.streaming.keyed_table import KeyedTable
from ladle.streaming.runner import TRIGGER_INTERVAL_SETTING
from tests.support import assert_rows, write_file

STREAMED_TABLE = {
    web.stream_activity_merge: "website_activity",
    web.stream_session_state: "website_activity",
    web.stream_hourly_top_recipes: "website_activity",
    web.stream_search_outcomes: "website_activity",
    customers.stream_nearest_supplier: "customer_address",
    customers.stream_customer_preferences: "customer_survey",
    customers.stream_top_urgent_lines: "lineitem",
}


def test_stream_reads_events_partitioned_by_day(spark, tmp_path):
    for day in (1, 2):
        path = tmp_path / "website_activity.parquet" / f"day={day}" / "events.parquet"
        write_file(path, "website_activity", [(7, "s", None, None, day)])
    assert_rows(
        web.stream_activity_merge(spark, tmp_path), [(7, "s", None, None, 1, 2)]
    )


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "output" / "merged_activity")

    def add_input_file(part):
        write_file(
            tmp_path / "incoming", "website_activity", [(1, None, None, None, None)]
        )
        (tmp_path / "incoming").rename(
            tmp_path / "website_activity.parquet" / f"{part}.parquet"
        )

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            len(table.versions()) < count
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    (tmp_path / "website_activity.parquet").mkdir()
    add_input_file(0)
    trigger_settings = {TRIGGER_INTERVAL_SETTING: "1 second"}
    with session_settings(spark, trigger_settings), ThreadPoolExecutor() as pool:
        future = pool.submit(
            web.stream_activity_merge, spark, tmp_path, tmp_path / "output"
        )
        try:
            wait_for_batches(1)
            add_input_file(1)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result(), [(1, None, None, None, None, 2)])


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(StoredTable(spark, tmp_path), ["key"])
    expected = {}
    for batch_id, keys in enumerate(
        [[1, 2, None], [2, 3], [None, 2], [], [1, 4], [5], [None]]
    ):
        assert not table.has_batch(batch_id)
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_literal_table(spark, changes.items(), "key int, value int"), batch_id
        )
        expected |= changes
        assert table.has_batch(batch_id)
        assert_rows(table.read(), expected.items())
    labels = [version.label for version in table.stored.versions()]
    assert labels == ["full", *["changes"] * 4, "full", "changes"]


def test_small_upserts_have_bounded_write_amplification(spark, tmp_path):
    table = KeyedTable(StoredTable(spark, tmp_path), ["id"])
    table.upsert(spark.range(5000).withColumn("batch", lit(0)), 0)
    for batch_id in range(1, 41):
        changes_df = spark.range(
            4900 + 5 * batch_id, 4910 + 5 * batch_id, numPartitions=1
        )
        table.upsert(changes_df.withColumn("batch", lit(batch_id)), batch_id)

    assert_rows(
        table.read(), [(n, min(40, max(0, (n - 4900) // 5))) for n in range(5110)]
    )
    incremental_paths = [
        str(tmp_path / version.name) for version in table.stored.versions()[1:]
    ]
    rows_written, min_id = (
        spark.read.parquet(*incremental_paths).agg(F.count("*"), F.min("id")).first()
    )
    assert min_id == 4905 and rows_written < 3 * 400 and len(table.stored.layers()) < 10
    assert_rows(
        table.rows_before(3, spark.range(4914, 4917)),
        [(n, 2) for n in range(4914, 4917)],
    )
