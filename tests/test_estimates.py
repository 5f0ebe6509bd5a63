"""Tests that sketches and samples stay within their documented error bounds."""

import math

import pytest

from ladle.plans import sessions
from ladle.sources.stored import OutputFolder
from tests.support import assert_rows, fetch_sql_rows, collect_tuples, write_tables


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_session_sample_keeps_all_rows_for_ten_percent_of_sessions(
    spark, sample_dir, tmp_path
):
    events = fetch_sql_rows(
        sample_dir, "FROM website_activity WHERE session_id IS NOT NULL"
    )
    summary_df = sessions.session_sample(spark, sample_dir, tmp_path)
    sampled_ids = {row[0] for row in collect_tuples(summary_df)}
    session_count = len({row[1] for row in events})
    assert abs(len(sampled_ids) - session_count / 10) <= 1.5 * math.sqrt(session_count)

    stored_df = OutputFolder(spark, tmp_path).table("session_sample").read()
    assert_rows(stored_df, [row for row in events if row[1] in sampled_ids])
    sql = """SELECT session_id, count(*), min(event_timestamp), max(event_timestamp)
             FROM website_activity GROUP BY 1"""
    assert_rows(
        summary_df,
        [row for row in fetch_sql_rows(sample_dir, sql) if row[0] in sampled_ids],
    )

    subset_dir = write_tables(tmp_path / "fewer", website_activity=events[::-7])
    resampled_ids = {
        row[0] for row in collect_tuples(sessions.session_sample(spark, subset_dir))
    }
    assert resampled_ids == sampled_ids & {row[1] for row in events[::-7]}
