"""Test boundary conditions of the session jobs against hand-computed results."""

import json
from datetime import datetime, timedelta

import pytest

from ladle.plans import quality, recipes, sessions
from ladle.streaming import web
from tests.support import assert_rows, write_tables

START = datetime(2024, 3, 1)
MICROSECOND = 1e-6


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def log(tmp_path):
    """Return a writer for per-session (seconds, action, recipe_id) events, with IDs in input order."""

    def write_events(**events_by_session):
        rows = []
        for session_id, events in events_by_session.items():
            for seconds, action, recipe_id in events:
                payload = json.dumps({"event": action, "recipe_id": recipe_id})
                rows.append(
                    (len(rows), session_id, timestamp_at(seconds), payload, None)
                )
        return write_tables(tmp_path, website_activity=rows)

    return write_events


def create_pageviews(*offsets):
    return [(seconds, "pageview", None) for seconds in offsets]


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(spark, log):
    visits_df = sessions.inactivity_visits(
        spark, log(s=create_pageviews(0, 1800, 3600 + MICROSECOND))
    )
    assert_rows(visits_df.select("visit_number", "events"), [(1, 2), (2, 1)])


def test_burst_window_excludes_event_exactly_one_minute_old(spark, log):
    data_dir = log(
        calm=create_pageviews(0, *[60] * 29),
        busy=create_pageviews(MICROSECOND, *[60] * 29, *[500] * 30),
    )
    assert_rows(
        sessions.burst_sessions(spark, data_dir), [("busy", 60, 30, timestamp_at(60))]
    )


def test_funnel_requires_strictly_increasing_timestamps_and_same_recipe(spark, log):
    search = (1, "search", None)
    data_dir = log(
        same_instant=[search, (1, "view_recipe", "a"), (2, "save_recipe", "a")],
        other_recipe=[search, (2, "view_recipe", "a"), (3, "save_recipe", "b")],
        no_recipe=[search, (2, "view_recipe", None), (3, "save_recipe", None)],
        complete=[search, (2, "view_recipe", "a"), (3, "save_recipe", "a")],
    )
    assert_rows(sessions.session_funnel(spark, data_dir), [(START.date(), 4, 4, 3, 1)])


def test_dwell_time_computes_exact_median_and_counts_exits(spark, log):
    views = [(seconds, "view_recipe", "a") for seconds in (0, 1, 3, 10, 40)]
    assert_rows(
        recipes.recipe_dwell_time(spark, log(s=views)), [("a", 5, 1, 4.5, 10.0)]
    )


def test_lateness_is_measured_across_sessions(spark, log):
    lateness_df = quality.event_lateness(
        spark, log(first=create_pageviews(100), second=create_pageviews(40, 39))
    )
    assert_rows(lateness_df, [(START.date(), 3, 1, 0, 0, 61)])


def test_search_matches_view_up_to_exactly_ten_minutes_later(spark, log):
    searches = [(seconds, "search", None) for seconds in (1 - MICROSECOND, 1, 601)]
    outcomes_df = web.stream_search_outcomes(
        spark, log(s=[*searches, (601, "view_recipe", "a")])
    )
    assert_rows(
        outcomes_df.select("search_event_id", "recipe_id"),
        [(0, None), (1, "a"), (2, None)],
    )
