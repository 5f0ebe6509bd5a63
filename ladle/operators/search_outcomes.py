"""Pair each search with the next view using a forward as-of join within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from ladle.functions.ordering import sort_key
from ladle.functions.times import exact_seconds, interval, period_number, week_start
from ladle.operators.events import (
    SEARCH,
    TIME,
    VIEW,
    is_action,
    may_be_action,
    with_fields,
)
from ladle.operators.joins import join_to_aggregate
from ladle.operators.running import RunningMin
from ladle.operators.sessions import SESSION, filter_timed_session_events
from ladle.operators.slicing import SlicedGroups
from ladle.sources.scratch import materialise


def get_searches_and_views(events: DataFrame) -> DataFrame:
    """Return search and view events with session, time, id, ``is_view``, recipe and ``week``."""
    candidates = filter_timed_session_events(events).filter(may_be_action(SEARCH, VIEW))
    return (
        with_fields(candidates, "recipe_id")
        .filter(is_action(SEARCH, VIEW))
        .select(
            SESSION,
            TIME,
            "event_id",
            is_action(VIEW).alias("is_view"),
            when(is_action(VIEW), col("recipe_id")).alias("recipe_id"),
            week_start(TIME).alias("week"),
        )
    )


def pair_with_next_view(events: DataFrame, within_seconds: int) -> DataFrame:
    """Pair each search with the first strictly later view, if it is within ``within_seconds``.

    ``events`` is the deduplicated output of ``get_searches_and_views``. The next view is a running
    minimum in reverse time order. This avoids a range join, which is quadratic in a dense session.
    """
    # Searches sort first on ties, so they never match a view with the same timestamp.
    with_reverse_time = events.withColumn("_back", -exact_seconds(TIME))
    view_key = when(col("is_view"), sort_key(TIME, "event_id", "recipe_id"))
    sessions = SlicedGroups(with_reverse_time, [SESSION], ["_back", "is_view"])
    is_within_limit = col("next")[TIME] - col(TIME) <= interval(within_seconds)
    return (
        sessions.running(with_reverse_time, next=RunningMin(view_key))
        .filter(~col("is_view"))
        .select(
            SESSION,
            col("event_id").alias("search_event_id"),
            col(TIME).alias("searched_at"),
            when(is_within_limit, col("next")[TIME]).alias("viewed_at"),
            when(is_within_limit, col("next.recipe_id")).alias("recipe_id"),
        )
    )


def pair_affected_searches(
    events: DataFrame, new_events: DataFrame, within_seconds: int
) -> DataFrame:
    """Recompute ``pair_with_next_view`` for the searches that ``new_events`` may affect.

    With time bucketed into periods of ``within_seconds``, affected searches fall in a new event's
    period or the previous one, and their views fall no later than the next one.
    """

    def filter_to_affected_periods(
        candidates: DataFrame, time_col: str, *offsets: int
    ) -> DataFrame:
        periods = array(
            *[period_number(TIME, within_seconds) + offset for offset in offsets]
        )
        affected_periods = new_events.select(
            SESSION, explode(periods).alias("_period")
        ).distinct()
        bucketed = candidates.withColumn(
            "_period", period_number(time_col, within_seconds)
        )
        return join_to_aggregate(
            bucketed, affected_periods, [SESSION, "_period"], "left_semi"
        ).drop("_period")

    # Filter on literal weeks to enable partition pruning when the table is partitioned by week.
    shifted_times = [col(TIME) + interval(n * within_seconds) for n in range(-2, 3)]
    weeks = (
        new_events.select(explode(array(*map(week_start, shifted_times))))
        .distinct()
        .collect()
    )
    pruned_events = events.filter(col("week").isin([week for (week,) in weeks]))
    outcomes = pair_with_next_view(
        materialise(filter_to_affected_periods(pruned_events, TIME, -1, 0, 1)),
        within_seconds,
    )
    return filter_to_affected_periods(outcomes, "searched_at", -1, 0)
