"""Order and aggregate web events within sessions of any size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from ladle.functions.numbers import mean_to_tenth
from ladle.functions.times import seconds_between
from ladle.operators.events import PAYLOAD, TIME, mentions_view, get_recipe_views
from ladle.operators.joins import broadcast_if_small
from ladle.operators.running import (
    RunningMax,
    PreviousNonNull,
    RunningMin,
    RunningMeasure,
)
from ladle.operators.slicing import SLICE, SlicedGroups
from ladle.sources.scratch import materialise

SESSION = "session_id"
TIME_ORDER = (TIME, "event_id")
ID_ORDER = ("event_id",)
# Up to this many rows, shuffling all payloads is cheaper than determining which are needed.
SMALL_LOG_ROWS = 5_000_000
# Break ties on time and id by payload. The customer id only orders otherwise identical rows.
_TIE_BREAK = (PAYLOAD, "customer_id")


def filter_timed_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null session id and timestamp."""
    return events.filter(isnotnull(SESSION) & isnotnull(TIME))


class Timeline:
    """Deduplicated web log ``rows``, shuffled once for computing time-ordered measures.

    Pass ``sessions`` to avoid resampling the log. With ``shared``, all consumers reuse one scan.
    """

    def __init__(
        self,
        events: DataFrame,
        sessions: SlicedGroups | None = None,
        shared: bool = False,
    ):
        self._sessions = sessions or slice_sessions_by_time(events)
        self.rows = self._sessions.arrange(events, shared).distinct()

    def running(self, rows: DataFrame, **measures: RunningMeasure) -> DataFrame:
        """Add running measures per session to ``self.rows``, after any filters or new columns."""
        return self._sessions.running(rows, then_by=_TIE_BREAK, **measures)

    def sized_shuffles(self) -> AbstractContextManager[None]:
        """Return a context manager in which actions size all their shuffles for this log."""
        return self._sessions.sized_shuffles()

    def finish(self, result: DataFrame) -> DataFrame:
        """Return ``result`` with all its shuffles sized for this log; see ``SlicedGroups.finish``."""
        return self._sessions.finish(result)

    def ranked_in_slices(self) -> DataFrame:
        """Return rows with their slice and ``position`` in it, which together define their order."""
        return self._sessions.rank_in_slice(self.rows, "position", then_by=_TIE_BREAK)

    def spans(self) -> DataFrame:
        """Return each session's ``started_at``, ``duration_seconds`` and ``first_view_position``."""
        slice_stats = (
            self.ranked_in_slices()
            .groupBy(SESSION, SLICE)
            .agg(
                F.min(TIME).alias("first"),
                F.max(TIME).alias("last"),
                count("*").alias("events"),
                F.min(when(mentions_view(), col("position"))).alias("first_view"),
            )
        )
        cumulative_events = F.sum("events").over(
            Window.partitionBy(SESSION).orderBy(SLICE)
        )
        return (
            slice_stats.withColumn("through", cumulative_events)
            .groupBy(SESSION)
            .agg(
                F.min("first").alias("started_at"),
                seconds_between(F.min("first"), F.max("last")).alias(
                    "duration_seconds"
                ),
                expr("min(through - events + first_view) AS first_view_position"),
            )
        )


def slice_sessions_by_time(
    events: DataFrame, *other_orderings: Sequence[str]
) -> SlicedGroups:
    """Slice raw events by session in time order. Null session ids are treated as one session."""
    return SlicedGroups(events, [SESSION], TIME_ORDER, *other_orderings)


def with_running_bounds(
    events: DataFrame, sessions: SlicedGroups | None = None
) -> DataFrame:
    """Add the running minimum and maximum timestamp per session, ordered by ``event_id``."""
    id_ordered = (
        sessions.in_order(ID_ORDER)
        if sessions
        else SlicedGroups(events, [SESSION], ID_ORDER)
    )
    return id_ordered.running(
        events,
        first_session_event=RunningMin(TIME),
        last_session_event=RunningMax(TIME),
    )


def compute_mean_running_span(bounds: DataFrame) -> DataFrame:
    """Average the ``with_running_bounds`` duration in seconds, over events rather than sessions."""
    duration = seconds_between("first_session_event", "last_session_event")
    return bounds.select(duration.alias("span")).agg(
        mean_to_tenth("span").alias("avg_session_duration")
    )


def sequence_events(events: DataFrame) -> DataFrame:
    """Return each event's session, id, time, ``event_position`` and running session bounds."""
    events = events.select(SESSION, "event_id", TIME)
    sessions = slice_sessions_by_time(events, ID_ORDER)
    return sessions.number(
        with_running_bounds(events, sessions), "event_position"
    ).select(
        SESSION,
        "event_position",
        "event_id",
        TIME,
        "first_session_event",
        "last_session_event",
    )


def flag_views(
    events: DataFrame, sessions: SlicedGroups, view_payloads: bool = False
) -> DataFrame:
    """Return each event's session, time, id, payload (where needed) and ``is_view`` flag.

    The payload affects a view's position only when a view and a non-view tie on session, time and
    id. In a large or skewed log, all other payloads are set to null to reduce shuffle size. Set
    ``view_payloads`` to also keep the payloads of all views.
    """
    flagged = events.select(
        SESSION, *TIME_ORDER, PAYLOAD, mentions_view().alias("is_view")
    )
    if sessions.row_count <= SMALL_LOG_ROWS and not sessions.has_hot_groups:
        return flagged
    key_hash = xxhash64(SESSION, *TIME_ORDER)
    is_mixed = (F.min("is_view") != F.max("is_view")).alias("is_mixed")
    ties = materialise(
        flagged.groupBy(key_hash.alias("instant")).agg(is_mixed).filter("is_mixed")
    )
    needs_payload = col("is_mixed") | (col("is_view") & lit(view_payloads))
    joined = flagged.join(broadcast_if_small(ties), key_hash == col("instant"), "left")
    return joined.withColumn(PAYLOAD, when(needs_payload, col(PAYLOAD))).select(
        *flagged.columns
    )


def compute_view_positions(events: DataFrame, view_payloads: bool = False) -> DataFrame:
    """Return events that mention a view, with their ``position`` among all events in the session."""
    sessions = slice_sessions_by_time(events)
    numbered = sessions.number(flag_views(events, sessions, view_payloads), "position")
    return numbered.filter("is_view")


def compute_min_view_positions(positions: DataFrame) -> DataFrame:
    """Aggregate ``compute_view_positions`` to a view count and minimum position per ``event_id``."""
    return positions.groupBy("event_id").agg(
        F.min("position").alias("first_search_event_pos"), count("*").alias("views")
    )


def compute_mean_view_position(positions: DataFrame) -> DataFrame:
    """Average ``compute_view_positions`` output. Views sharing an id use its minimum position."""
    mean = mean_to_tenth("first_search_event_pos", weight="views")
    return compute_min_view_positions(positions).agg(
        mean.alias("avg_searches_to_recipe_view")
    )


def session_mean_aggregates() -> list[Column]:
    """Return aggregates over ``Timeline.spans`` for mean duration and mean first-view position."""
    return [
        mean_to_tenth("duration_seconds").alias("avg_session_duration"),
        mean_to_tenth("first_view_position").alias("avg_first_view_position"),
    ]


def count_view_transitions(events: DataFrame) -> DataFrame:
    """Count ``sessions`` per direct transition from ``recipe_id`` to a different ``next_recipe_id``."""
    timeline = Timeline(filter_timed_session_events(events))
    views = timeline.running(
        get_recipe_views(timeline.rows), previous=PreviousNonNull("recipe_id")
    )
    return (
        views.filter(col("previous") != col("recipe_id"))
        .select(
            SESSION,
            col("previous").alias("recipe_id"),
            col("recipe_id").alias("next_recipe_id"),
        )
        .groupBy("recipe_id", "next_recipe_id")
        .agg(count_distinct(SESSION).alias("sessions"))
    )
