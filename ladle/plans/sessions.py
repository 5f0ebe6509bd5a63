"""Web session analytics jobs.

Unless a job says otherwise, rows are deduplicated and rows with a null session ID or timestamp
are dropped. No job sorts a whole session in one task; see ``ladle.operators.slicing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from ladle.functions.text import clean
from ladle.functions.times import to_date, interval, on_or_after, seconds_between
from ladle.operators import reports, sessions
from ladle.operators.concurrency import compute_hourly_concurrency, split_into_visits
from ladle.operators.events import (
    PAYLOAD,
    SAVE,
    SEARCH,
    TIME,
    VIEW,
    is_action,
    may_be_action,
    mentions_view,
    repartition_for_parsing,
    with_fields,
)
from ladle.operators.joins import broadcast_if_small, join_to_aggregate
from ladle.operators.ranking import most_common
from ladle.operators.running import (
    PreviousNonNull,
    RunningMin,
    PrecedingValues,
    RunningSum,
)
from ladle.operators.sessions import SESSION, Timeline, filter_timed_session_events
from ladle.operators.slicing import SLICE, SlicedGroups
from ladle.plans.inputs import read_events
from ladle.sources.scratch import materialise
from ladle.sources.stored import OutputFolder, StoredTable
from ladle.sources.tables import Source


def _read_timeline(spark: SparkSession, source: Source) -> Timeline:
    return Timeline(filter_timed_session_events(read_events(spark, source)))


def running_session_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw row with its session's running min and max timestamp, by event ID order."""
    return sessions.with_running_bounds(
        read_events(spark, source).select(SESSION, "event_id", TIME)
    )


def mean_running_span(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean span of the running session bounds, the first published site metric."""
    return sessions.compute_mean_running_span(running_session_bounds(spark, source))


def matching_event_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each view event's row count, including duplicates, and its minimum position."""
    return sessions.compute_min_view_positions(
        sessions.compute_view_positions(read_events(spark, source))
    )


def recipe_view_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each view's session, payload and position, the detail for the second site metric."""
    views = materialise(
        sessions.compute_view_positions(read_events(spark, source), view_payloads=True)
    )
    position = col("position").alias("event_position")
    return join_to_aggregate(
        views, sessions.compute_min_view_positions(views), "event_id"
    ).select(SESSION, position, "event_id", PAYLOAD, "first_search_event_pos")


def mean_event_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean position of recipe views, the second published site metric."""
    return sessions.compute_mean_view_position(
        sessions.compute_view_positions(read_events(spark, source))
    )


def sequence_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw row with its position in the session and the session's running bounds."""
    return sessions.sequence_events(read_events(spark, source))


def session_facts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one row per session to ``session_facts``, with its duration, customer and activity."""
    timeline = _read_timeline(spark, source)
    ranked = timeline.ranked_in_slices()
    sort_key = shiftleft(col(SLICE).cast("long"), 32) + col("position")
    events = with_fields(ranked.withColumn("position", sort_key), "recipe_id")
    signed_in_position = when(isnotnull("customer_id"), col("position"))
    facts = events.groupBy(SESSION).agg(
        min_by("customer_id", signed_in_position).alias("customer_id"),
        F.min(TIME).alias("started_at"),
        F.max(TIME).alias("ended_at"),
        seconds_between(F.min(TIME), F.max(TIME)).alias("duration_seconds"),
        count("*").alias("events"),
        count_if(is_action(SEARCH)).alias("searches"),
        count_if(is_action(VIEW)).alias("views"),
        count_if(is_action(SAVE)).alias("saves"),
        count_distinct(when(is_action(VIEW), col("recipe_id"))).alias("recipes_viewed"),
        min_by("action", "position").alias("entry_action"),
        max_by("action", "position").alias("exit_action"),
    )
    with timeline.sized_shuffles():
        return OutputFolder(spark, output_dir).table("session_facts").write(facts)


def daily_site_metrics(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Write site metrics by session start date to ``daily_site_metrics``.

    A late-arriving event can move a session to another day, so a rerun overwrites all days
    together. If ``since`` is an ISO date, the run is incremental: it recomputes only the old and
    new start dates of sessions with an event on or after that date. Use ``event_lateness`` to
    choose it. The first run is always a full refresh.
    """
    events = filter_timed_session_events(read_events(spark, source))
    table = OutputFolder(spark, output_dir).table("daily_site_metrics")
    overwrite_predicate = None
    if since and table.latest():
        events, overwrite_predicate = _get_recompute_scope(events, table, since)
    timeline = Timeline(events)
    session_day = to_date("started_at").alias("session_day")
    by_day = timeline.spans().groupBy(session_day)
    session_metrics = by_day.agg(
        count("*").alias("sessions"), *sessions.session_mean_aggregates()
    )
    views = timeline.running(timeline.rows, started_at=RunningMin(TIME)).filter(
        mentions_view()
    )
    payload_counts = with_fields(
        views.groupBy(session_day, PAYLOAD).count(), "recipe_id"
    )
    top_recipes = most_common(
        payload_counts, ["session_day"], "recipe_id", weight="count"
    )
    top_recipes = top_recipes.withColumnRenamed("recipe_id", "most_viewed_recipe")
    daily_metrics = session_metrics.join(top_recipes, "session_day", "left")
    return table.write(daily_metrics, ["session_day"], where=overwrite_predicate)


def _get_recompute_scope(
    events: DataFrame, table: StoredTable, since: str
) -> tuple[DataFrame, str]:
    """Return all events of sessions starting on a stale day, and a SQL predicate for those days."""
    is_open = bool_or(expr(on_or_after(TIME, since))).alias("is_open")
    session_starts = events.groupBy(SESSION).agg(
        to_date(F.min(TIME)).alias("session_day"), is_open
    )
    session_starts = materialise(session_starts)
    current_counts = session_starts.groupBy("session_day").agg(
        count("*").alias("n"), F.max("is_open").alias("open")
    )
    # If a session moved to another day, its old day no longer matches the stored session count.
    stale_days = current_counts.join(table.read(), "session_day", "full").filter(
        "open OR NOT n <=> sessions"
    )
    date_literals = [
        f"DATE '{day}'" for (day,) in sorted(stale_days.select("session_day").collect())
    ]
    predicate = (
        f"session_day IN ({', '.join(date_literals)})" if date_literals else "false"
    )
    return (
        materialise(
            join_to_aggregate(events, session_starts.filter(predicate), SESSION, "semi")
        ),
        predicate,
    )


def searches_before_view(spark: SparkSession, source: Source) -> DataFrame:
    """Compute searches before the first view and mean searches per view, for sessions with views."""
    timeline = _read_timeline(spark, source)
    events = with_fields(timeline.rows.filter(may_be_action(SEARCH, VIEW)))
    return timeline.finish(
        timeline.running(events, searches=RunningSum(is_action(SEARCH).cast("int")))
        .filter(is_action(VIEW))
        .groupBy(SESSION)
        .agg(
            count("*").alias("views"),
            F.min("searches").alias("searches_before_first_view"),
            (F.max("searches") / count("*")).alias("avg_searches_per_view"),
        )
    )


def session_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily sessions in total and per funnel stage: search, view a recipe, then save it."""
    events = filter_timed_session_events(read_events(spark, source))
    parsed = with_fields(repartition_for_parsing(events), "recipe_id")
    event_time = col(TIME)
    with_first_search = SlicedGroups(events, [SESSION], [TIME]).running(
        parsed.select(SESSION, TIME, "action", "recipe_id"),
        searched_at=RunningMin(when(is_action(SEARCH), event_time)),
    )
    per_recipe = with_first_search.groupBy(SESSION, "recipe_id").agg(
        F.min(event_time).alias("started_at"),
        F.min("searched_at").alias("searched_at"),
        F.min(
            when(is_action(VIEW) & (event_time > col("searched_at")), event_time)
        ).alias("viewed_at"),
        F.max(when(is_action(SAVE) & isnotnull("recipe_id"), event_time)).alias(
            "saved_at"
        ),
    )
    per_session = per_recipe.groupBy(SESSION).agg(
        to_date(F.min("started_at")).alias("session_day"),
        bool_or(isnotnull("searched_at")).alias("searched"),
        bool_or(isnotnull("viewed_at")).alias("viewed"),
        bool_or(col("saved_at") > col("viewed_at")).alias("saved"),
    )
    stage_counts = [
        count_if(stage).alias(stage) for stage in ("searched", "viewed", "saved")
    ]
    return per_session.groupBy("session_day").agg(
        count("*").alias("sessions"), *stage_counts
    )


def inactivity_visits(
    spark: SparkSession, source: Source, pause_seconds: int = 1800
) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than ``pause_seconds``."""
    duration = seconds_between("started_at", "ended_at").alias("duration_seconds")
    return split_into_visits(_read_timeline(spark, source).rows, pause_seconds).select(
        SESSION, "visit_number", "started_at", "ended_at", duration, "events"
    )


def concurrent_sessions(
    spark: SparkSession, source: Source, idle_seconds: int = 1800
) -> DataFrame:
    """Compute hourly peak and mean concurrent sessions for capacity planning.

    A session stays active for ``idle_seconds`` after each of its events.
    """
    return compute_hourly_concurrency(
        filter_timed_session_events(read_events(spark, source)), idle_seconds
    )


def burst_sessions(
    spark: SparkSession, source: Source, min_events: int = 30, span_seconds: int = 60
) -> DataFrame:
    """Find likely bot sessions, with at least ``min_events`` events in any ``span_seconds`` window.

    Each event increments a counter and decrements it ``span_seconds`` later, so the sliding
    window count is a running sum whose cost does not depend on burst density.
    """
    events = filter_timed_session_events(read_events(spark, source))
    groups = SlicedGroups(events, [SESSION], [TIME])
    return groups.finish(_detect_bursts(events, groups, min_events, span_seconds))


def _detect_bursts(
    events: DataFrame, groups: SlicedGroups, min_events: int, span_seconds: int
) -> DataFrame:
    timestamp_counts = (
        groups.arrange(events).distinct().groupBy(*groups.partition, TIME).count()
    )
    increment = struct(TIME, col("count").alias("change"))
    decrement = struct(
        (col(TIME) + interval(span_seconds)).alias(TIME),
        (-col("count")).alias("change"),
    )
    deltas = timestamp_counts.select(SESSION, inline(array(increment, decrement)))
    return (
        groups.running(deltas, recent=RunningSum("change"))
        .filter(col("change") > 0)
        .groupBy(SESSION)
        .agg(
            F.sum("change").alias("events"),
            F.max("recent").alias("peak_events"),
            F.min(struct(-col("recent"), TIME))[TIME].alias("peak_at"),
        )
        .filter(col("peak_events") >= min_events)
    )


def human_session_summary(
    spark: SparkSession, source: Source, min_events: int = 30, span_seconds: int = 60
) -> DataFrame:
    """Compute ``session_summary`` excluding ``burst_sessions``, which distort its metrics."""
    events = read_events(spark, source)
    groups = sessions.slice_sessions_by_time(events, [TIME])
    bursts = _detect_bursts(
        filter_timed_session_events(events),
        groups.in_order([TIME]),
        min_events,
        span_seconds,
    )
    with groups.sized_shuffles():
        bot_sessions = broadcast_if_small(materialise(bursts.select(SESSION)))
    return groups.finish(
        reports.session_summary(events.join(bot_sessions, SESSION, "left_anti"), groups)
    )


def paths_to_recipe(spark: SparkSession, source: Source, steps: int = 3) -> DataFrame:
    """Compute the frequency of each sequence of ``steps`` actions preceding a recipe view."""
    timeline = _read_timeline(spark, source)
    action = coalesce("action", lit("unknown"))
    events = timeline.running(
        with_fields(timeline.rows), before=PrecedingValues(action, steps)
    )
    padded_path = concat(array_repeat(lit("start"), steps - size("before")), "before")
    with timeline.sized_shuffles():
        paths = materialise(
            events.filter(is_action(VIEW))
            .groupBy(array_join(padded_path, ">").alias("path"))
            .agg(count("*").alias("views"), count_distinct(SESSION).alias("sessions"))
        )
    return paths.withColumn(
        "view_share", col("views") / paths.agg(F.sum("views")).scalar()
    )


def search_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each view to the session's most recent search, to show which terms convert."""
    timeline = _read_timeline(spark, source)
    parsed = with_fields(
        timeline.rows.filter(may_be_action(SEARCH, VIEW)), "query", "recipe_id"
    )
    current_term = when(is_action(SEARCH), coalesce(clean("query"), lit("")))
    events = timeline.running(
        parsed.filter(is_action(SEARCH, VIEW)),
        last_term=PreviousNonNull(current_term),
        follows_search=PreviousNonNull(is_action(SEARCH)),
    )
    # A search converts if and only if a view follows it before the next search.
    per_recipe = (
        events.withColumn("search_term", coalesce(current_term, "last_term"))
        .filter(isnotnull("search_term"))
        .groupBy(
            "search_term", when(is_action(VIEW), col("recipe_id")).alias("recipe_id")
        )
        .agg(
            count_if(is_action(SEARCH)).alias("searches"),
            count_if(is_action(VIEW) & col("follows_search")).alias("fruitful"),
            count_if(is_action(VIEW)).alias("views"),
        )
    )
    recipe_sort_key = when(isnotnull("recipe_id"), struct(-col("views"), "recipe_id"))
    per_term = per_recipe.groupBy("search_term").agg(
        F.sum("searches").alias("searches"),
        (F.sum("searches") - F.sum("fruitful")).alias("fruitless_searches"),
        F.sum("views").alias("credited_views"),
        F.min(recipe_sort_key)["recipe_id"].alias("top_recipe_id"),
    )
    return timeline.finish(per_term)


def session_sample(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write all raw rows of sampled sessions to ``session_sample`` and return one row per session.

    Sampling uses a hash of the session ID, so it is stable across reruns and new rows.
    """
    normalised_hash = xxhash64(SESSION) / float(2**64) + 0.5
    sampled_events = read_events(spark, source).filter(
        isnotnull(SESSION) & (normalised_hash < fraction)
    )
    stored_events = (
        OutputFolder(spark, output_dir).table("session_sample").write(sampled_events)
    )
    return stored_events.groupBy(SESSION).agg(
        count("*").alias("events"),
        F.min(TIME).alias("started_at"),
        F.max(TIME).alias("ended_at"),
    )
