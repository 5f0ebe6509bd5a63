"""Streaming tables built from the web activity log.

Late data is never dropped, so streaming state would duplicate the entire log. Instead, each batch
is aggregated independently and merged with the stored rows for the affected keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, isnotnull, lit, when

from ladle.functions.ordering import sort_key
from ladle.functions.times import hour_start, seconds_between
from ladle.operators import search_outcomes
from ladle.operators.events import PAYLOAD, TIME, mentions_view, get_recipe_views
from ladle.operators.joins import union_by_name
from ladle.operators.ranking import top_k
from ladle.operators.sessions import SESSION, filter_timed_session_events
from ladle.sources.scratch import materialise
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables
from ladle.streaming.keyed_table import KeyedTable
from ladle.streaming.runner import run_streaming_upsert


def stream_activity_merge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``merged_activity``: each event's earliest version and its delivery count."""
    events_df = SourceTables(spark, source).read_stream(
        "website_activity", files_per_batch
    )
    table = KeyedTable(
        OutputFolder(spark, output_dir).table("merged_activity"), ["event_id"]
    )

    def deduplicate_events(df: DataFrame) -> DataFrame:
        earliest = F.min(sort_key(TIME, SESSION, PAYLOAD, "customer_id"))
        return df.groupBy("event_id").agg(
            *[
                earliest[name].alias(name)
                for name in (SESSION, TIME, PAYLOAD, "customer_id")
            ],
            F.sum("deliveries").alias("deliveries"),
        )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        deduplicated_df = deduplicate_events(batch_df.withColumn("deliveries", lit(1)))
        return deduplicate_events(table.with_stored(deduplicated_df, batch_id))

    return run_streaming_upsert(table, events_df, compute_changes)


def stream_session_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``session_state``: session time span, event and view counts, and time to first view.

    Seen event IDs are tracked in a separate table, ``counted_events``, so a session's row has a
    fixed size regardless of session length.
    """
    stream_df = SourceTables(spark, source).read_stream(
        "website_activity", files_per_batch
    )
    output = OutputFolder(spark, output_dir)
    dedup_table = KeyedTable(
        output.table("counted_events"), ["event_id", SESSION, "counter"]
    )
    session_table = KeyedTable(output.table("session_state"), [SESSION])
    counters = ["events", "views"]

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy(SESSION).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("viewed_at").alias("viewed_at"),
            *[F.sum(name).alias(name) for name in counters],
        )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Duplicates can update session timestamps, but an event ID increments a counter only once.
        view_flag = mentions_view().alias("is_view")
        events_df = materialise(batch_df.select(SESSION, "event_id", TIME, view_flag))
        event_time = col(TIME)
        is_view = col("is_view")
        timestamps = {
            "started_at": event_time,
            "ended_at": event_time,
            "viewed_at": when(is_view, event_time),
        }
        counter_name = explode(when(is_view, lit(counters)).otherwise(lit(["events"])))
        new_events_df = dedup_table.insert_unseen(
            events_df.withColumn("counter", counter_name), batch_id
        )
        increments = {name: (col("counter") == name).cast("long") for name in counters}
        batch_totals_df = aggregate_sessions(
            union_by_name(
                [
                    events_df.withColumns(timestamps),
                    new_events_df.withColumns(increments),
                ]
            )
        )
        return aggregate_sessions(
            session_table.with_stored(batch_totals_df, batch_id)
        ).select(
            SESSION,
            "started_at",
            "ended_at",
            seconds_between("started_at", "ended_at").alias("duration_seconds"),
            *counters,
            seconds_between("started_at", "viewed_at").alias("seconds_to_first_view"),
            "viewed_at",
        )

    return run_streaming_upsert(
        session_table, filter_timed_session_events(stream_df), compute_changes
    ).drop("viewed_at")


def stream_hourly_top_recipes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    k: int = 3,
) -> DataFrame:
    """Maintain ``hourly_top_recipes``: the ``k`` most viewed recipes per hour, with their names.

    Counts only increase, so an hour's new top k comes from its previous top k and updated counts.
    Counts are stored in ``hourly_views``, and the event IDs already counted in ``counted_views``.
    """
    tables = SourceTables(spark, source)
    recipe_names_df = tables.read("recipe", "recipe_id", "recipe_name")
    events_df = tables.read_stream("website_activity", files_per_batch).filter(
        isnotnull(TIME)
    )
    views_df = get_recipe_views(events_df).withColumn("hour_start", hour_start(TIME))
    output = OutputFolder(spark, output_dir)
    group_keys = ["hour_start", "recipe_id"]
    dedup_table = KeyedTable(output.table("counted_views"), ["event_id", *group_keys])
    counts_table = KeyedTable(output.table("hourly_views"), group_keys)
    top_recipes_table = KeyedTable(
        output.table("hourly_top_recipes"), ["hour_start", "view_rank"]
    )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_views_df = dedup_table.insert_unseen(batch_df, batch_id)
        total_views = F.sum("views").alias("views")
        batch_counts_df = new_views_df.groupBy(group_keys).agg(
            count("*").alias("views")
        )
        totals_df = (
            counts_table.with_stored(batch_counts_df, batch_id)
            .groupBy(group_keys)
            .agg(total_views)
        )
        counts_table.upsert(counts_df := materialise(totals_df), batch_id)
        if (
            previous_top_df := top_recipes_table.rows_before(
                batch_id, counts_df.select("hour_start")
            )
        ) is not None:
            grouped = counts_df.union(
                previous_top_df.select(*counts_df.columns)
            ).groupBy(group_keys)
            counts_df = grouped.agg(F.max("views").alias("views"))
        order_by = [desc("views"), "recipe_id"]
        return (
            top_k(counts_df, ["hour_start"], order_by, k, "view_rank")
            .join(recipe_names_df, "recipe_id", "left")
            .select("hour_start", "view_rank", "recipe_id", "recipe_name", "views")
        )

    return run_streaming_upsert(
        top_recipes_table, views_df.select(*dedup_table.key), compute_changes
    )


def stream_search_outcomes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    within_seconds: int = 600,
) -> DataFrame:
    """Maintain ``search_outcomes``: each search and the next view in ``within_seconds``, if any.

    Searches and views are stored in ``searches_and_views`` because either may arrive first. Each
    batch recomputes matches only for the affected sessions and time ranges.
    """
    stream_df = SourceTables(spark, source).read_stream(
        "website_activity", files_per_batch
    )
    events_df = search_outcomes.get_searches_and_views(stream_df)
    output = OutputFolder(spark, output_dir)
    history_table = KeyedTable(
        output.table("searches_and_views"), events_df.columns, ["week"]
    )
    outcomes_table = KeyedTable(
        output.table("search_outcomes"), [SESSION, "search_event_id", "searched_at"]
    )

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_first_batch = outcomes_table.is_empty()
        deduplicated_df = (
            batch_df.distinct() if is_first_batch else materialise(batch_df.distinct())
        )
        history_table.upsert(deduplicated_df, batch_id)
        if is_first_batch:
            return search_outcomes.pair_with_next_view(
                history_table.read(), within_seconds
            )
        return search_outcomes.pair_affected_searches(
            history_table.read(), deduplicated_df, within_seconds
        )

    return run_streaming_upsert(outcomes_table, events_df, compute_changes)
