"""Recipe analytics: popularity, similarity and visitor navigation between recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from ladle.functions.payload import normalise_json
from ladle.functions.times import to_date, seconds_between
from ladle.operators.events import (
    PAYLOAD,
    TIME,
    VIEW,
    is_action,
    get_recipe_views,
    with_fields,
)
from ladle.operators.medians import build_histogram, histogram_mean, histogram_median
from ladle.operators.pagerank import page_rank
from ladle.operators.preferences import with_tag_sets
from ladle.operators.ranking import top_k
from ladle.operators.running import PreviousNonNull
from ladle.operators.sessions import (
    Timeline,
    filter_timed_session_events,
    count_view_transitions,
)
from ladle.operators.similarity import cluster_similar_items, find_similar_pairs
from ladle.plans.inputs import read_events
from ladle.sources.scratch import materialise
from ladle.sources.tables import Source, SourceTables


def recipe_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parsed JSON, recipe ID and event count per distinct payload mentioning a recipe."""
    recipe_events = read_events(spark, source).filter(col(PAYLOAD).ilike("%recipe%"))
    return with_fields(recipe_events.groupBy(PAYLOAD).count(), "recipe_id").select(
        PAYLOAD,
        normalise_json(PAYLOAD).alias("json_payload"),
        "recipe_id",
        when(isnull("recipe_id"), 0).otherwise(col("count")).alias("recipe_views"),
    )


def trending_recipes(
    spark: SparkSession, source: Source, days: int = 7, k: int = 10
) -> DataFrame:
    """Return each day's top ``k`` recipes by rolling view growth, week over week by default."""
    views = get_recipe_views(
        read_events(spark, source).filter(isnotnull(TIME)).distinct()
    )
    daily_views = materialise(
        views.groupBy("recipe_id", to_date(TIME).alias("event_day")).count()
    )
    is_recent = col("age") < days
    # Repartition by recipe before exploding counts over later days, to avoid shuffling those rows.
    growth_df = (
        daily_views.repartition("recipe_id")
        .withColumn("age", explode(sequence(lit(0), lit(2 * days - 1))))
        .groupBy("recipe_id", date_add("event_day", "age").alias("event_day"))
        .agg(
            F.sum(when(is_recent, col("count")).otherwise(0)).alias("recent_views"),
            F.sum(when(is_recent, 0).otherwise(col("count"))).alias("earlier_views"),
        )
        .withColumn("growth", col("recent_views") - col("earlier_views"))
        .filter(col("growth") > 0)
    )
    top_recipes = top_k(
        growth_df, ["event_day"], [desc("growth"), "recipe_id"], k, "trend_rank"
    )
    return top_recipes.join(
        daily_views.select("event_day").distinct(), "event_day"
    ).select(
        "event_day",
        "trend_rank",
        "recipe_id",
        "recent_views",
        "earlier_views",
        "growth",
    )


def recipe_dwell_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each recipe's view count, session exit count, and median and mean dwell time."""
    timeline = Timeline(filter_timed_session_events(read_events(spark, source)))
    viewed_recipe = when(is_action(VIEW), col("recipe_id")).alias("recipe_id")
    events = timeline.running(
        with_fields(timeline.rows, "recipe_id"),
        previous=PreviousNonNull(struct(TIME, viewed_recipe)),
    )
    # An event can both start a view (recorded with null seconds) and end the previous view.
    view_start = struct(viewed_recipe, lit(None).cast("long").alias("seconds"))
    view_end = struct(
        "previous.recipe_id", seconds_between(f"previous.{TIME}", TIME).alias("seconds")
    )
    dwell_df = events.select(inline(array(view_start, view_end))).filter(
        isnotnull("recipe_id")
    )
    start_count = when(isnull("seconds"), col("count"))
    return timeline.finish(
        build_histogram(dwell_df, ["recipe_id"], "seconds")
        .groupBy("recipe_id")
        .agg(
            F.sum(start_count).alias("views"),
            F.sum(start_count.otherwise(-col("count"))).alias("exits"),
            histogram_median("seconds").alias("median_seconds"),
            histogram_mean("seconds").alias("mean_seconds"),
        )
    )


def viewed_next(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` recipes viewed next after each recipe, ranked by session count."""
    transitions = count_view_transitions(read_events(spark, source))
    top_transitions = top_k(
        transitions, ["recipe_id"], [desc("sessions"), "next_recipe_id"], k, "next_rank"
    )
    return top_transitions.select(
        "recipe_id", "next_rank", "next_recipe_id", "sessions"
    )


def recipe_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Score recipes with PageRank over view transitions, weighted by session count."""
    edges = count_view_transitions(read_events(spark, source)).toDF(
        "source", "target", "weight"
    )
    return page_rank(edges).toDF("recipe_id", "importance")


def similar_recipes(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Return all recipe pairs whose tag similarity meets ``threshold``, to offer as alternatives."""
    pairs = find_similar_pairs(_read_recipe_tag_sets(spark, source), threshold)
    return pairs.toDF("recipe_id_a", "recipe_id_b", "similarity")


def recipe_families(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Cluster recipes by tag similarity so that a page can show just one recipe per family."""
    clusters = cluster_similar_items(_read_recipe_tag_sets(spark, source), threshold)
    return clusters.withColumnRenamed("id", "recipe_id")


def _read_recipe_tag_sets(spark: SparkSession, source: Source) -> DataFrame:
    recipes = with_tag_sets(SourceTables(spark, source).read("recipe"))
    return recipes.selectExpr("recipe_id AS id", "tags AS members")
