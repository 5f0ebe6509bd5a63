"""Jobs that analyse customer preferences and compare them with recipes, suppliers and browsing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from ladle.functions.text import clean
from ladle.operators import preferences
from ladle.operators.events import get_recipe_views
from ladle.operators.geocoding import Places
from ladle.operators.itemsets import find_frequent_itemsets
from ladle.operators.joins import join_to_aggregate
from ladle.operators.menu import choose_menu
from ladle.operators.ranking import top_k
from ladle.operators.recipe_matching import match_top_recipes
from ladle.operators.suppliers import find_nearest_to_customers
from ladle.plans.inputs import read_likes, read_network
from ladle.sources.scratch import materialise
from ladle.sources.tables import Source, SourceTables


def eligible_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers in a known city, with how many times the mailing repeats each answer."""
    tables = SourceTables(spark, source)
    return preferences.count_place_matches(
        tables.read("customer_address"), Places(tables.read("us_cities"))
    )


def active_answer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count active survey answers per customer."""
    return preferences.count_active_answers(
        SourceTables(spark, source).read("customer_survey")
    )


def top_preferences(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top ``k`` preferences for the mailing, one row per eligible customer and rank."""
    tables = SourceTables(spark, source)
    answers = tables.read("customer_survey")
    tags = tables.read("recipe_tags")
    return preferences.rank_preferences(
        eligible_customers(spark, source), answers, tags, k
    )


def first_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Return each eligible customer's alphabetically first food preference."""
    return top_preferences(spark, source, k=1).drop("rank")


def top_tags_by_state(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return each state's ``k`` most liked tags, including ties, with their customer share."""
    addresses = SourceTables(spark, source).read("customer_address")
    states = addresses.select("customer_id", clean("customer_state").alias("state"))
    customer_states = states.filter(col("state") != "").distinct()
    tag_counts = (
        join_to_aggregate(customer_states, read_likes(spark, source), "customer_id")
        .select("state", posexplode("likes").alias("position", "tag"))
        .groupBy("state", "tag")
        .agg(
            count("*").alias("customers"), count_if(col("position") == 0).alias("first")
        )
    )
    # Each customer has exactly one tag at position 0, so those sum to the state's customer count.
    share = col("customers") / F.sum("first").over(Window.partitionBy("state"))
    tag_shares = tag_counts.select(
        "state", "tag", "customers", share.alias("customer_share")
    )
    return top_k(
        tag_shares, ["state"], [desc("customers")], k, "tag_rank", with_ties=True
    )


def tag_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute customer count, confidence and lift for each pair of tags liked together.

    Customers with the same liked tags collapse into one weighted row, and each task partially
    aggregates its tag pairs before the shuffle. The size of the tag dictionary bounds each
    task's shuffle output.
    """
    like_sets = _count_distinct_like_sets(spark, source)
    total_customers = like_sets.agg(F.sum("count")).scalar()
    exploded_likes = like_sets.select(
        "*", posexplode("likes").alias("position", "tag_a")
    )
    tag_counts = exploded_likes.groupBy("tag_a").agg(F.sum("count"))
    remaining_tags = F.slice("likes", col("position") + 2, F.size("likes"))
    return (
        exploded_likes.select("count", "tag_a", explode(remaining_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("customers"))
        .join(tag_counts.toDF("tag_a", "likers_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "likers_b"), "tag_b")
        .select(
            "tag_a",
            "tag_b",
            "customers",
            (col("customers") / col("likers_a")).alias("confidence_a_to_b"),
            (col("customers") / col("likers_b")).alias("confidence_b_to_a"),
            (
                col("customers") / col("likers_a") * total_customers / col("likers_b")
            ).alias("lift"),
        )
    )


def frequent_tag_sets(
    spark: SparkSession,
    source: Source,
    min_customers: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of liked tags.

    A set needs at least ``min_customers`` customers and a minimum support of
    ``1 / support_denominator``.
    """
    like_sets = _count_distinct_like_sets(spark, source).toDF("tags", "weight")
    total_customers = like_sets.agg(F.sum("weight")).first()[0] or 0
    return find_frequent_itemsets(
        like_sets, max(min_customers, math.ceil(total_customers / support_denominator))
    ).select(
        col("subset").alias("tags"),
        F.size("subset").cast("long").alias("set_size"),
        col("weight").alias("customers"),
        (col("weight") / total_customers).alias("support"),
    )


def tag_supply_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare customer and recipe counts per tag to identify underserved preferences."""
    tables = SourceTables(spark, source)

    def select_tags(df: DataFrame, tag: Column, origin: str) -> DataFrame:
        return df.select(tag.alias("tag"), lit(origin).alias("by"))

    tag_occurrences = (
        select_tags(tables.read("recipe_tags"), col("tag_property"), "dictionary")
        .union(select_tags(read_likes(spark, source), explode("likes"), "customer"))
        .union(
            select_tags(
                preferences.explode_recipe_tags(tables.read("recipe")),
                col("tag"),
                "recipe",
            )
        )
    )
    return (
        tag_occurrences.dropna(subset="tag")
        .groupBy("tag")
        .agg(
            bool_or(col("by") == "dictionary").alias("in_dictionary"),
            count_if(col("by") == "customer").alias("customers"),
            count_if(col("by") == "recipe").alias("recipes"),
        )
        .withColumn("customers_per_recipe", try_divide("customers", "recipes"))
    )


def best_matching_recipes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three recipes that match the most of each customer's first three liked tags."""
    return match_top_recipes(
        read_likes(spark, source), SourceTables(spark, source).read("recipe")
    )


def supplier_tag_demand(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top ``k`` tags among each supplier's nearest customers, to guide stocking."""
    demand = (
        find_nearest_to_customers(*read_network(spark, source))
        .join(read_likes(spark, source), "customer_id")
        .select("supplier_id", explode("likes").alias("tag"))
        .groupBy("supplier_id", "tag")
        .agg(count("*").alias("customers"))
    )
    top_tags = top_k(demand, ["supplier_id"], [desc("customers"), "tag"], k, "tag_rank")
    return top_tags.select("supplier_id", "tag_rank", "tag", "customers")


def preference_view_match(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each customer's recipe views that match one of their liked tags."""
    tables = SourceTables(spark, source)
    signed_in_events = tables.read("website_activity").filter(isnotnull("customer_id"))
    views = (
        get_recipe_views(signed_in_events.distinct())
        .groupBy("customer_id", "recipe_id")
        .count()
    )
    tagged_views = views.join(
        preferences.with_tag_sets(tables.read("recipe")), "recipe_id"
    )
    matching_count = when(arrays_overlap("tags", "likes"), col("count")).otherwise(0)
    # Group by a copy of the join key so Spark can still split join partitions skewed by bots.
    return (
        join_to_aggregate(tagged_views, read_likes(spark, source), "customer_id")
        .groupBy(struct("customer_id").alias("viewer"))
        .agg(
            F.sum("count").alias("views"), F.sum(matching_count).alias("matching_views")
        )
        .selectExpr(
            "viewer.*",
            "views",
            "matching_views",
            "matching_views / views AS match_share",
        )
    )


def _count_distinct_like_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct ``likes`` array with its customer ``count``."""
    return materialise(read_likes(spark, source).groupBy("likes").count())


def menu_selection(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Greedily select a shared menu of ``size`` recipes to maximise customer coverage."""
    return choose_menu(
        read_likes(spark, source), SourceTables(spark, source).read("recipe"), size
    )
