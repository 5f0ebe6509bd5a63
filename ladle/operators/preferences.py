"""Derive food preferences from customers' answers.

A customer's *likes* are the distinct tag texts of their active answers. The number of likes is
bounded by the size of the tag lookup table, not the number of answers, so they fit in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
)

from ladle.functions.ordering import asc_nulls_last
from ladle.operators.geocoding import TOWN_COLUMNS, Places, normalize_address_towns
from ladle.operators.ranking import value_at_rank, top_k


def filter_active_answers(answers: DataFrame) -> DataFrame:
    """Return active answers with a non-null ``customer_id``."""
    return answers.filter(col("is_active") & isnotnull("customer_id"))


def count_active_answers(answers: DataFrame) -> DataFrame:
    """Count active answers per customer as ``food_pref_count``, including duplicates and any tag."""
    return (
        filter_active_answers(answers)
        .groupBy("customer_id")
        .agg(count("*").alias("food_pref_count"))
    )


def with_tag_text(answers: DataFrame, tags: DataFrame, how: str = "inner") -> DataFrame:
    """Add each answer's ``tag_property``. Spark broadcasts the lookup table if it is small."""
    return answers.join(tags, "tag_id", how)


def get_liked_tags(answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``tag`` for active answers with tag text, keeping duplicates."""
    tagged_answers = with_tag_text(
        filter_active_answers(answers), tags.dropna(subset="tag_property")
    )
    return tagged_answers.select("customer_id", col("tag_property").alias("tag"))


def collect_liked_tags(answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Return a sorted ``likes`` array for each customer with at least one liked tag."""
    likes = sort_array(collect_set("tag"))
    return (
        get_liked_tags(answers, tags).groupBy("customer_id").agg(likes.alias("likes"))
    )


def with_tag_sets(recipes: DataFrame) -> DataFrame:
    """Replace ``tag_list`` with ``tags``: its distinct non-null entries, sorted and never null."""
    tag_list = coalesce("tag_list", array())
    tags = sort_array(array_except(tag_list, array(lit(None))))
    return recipes.withColumn("tags", tags).drop("tag_list")


def explode_recipe_tags(recipes: DataFrame) -> DataFrame:
    """Return one row per recipe and distinct ``tag``."""
    return with_tag_sets(recipes).withColumn("tag", explode("tags")).drop("tags")


def count_place_matches(addresses: DataFrame, places: Places) -> DataFrame:
    """Count (address, distinct place) ``matches`` for each customer in a known town."""
    place_counts = places.rows(distinct=True).groupBy(*TOWN_COLUMNS).count()
    matched = places.attach(
        normalize_address_towns(addresses.dropna(subset="customer_id")), place_counts
    )
    return matched.groupBy("customer_id").agg(F.sum("count").alias("matches"))


def rank_preferences(
    match_counts: DataFrame, answers: DataFrame, tags: DataFrame, k: int = 3
) -> DataFrame:
    """Return each matched customer's first ``k`` tag texts in code point order, with ``rank``.

    Inactive answers are included, and every answer counts once per place match: apple and beef
    with two matches give apple, apple, beef. Only a customer's first ``k`` answers are repeated,
    which avoids a join fan-out between addresses and answers.
    """
    tagged_answers = with_tag_text(answers, tags).select("customer_id", "tag_property")
    top_answers = top_k(
        tagged_answers,
        ["customer_id"],
        asc_nulls_last("tag_property"),
        k,
        "answer_rank",
    )
    ranks_expr = f"sequence(first_rank, least(answer_rank * matches, {k}))"
    return (
        top_answers.join(match_counts, "customer_id")
        .selectExpr("*", "(answer_rank - 1) * matches + 1 AS first_rank")
        .filter(f"first_rank <= {k}")
        .selectExpr("customer_id", "tag_property", f"explode({ranks_expr}) AS rank")
    )


def pivot_preferences(ranked: DataFrame, k: int = 3) -> DataFrame:
    """Pivot ``rank_preferences`` output to one row per customer with ``pref_1`` to ``pref_<k>``."""
    pref_columns = [
        value_at_rank("tag_property", n).alias(f"pref_{n}") for n in range(1, k + 1)
    ]
    return ranked.groupBy("customer_id").agg(*pref_columns)
