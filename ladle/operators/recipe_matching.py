"""Find the recipes that best match a customer's few preferred tags, without scoring every recipe.

A top-``k`` recipe must be among the ``k`` lowest ids of all recipes that contain its matched tags,
since any such recipe with a lower id matches at least as many tags and outranks it. It is therefore
enough to consider the first ``k`` recipes for each subset of the preferred tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, getbit, lit, sequence

from ladle.operators.itemsets import extend, with_empty_subset
from ladle.operators.joins import broadcast_if_small, join_to_aggregate, union_by_name
from ladle.operators.preferences import with_tag_sets
from ladle.operators.ranking import top_k
from ladle.sources.scratch import materialise


def match_top_recipes(
    liked_tags: DataFrame, recipes: DataFrame, max_tags: int = 3, k: int = 3
) -> DataFrame:
    """Return the ``k`` recipes that best match each customer's first ``max_tags`` liked tags.

    ``liked_tags`` is the output of ``collect_liked_tags``.
    """
    customers = liked_tags.select(
        "customer_id", F.slice("likes", 1, max_tags).alias("wishes")
    )
    subsets = materialise(_explode_subsets(customers.select("wishes").distinct()))
    matching_recipes = _match_recipes_to_subsets(
        recipes, subsets.select("subset").distinct(), max_tags
    )
    candidates = (
        join_to_aggregate(
            subsets, top_k(matching_recipes, ["subset"], ["recipe_id"], k), "subset"
        )
        .groupBy("wishes", "recipe_id")
        .agg(F.max(F.size("subset")).cast("long").alias("matched_tags"))
    )
    top_recipes = top_k(
        candidates,
        ["wishes"],
        [desc("matched_tags"), "recipe_id"],
        k,
        "suggestion_rank",
    )
    return join_to_aggregate(customers, top_recipes, "wishes").select(
        "customer_id", "suggestion_rank", "recipe_id", "matched_tags"
    )


def _explode_subsets(tag_sets: DataFrame) -> DataFrame:
    """Return one row per non-empty ``subset`` of each array in the ``wishes`` column."""
    masks = sequence(lit(1), F.pow(lit(2), F.size("wishes")).cast("int") - 1)
    subset = F.filter("wishes", lambda _, index: getbit("mask", index) == 1)
    return tag_sets.withColumn("mask", explode(masks)).select(
        "wishes", subset.alias("subset")
    )


def _match_recipes_to_subsets(
    recipes: DataFrame, target_subsets: DataFrame, max_size: int
) -> DataFrame:
    """Pair each recipe with every target ``subset`` of its tags, pruning the rest at each level."""
    frontier = with_empty_subset(with_tag_sets(recipes).select("recipe_id", "tags"))
    levels = []
    for size in range(1, max_size + 1):
        level_targets = broadcast_if_small(
            target_subsets.filter(F.size("subset") == size)
        )
        frontier = extend(frontier).join(level_targets, "subset", "left_semi")
        levels.append(frontier.select("subset", "recipe_id"))
    return union_by_name(levels)
