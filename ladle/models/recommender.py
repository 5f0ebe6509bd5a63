"""Recipe recommendations based on view history.

Customers are clustered by the tags of the recipes they viewed, and each is recommended the most
popular unseen recipes in their cluster. The catalogue is ranked once per cluster, which avoids a
cross join of customers and recipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
)

from ladle.functions.times import to_date
from ladle.models.clustering import cluster_tag_sets
from ladle.operators.events import TIME, get_recipe_views
from ladle.operators.joins import broadcast_if_small
from ladle.operators.preferences import explode_recipe_tags
from ladle.operators.ranking import top_k
from ladle.operators.running import Rank
from ladle.operators.slicing import SlicedGroups
from ladle.sources.scratch import materialise

NUM_CLUSTERS = 12
# Score contribution of a viewer outside the cluster. A viewer inside contributes this plus 1.
OUT_OF_CLUSTER_WEIGHT = 0.02


def build_view_history(
    events: DataFrame, recipes: DataFrame, test_days: int = 7
) -> DataFrame:
    """Return (customer, recipe) pairs with flags for views ``before`` and ``during`` the test.

    The test period is the ``test_days`` days up to the latest view; 0 uses all data for training.
    """
    views = get_recipe_views(events.filter(isnotnull("customer_id") & isnotnull(TIME)))
    interactions = materialise(
        views.groupBy("customer_id", "recipe_id")
        .agg(
            to_date(F.min(TIME)).alias("first_day"),
            to_date(F.max(TIME)).alias("last_day"),
        )
        .join(recipes, "recipe_id", "left_semi")
    )
    last_training_day = lit(
        interactions.agg(date_sub(F.max("last_day"), test_days)).first()[0]
    )
    return interactions.select(
        "customer_id",
        "recipe_id",
        (col("first_day") <= last_training_day).alias("before"),
        (col("last_day") > last_training_day).alias("during"),
    )


def recommend(interactions: DataFrame, recipes: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` unseen recipes per customer, given distinct (customer, recipe) pairs."""
    interactions = interactions.select("customer_id", "recipe_id")
    customers = materialise(_cluster_customers(interactions, recipes))
    interactions = interactions.join(customers, "customer_id")
    rankings = materialise(_rank_recipes_by_cluster(interactions, recipes))

    # The top ``k + viewed`` ranks contain at least ``k`` unseen recipes. Each of a customer's top
    # ``k`` unseen recipes is within ``k`` ranks of the top or of a viewed recipe.
    seen_ranks = (
        interactions.join(rankings, ["cluster", "recipe_id"])
        .filter(col("place") <= k + col("viewed"))
        .select("customer_id", "cluster", "place")
    )
    unseen_ranks = (
        seen_ranks.union(customers.select("customer_id", "cluster", lit(0)))
        .withColumn("place", explode(sequence(col("place") + 1, col("place") + k)))
        .subtract(seen_ranks)
    )
    top_ranks = materialise(
        top_k(unseen_ranks, ["customer_id"], ["place"], k, "suggestion_rank")
    )
    # The join is heavily skewed towards the top few ranks, so use the recipes as the lookup side.
    join_keys = ["cluster", "place"]
    recipe_lookup = materialise(
        rankings.join(top_ranks.select(join_keys).distinct(), join_keys)
    )
    return top_ranks.join(broadcast_if_small(recipe_lookup), join_keys).select(
        "customer_id", "suggestion_rank", "recipe_id", "score"
    )


def _cluster_customers(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return each customer's ``cluster`` and number of recipes ``viewed``.

    Profile size is bounded by the catalogue's distinct tags, regardless of the number of views.
    """
    profiles = (
        interactions.join(explode_recipe_tags(recipes), "recipe_id")
        .groupBy("customer_id")
        .agg(collect_set("tag").alias("tags"), lit(1).alias("weight"))
    )
    clusters = cluster_tag_sets(profiles, NUM_CLUSTERS).select("customer_id", "cluster")
    # Customers who viewed only untagged recipes go into an extra fallback cluster.
    view_counts = interactions.groupBy("customer_id").agg(F.count("*").alias("viewed"))
    return view_counts.join(clusters, "customer_id", "left").fillna(
        NUM_CLUSTERS, "cluster"
    )


def _rank_recipes_by_cluster(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute each recipe's ``score`` and 1-based rank (``place``) in every ``cluster``."""
    cluster_counts = [
        count_if(col("cluster") == cluster_id) for cluster_id in range(NUM_CLUSTERS + 1)
    ]
    recipe_scores = interactions.groupBy("recipe_id").agg(
        array(
            *[count + OUT_OF_CLUSTER_WEIGHT * F.count("*") for count in cluster_counts]
        ).alias("scores")
    )
    scores = coalesce("scores", array_repeat(lit(0.0), NUM_CLUSTERS + 1))
    scored = materialise(
        recipes.join(recipe_scores, "recipe_id", "left").select(
            "recipe_id", posexplode(scores).alias("cluster", "score")
        )
    ).withColumn("best_first", -col("score"))
    groups = SlicedGroups(scored, ["cluster"], ["best_first", "recipe_id"])
    return groups.running(scored, place=Rank()).drop("best_first")
