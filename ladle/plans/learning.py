"""Jobs that train a model on the source tables and apply it to unseen data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, lit, right, size

from ladle.models import clustering, propensity, recommender, tagging
from ladle.operators.preferences import with_tag_sets
from ladle.plans.inputs import read_addresses, read_events, read_likes
from ladle.sources.tables import Source, SourceTables


def taste_segments(spark: SparkSession, source: Source, k: int = 8) -> DataFrame:
    """Cluster customers into ``k`` segments by their liked tags."""
    return clustering.taste_segments(read_likes(spark, source), k)


def depot_regions(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Cluster addresses into ``k`` compact delivery regions, each with a central depot location."""
    return clustering.depot_regions(*read_addresses(spark, source), k)


def recipe_recommender(
    spark: SparkSession, source: Source, test_days: int = 7, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unseen recipes per customer, holding out the last ``test_days`` for evaluation."""
    recipes = SourceTables(spark, source).read("recipe")
    history = recommender.build_view_history(
        read_events(spark, source), recipes, test_days
    )
    return recommender.recommend(history.filter("before"), recipes, k)


def save_propensity(
    spark: SparkSession, source: Source, test_days: int = 7
) -> DataFrame:
    """Predict the probability of a save from a session's first three events.

    Returns the prediction and the actual outcome for sessions in the last ``test_days`` days.
    """
    features = propensity.build_session_features(read_events(spark, source))
    last_training_day = features.agg(date_sub(F.max("session_day"), test_days)).first()[
        0
    ]
    is_test = col("session_day") > lit(last_training_day)
    predictions = propensity.predict_save_probability(
        features.filter(~is_test), features.filter(is_test)
    )
    return predictions.select("session_id", "saved", "save_probability")


def recipe_tag_prediction(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Predict ``k`` tags for each untagged recipe from its name.

    Tagged recipes whose ID ends in 0 or 1 are held out of training and scored for validation.
    """
    named_recipes = with_tag_sets(SourceTables(spark, source).read("recipe")).filter(
        isnotnull("recipe_name")
    )
    should_predict = (size("tags") == 0) | right("recipe_id", lit(1)).isin("0", "1")
    return tagging.predict_tags(
        named_recipes.filter(~should_predict), named_recipes.filter(should_predict), k
    )
