"""Tag prediction from recipe names.

The model is a table of phrase-to-tag association rules, each with a confidence. A tag's score is
the highest confidence among its matching rules, so only the top k rules per phrase are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
)

from ladle.operators.joins import join_to_aggregate
from ladle.operators.ranking import top_k

# Pseudo-count added to each rule's denominator to avoid overconfidence in rare phrases.
_CONFIDENCE_SMOOTHING = 2


def predict_tags(training: DataFrame, recipes: DataFrame, k: int = 3) -> DataFrame:
    """Predict the top ``k`` tags for each named recipe, training on recipes with ``tags``."""
    training_ngrams = _extract_ngrams(training)
    phrase_counts = training_ngrams.groupBy("phrase").agg(count("*").alias("uses"))
    phrase_tag_counts = (
        training_ngrams.withColumn("tag", explode("tags"))
        .groupBy("phrase", "tag")
        .count()
    )
    rules = (
        top_k(phrase_tag_counts, ["phrase"], [desc("count"), "tag"], k)
        .join(phrase_counts, "phrase")
        .select(
            "phrase",
            "tag",
            (col("count") / (col("uses") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
        )
    )
    scores = (
        join_to_aggregate(_extract_ngrams(recipes), rules, "phrase")
        .groupBy("recipe_id", "tag")
        .agg(F.max("confidence").alias("score"))
    )
    top_tags = top_k(scores, ["recipe_id"], [desc("score"), "tag"], k, "tag_rank")
    return top_tags.select("recipe_id", "tag_rank", "tag", "score")


def _extract_ngrams(recipes: DataFrame) -> DataFrame:
    """Return one row per recipe and ``phrase``: its unigrams, bigrams and the empty phrase.

    The empty phrase matches every name, so its rules provide the most common tags as a fallback.
    """
    # Uppercase first so that "ß" and "SS" normalize to the same form.
    normalized_name = lower(upper("recipe_name"))
    words = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    phrases = array_distinct(concat("words", bigrams, array(lit(""))))
    return recipes.withColumn("words", words).select(
        *recipes.columns, explode(phrases).alias("phrase")
    )
