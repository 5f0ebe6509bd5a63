"""Predict whether a visitor will save a recipe, by logistic regression on early session events."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    isnotnull,
    lit,
    log,
    when,
)

from ladle.functions.times import to_date, seconds_between
from ladle.models.clustering import UNBOUNDED
from ladle.operators.events import SAVE, TIME, is_action, with_fields
from ladle.operators.ranking import value_at_rank
from ladle.operators.running import Rank
from ladle.operators.sessions import SESSION, Timeline, filter_timed_session_events
from ladle.sources.scratch import materialise

OPENING_EVENTS = 3
_REGULARISATION = 0.005


def build_session_features(events: DataFrame) -> DataFrame:
    """Materialise each session's features (``traits``), date and label (``saved``).

    Features are strings derived only from the first three events, and the label records whether a
    save followed them. Sessions with fewer than three events are dropped.
    """
    timeline = Timeline(filter_timed_session_events(events))
    ranked_events = with_fields(timeline.running(timeline.rows, rank=Rank()), "device")
    in_feature_window = col("rank") <= OPENING_EVENTS
    actions = [
        coalesce(value_at_rank("action", n + 1), lit("")) for n in range(OPENING_EVENTS)
    ]
    elapsed_seconds = seconds_between(F.min(TIME), value_at_rank(TIME, OPENING_EVENTS))
    features = {
        **{f"action {n}": action for n, action in enumerate(actions, start=1)},
        "last two": concat_ws(">", *actions[-2:]),
        "device": F.max(when(in_feature_window, col("device"))),
        "signed in": bool_or(in_feature_window & isnotnull("customer_id")),
        "pace": floor(log(elapsed_seconds + 1)),
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    session_features = (
        ranked_events.groupBy(SESSION)
        .agg(
            to_date(F.min(TIME)).alias("session_day"),
            array(*tokens).alias("traits"),
            bool_or(~in_feature_window & is_action(SAVE)).alias("saved"),
            count("*").alias("events"),
        )
        .filter(col("events") >= OPENING_EVENTS)
        .drop("events")
    )
    with timeline.sized_shuffles():
        return materialise(session_features)


def predict_save_probability(training: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fit on ``training`` and add ``save_probability`` to ``sessions``.

    Both inputs come from ``build_session_features``.
    """
    # There are few distinct feature combinations, so train on deduplicated rows weighted by count.
    weighted_examples = materialise(
        training.groupBy("traits", col("saved").cast("int").alias("label")).count()
    )
    label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
        return sessions.withColumn("save_probability", lit(base_rate))

    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=UNBOUNDED
    )
    vectorize = vectorizer.fit(weighted_examples).transform
    classifier = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, maxIter=UNBOUNDED, tol=1e-5
    )
    scored = classifier.fit(vectorize(weighted_examples)).transform(vectorize(sessions))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*sessions.columns, probability.alias("save_probability"))
