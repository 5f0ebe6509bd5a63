"""Extracts of the raw web log. Redelivered events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ladle.functions.payload import normalise_json
from ladle.functions.times import to_date, seconds_between
from ladle.operators.events import (
    PAYLOAD,
    TIME,
    mentions_view,
    repartition_for_parsing,
    with_fields,
)
from ladle.plans.inputs import read_events
from ladle.sources.tables import Source


def events_mentioning_views(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows counted as recipe views in the headline web metrics."""
    return read_events(spark, source).filter(mentions_view())


def event_recipes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's event ID and the recipe ID from its payload, if present."""
    events = repartition_for_parsing(read_events(spark, source))
    return with_fields(events, "recipe_id").select("event_id", "recipe_id")


def daily_payload_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows and rows with a valid JSON payload per day."""
    by_day = repartition_for_parsing(read_events(spark, source)).groupBy(
        to_date(TIME).alias("event_day")
    )
    return by_day.agg(
        count("*").alias("deliveries"), count(normalise_json(PAYLOAD)).alias("parsed")
    )


def daily_signed_in_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows from signed-in customers per day."""
    by_day = read_events(spark, source).groupBy(to_date(TIME).alias("event_day"))
    return by_day.agg(count("customer_id").alias("signed_in"))


def retry_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds between the first and last version of each redelivered event."""
    delay = seconds_between(F.min(TIME), F.max(TIME)).alias("delay_seconds")
    delivery_stats = (
        read_events(spark, source)
        .groupBy("event_id")
        .agg(count("*").alias("deliveries"), delay)
    )
    return delivery_stats.filter(col("deliveries") > 1)


def latest_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ID and timestamp of the latest event, as a data freshness check."""
    timestamped_events = read_events(spark, source).select("event_id", TIME).dropna()
    return timestamped_events.orderBy(desc(TIME), "event_id").limit(1)
