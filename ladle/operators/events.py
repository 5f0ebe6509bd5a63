"""Parsing and filtering of web events by their JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, lower
from pyspark.sql.types import StringType, StructField, StructType

from ladle.functions.payload import parse_json_object
from ladle.session import small_table_tasks

# Actions used by the jobs: lowercased values of the payload's "event" field.
SEARCH = "search"
VIEW = "view_recipe"
SAVE = "save_recipe"

PAYLOAD = "event_details"
TIME = "event_timestamp"


def mentions_view() -> Column:
    """Loosely match recipe views for the headline reports, without requiring valid JSON.

    Equivalent to ``ILIKE '%view_recipe%'``, where the underscore matches any single character.
    """
    return coalesce(col(PAYLOAD).rlike("(?is)view.recipe"), lit(False))


def repartition_for_parsing(events: DataFrame) -> DataFrame:
    """Repartition events that have too few input partitions, so that parsing uses all cores."""
    num_partitions = small_table_tasks(events.sparkSession)
    return (
        events.repartition(num_partitions)
        if 2 * events.rdd.getNumPartitions() <= num_partitions
        else events
    )


def with_payload(events: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``payload`` struct, which is null unless the text is a single JSON object."""
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return events.withColumn(
        "payload", explode(array(parse_json_object(PAYLOAD, schema)))
    )


def with_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Add ``action`` and the given top-level payload fields as strings, or null if missing."""
    schema = StructType(
        [StructField(name, StringType()) for name in ("event", *fields)]
    )
    field_cols = [col("payload")[name].alias(name) for name in fields]
    action = lower("payload.event").alias("action")
    return with_payload(events, schema).select(*events.columns, action, *field_cols)


def is_action(*actions: str) -> Column:
    """Check whether ``action`` is one of ``actions``, returning false if it is null."""
    return coalesce(col("action").isin(*actions), lit(False))


def may_be_action(*actions: str) -> Column:
    """Build a cheap pre-filter for ``actions`` on the raw payload, with no false negatives."""
    condition = col(PAYLOAD).contains("\\u")
    for action in actions:
        condition |= lower(PAYLOAD).contains(action)
    return condition


def filter_by_action(events: DataFrame, action: str, *fields: str) -> DataFrame:
    """Filter events by ``action`` and extract ``fields``. Most other payloads are never parsed."""
    return with_fields(events.filter(may_be_action(action)), *fields).filter(
        is_action(action)
    )


def get_recipe_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null ``recipe_id``, whether or not it is in the catalogue."""
    return filter_by_action(events, VIEW, "recipe_id").filter(isnotnull("recipe_id"))
