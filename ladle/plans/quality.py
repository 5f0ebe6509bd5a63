"""Data quality checks and raw data loads that quarantine invalid rows instead of dropping them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    schema_of_variant,
    struct,
    trunc,
    upper,
    variant_get,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from ladle.functions.numbers import round_to_cents
from ladle.functions.payload import (
    ALLOW_DUPLICATE_KEYS_CONF,
    field_types,
    json_type,
    json_skeleton,
    parse_json_variant,
)
from ladle.functions.times import to_date, on_or_after, seconds_between
from ladle.operators.events import (
    PAYLOAD,
    TIME,
    repartition_for_parsing,
    with_fields,
    with_payload,
)
from ladle.operators.joins import union_by_name
from ladle.operators.running import RunningMax
from ladle.operators.sessions import SESSION, TIME_ORDER
from ladle.operators.slicing import SLICE, SlicedGroups
from ladle.plans.inputs import read_events
from ladle.session import session_settings
from ladle.sources.scratch import materialise, release
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables, create_literal_table

# Maps each output column to its source payload field.
_LOADED_FIELDS = {
    "recipe_id": "recipe_id",
    "search_query": "query",
    "page": "page",
    "device": "device",
}
DEFAULT_PAYLOAD_PATHS = (
    "recipe_id",
    "banner.recipe_id",
    "filters",
    "filters[1]",
    "build",
    "fatal",
    "[0].event",
)
_LATENESS_BANDS = {"over_minute": 60, "over_hour": 3_600, "over_day": 86_400}


def broken_references(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count orphan rows that reference a missing customer, tag or recipe, which joins would drop.

    Orphans are written to ``orphan_quarantine``, with the foreign key name in ``link``. Each
    distinct key is checked once, so full rows are only joined to the small set of missing keys.
    """
    tables = SourceTables(spark, source)
    customers = tables.read("customer_data")
    survey = tables.read("customer_survey")
    events = tables.read("website_activity")
    # Materialise to parse only once, keeping payloads only for rows that could be orphans.
    recipe_events = materialise(
        with_fields(repartition_for_parsing(events), "recipe_id")
        .withColumn(PAYLOAD, when(isnotnull("recipe_id"), col(PAYLOAD)))
        .drop("action")
    )
    foreign_keys = {
        "address_customer": (tables.read("customer_address"), "customer_id", customers),
        "survey_customer": (survey, "customer_id", customers),
        "activity_customer": (events, "customer_id", customers),
        "survey_tag": (survey, "tag_id", tables.read("recipe_tags")),
        "activity_recipe": (recipe_events, "recipe_id", tables.read("recipe")),
    }
    key_counts = materialise(
        union_by_name(
            [
                _count_orphan_keys(fk_name, *spec)
                for fk_name, spec in foreign_keys.items()
            ]
        )
    )
    orphans = []
    for fk_name, (child_df, key, _) in foreign_keys.items():
        missing_keys = key_counts.filter(col("link") == fk_name).select(
            "link", "missing"
        )
        orphans.append(
            child_df.join(missing_keys, col(key).cast("string") == col("missing"))
        )
    OutputFolder(spark, output_dir).table("orphan_quarantine").write(
        union_by_name(orphans).drop("missing")
    )

    counts = key_counts.groupBy("link").agg(
        F.sum("rows").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        F.sum(when(isnotnull("missing"), col("rows"))).alias("orphan_rows"),
        count("missing").alias("orphan_values"),
    )
    fk_names_df = create_literal_table(
        spark, [(fk_name,) for fk_name in foreign_keys], "link string"
    )
    return fk_names_df.join(counts, "link", "left").fillna(0)


def _count_orphan_keys(
    fk_name: str, child_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Count rows per ``missing`` foreign key value, grouping all other rows under null."""
    parent_keys = parent_df.select(key, lit(True).alias("is_known"))
    missing_key = when(isnull("is_known"), col(key).cast("string"))
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .groupBy(missing_key.alias("missing"))
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(isnull(key), col("count"))).alias("null_rows"),
        )
        .withColumn("link", lit(fk_name))
    )


def load_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Load valid, deduplicated web events into the typed ``activity`` table, partitioned by day.

    Invalid rows are deduplicated and written unchanged to ``activity_quarantine`` with a
    ``reason``. Passing an ISO date as ``since`` makes the load incremental: earlier days are
    neither reread nor overwritten. The first run is always a full load.
    """
    fields = [StructField(name, StringType()) for name in _LOADED_FIELDS.values()]
    payload_schema = StructType([StructField("event", VariantType()), *fields])
    event = col("payload.event")
    reason = (
        when(isnull(TIME), "no_time")
        .when(isnull(SESSION), "no_session")
        .when(isnull("payload"), "bad_payload")
        .when(~schema_of_variant(event).eqNullSafe("STRING"), "no_event")
    )
    events = read_events(spark, source)
    output = OutputFolder(spark, output_dir)
    activity = output.table("activity")
    quarantine = output.table("activity_quarantine")
    if not (activity.latest() and quarantine.latest()):
        since = None
    if reload_filter := since and f"{TIME} IS NULL OR {on_or_after(TIME, since)}":
        events = events.filter(reload_filter)

    # A single shuffle by day both deduplicates the rows and partitions them for the write.
    dated_df = events.withColumn("event_day", to_date(TIME))
    deduped_df = (
        SlicedGroups(dated_df, ["event_day"], TIME_ORDER).arrange(dated_df).distinct()
    )
    payload_cols = {
        name: col("payload")[field] for name, field in _LOADED_FIELDS.items()
    }
    flagged_df = materialise(
        with_payload(deduped_df, payload_schema)
        .withColumns(
            {"reason": reason, "action": lower(event.cast("string")), **payload_cols}
        )
        .withColumn(PAYLOAD, when(isnotnull("reason"), col(PAYLOAD)))
        .drop("payload", SLICE)
    )
    rejected_df = flagged_df.filter(isnotnull("reason")).select(
        *events.columns, "reason"
    )
    quarantine.write(rejected_df, where=reload_filter)
    valid_df = flagged_df.filter(isnull("reason")).drop(PAYLOAD, "reason")
    partition_filter = since and on_or_after("event_day", since)
    loaded_df = activity.write(valid_df, ["event_day"], where=partition_filter)
    release(flagged_df)
    return loaded_df


def load_order_facts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load order lines joined to orders and customers into ``order_facts``, partitioned by month.

    Lines missing an order, customer, date or price are written unchanged to ``order_quarantine``,
    with the first failed check as their ``reason``. Lines are not deduplicated.
    """
    tables = SourceTables(spark, source)
    output = OutputFolder(spark, output_dir)
    lines = tables.read_as_stored("lineitem", l_linenumber=LongType())
    join_condition = expr("o_custkey = c_custkey")
    orders = tables.read("orders").join(tables.read("customer"), join_condition, "left")
    price = round_to_cents(col("l_extendedprice").cast("double"))
    reason = (
        when(isnull("o_orderkey"), "no_order")
        .when(isnull("c_custkey"), "no_customer")
        .when(isnull("o_orderdate"), "no_date")
        .when(price.isNull(), "no_price")
    )
    quarantine_record = struct("line.*", reason.alias("reason"))
    flagged_df = materialise(
        lines.alias("line")
        .join(orders, expr("l_orderkey = o_orderkey"), "left")
        .select(
            col("o_orderkey").alias("order_key"),
            col("l_linenumber").cast("long").alias("line_number"),
            col("c_custkey").alias("customer_key"),
            upper("c_mktsegment").alias("segment"),
            upper("o_orderpriority").alias("priority"),
            to_date("o_orderdate").alias("order_date"),
            trunc(to_date("o_orderdate"), "month").alias("order_month"),
            col("l_partkey").cast("long").alias("part_key"),
            col("l_quantity").cast("double").alias("part_quantity"),
            price.alias("part_price"),
            when(reason.isNotNull(), quarantine_record).alias("rejected"),
        )
    )
    rejected_df = flagged_df.filter(isnotnull("rejected")).select("rejected.*")
    output.table("order_quarantine").write(rejected_df)
    valid_df = (
        flagged_df.filter(isnull("rejected"))
        .drop("rejected")
        .hint("rebalance", "order_month")
    )
    loaded_df = output.table("order_facts").write(valid_df, ["order_month"])
    release(flagged_df)
    return loaded_df


def payload_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    paths: Sequence[str] = DEFAULT_PAYLOAD_PATHS,
) -> DataFrame:
    """Write the event log to ``parsed_activity`` with variant payloads and extract JSON ``paths``.

    Paths consist of field names and array indexes, such as ``banner.recipe_id`` or ``filters[1]``.
    Returns one row per stored row and path present in its payload. Malformed payloads are kept as
    ``unparsed_text``. Later calls reuse the parsed table while the source files are unchanged.
    """
    json_paths = {path: "$" + re.sub(r"^(?!\[)", ".", path) for path in paths}
    if not paths or not all(
        re.fullmatch(r"\$(\.[^.\[\]]+|\[\d+\])+", x) for x in json_paths.values()
    ):
        raise ValueError(f"expected paths such as 'a.b[0]', got {list(paths)}")
    tables = SourceTables(spark, source)
    table = OutputFolder(spark, output_dir).table("parsed_activity")
    latest_version = table.latest()
    fingerprint = tables.fingerprint("website_activity")
    if latest_version is None or latest_version.label != fingerprint:
        events = repartition_for_parsing(tables.read("website_activity"))
        with session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
            parsed_df = events.withColumn("payload", parse_json_variant(PAYLOAD))
            parsed_df = parsed_df.withColumn(
                "unparsed_text", when(isnull("payload"), col(PAYLOAD))
            )
            table.write(parsed_df.drop(PAYLOAD), label=fingerprint)

    lookups = [
        struct(
            lit(path).alias("path"),
            variant_get("payload", json_path, "variant").alias("value"),
        )
        for path, json_path in json_paths.items()
    ]
    value_type = col("json_type")
    value = col("value")
    return (
        table.read()
        .select("event_id", inline(array(*lookups)))
        .filter(value.isNotNull())
        .withColumn("json_type", json_type(value))
        .withColumn(
            "text_value",
            when(value_type.isin("string", "boolean"), value.cast("string")),
        )
        .withColumn("number_value", when(value_type == "number", value.cast("double")))
        .drop("value")
    )


def payload_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile payload fields by JSON type, with row counts and first and last seen timestamps.

    Rows are pre-aggregated by JSON skeleton so that each distinct skeleton is parsed only once.
    """
    aggregates = [
        F.sum("row_count").alias("row_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        repartition_for_parsing(read_events(spark, source))
        .withColumns(
            {"row_count": lit(1), "first_seen": col(TIME), "last_seen": col(TIME)}
        )
        .groupBy(json_skeleton(PAYLOAD).alias("outline"))
        .agg(*aggregates)
        .select("*", inline(field_types("outline")))
        .groupBy("field_name", "json_type")
        .agg(*aggregates)
    )


def event_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise daily event lateness relative to the maximum event time seen on arrival.

    This shows how long daily aggregates must wait for late data. Event IDs define arrival order.
    """
    event_times = (
        read_events(spark, source).select("event_id", TIME).filter(isnotnull(TIME))
    )
    slices = SlicedGroups(event_times, [], ["event_id"])
    events = (
        slices.arrange(event_times)
        .groupBy(*slices.partition, "event_id")
        .agg(F.min(TIME).alias(TIME))
    )
    lateness = col("late")
    return (
        slices.running(events, latest=RunningMax(TIME))
        .select(
            to_date(TIME).alias("event_day"),
            seconds_between(TIME, "latest").alias("late"),
        )
        .groupBy("event_day")
        .agg(
            count("*").alias("events"),
            *[
                count_if(lateness > seconds).alias(name)
                for name, seconds in _LATENESS_BANDS.items()
            ],
            F.max(lateness).alias("max_late_seconds"),
        )
    )
