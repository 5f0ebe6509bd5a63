"""Cross-table customer jobs: profiles, duplicate account detection and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    sequence,
    trim,
)

from ladle.functions.geo import centimiles_to_miles
from ladle.functions.text import clean
from ladle.functions.times import week_start
from ladle.operators.components import connected_components
from ladle.operators.events import TIME
from ladle.operators.joins import join_to_aggregate
from ladle.operators.preferences import filter_active_answers, with_tag_text
from ladle.operators.suppliers import find_nearest_to_customers
from ladle.plans.inputs import read_events, read_network
from ladle.sources.scratch import materialise
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables


def customer_profile(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write ``customer_profile`` with address, survey, supplier and web metrics per account."""
    tables = SourceTables(spark, source)
    addresses, suppliers, places = read_network(spark, source)
    answers = filter_active_answers(tables.read("customer_survey"))
    metric_dfs = [
        addresses.groupBy("customer_id").agg(count("*").alias("addresses")),
        with_tag_text(answers, tables.read("recipe_tags"), "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_answers"), F.min("tag_property").alias("first_tag")
        ),
        find_nearest_to_customers(addresses, suppliers, places).select(
            "customer_id",
            "supplier_id",
            centimiles_to_miles().alias("distance_in_miles"),
        ),
        tables.read("website_activity")
        .groupBy("customer_id")
        .agg(
            count_distinct("session_id").alias("sessions"),
            F.max(TIME).alias("last_seen"),
        ),
    ]
    # Each DataFrame has one row per customer and is already partitioned by customer_id,
    # so the joins reuse that partitioning.
    profiles = tables.read("customer_data", "customer_id")
    for metric_df in metric_dfs:
        profiles = profiles.join(metric_df, "customer_id", "left")
    profiles = profiles.fillna(0, ["addresses", "active_answers", "sessions"])
    return OutputFolder(spark, output_dir).table("customer_profile").write(profiles)


def duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve accounts to persons by transitively matching on email or on name and town.

    Accounts that share a match key are linked to the minimum customer ID for that key rather
    than pairwise, so a placeholder email used by millions adds only one edge per account.
    """
    tables = SourceTables(spark, source)
    accounts = tables.read("customer_data")

    def build_match_keys(df: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            df = df.filter(trim(column) != "")
        return df.select("customer_id", array(*map(clean, columns)).alias("identity"))

    account_addresses = accounts.join(tables.read("customer_address"), "customer_id")
    match_keys = build_match_keys(accounts, "email").union(
        build_match_keys(
            account_addresses,
            "first_name",
            "last_name",
            "customer_city",
            "customer_state",
        )
    )
    shared_keys = (
        match_keys.groupBy("identity")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("highest"))
        .filter(col("a") < col("highest"))
    )
    edges = join_to_aggregate(match_keys, shared_keys, "identity").withColumnRenamed(
        "customer_id", "b"
    )
    components = connected_components(edges.filter(col("a") < col("b")))

    persons = components.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    members = join_to_aggregate(components, persons, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("lowest", "customer_id").alias("person_id"),
        coalesce("size", lit(1)).alias("accounts"),
    )


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by each customer's first active week."""

    def weeks_since_cohort_start(week: Column) -> Column:
        return (datediff(week, "cohort_week") / 7).cast("long")

    customer_weeks = read_events(spark, source).select(
        "customer_id", week_start(TIME).alias("week")
    )
    # After ``distinct``, each customer has at most one row per calendar week.
    active_counts = materialise(
        customer_weeks.dropna()
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_customers"))
    )
    cohort_spine = (
        active_counts.filter(col("week") == col("cohort_week"))
        .withColumn(
            "latest",
            weeks_since_cohort_start(active_counts.agg(F.max("week")).scalar()),
        )
        .select(
            "cohort_week",
            explode(sequence(lit(0), "latest")).alias("weeks_later"),
            col("active_customers").alias("cohort_size"),
        )
    )
    retained_counts = active_counts.withColumn(
        "weeks_later", weeks_since_cohort_start(col("week"))
    ).drop("week")
    return (
        cohort_spine.join(retained_counts, ["cohort_week", "weeks_later"], "left")
        .fillna(0, "active_customers")
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
