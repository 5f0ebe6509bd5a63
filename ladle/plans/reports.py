"""The shop's five standard reports, plus extended or corrected versions of three of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import reports
from ladle.operators.geocoding import Town
from ladle.operators.order_lines import AUTOMOBILE, URGENT
from ladle.sources.tables import Source, SourceTables


def _read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [SourceTables(spark, source).read(table) for table in tables]


def nearest_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest supplier for each geocoded customer, sorted by customer name."""
    tables = "us_cities", "supplier_info", "customer_address", "customer_data"
    return reports.nearest_supplier(*_read_tables(spark, source, *tables))


def customer_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mailing list with each customer's first three food preferences as columns."""
    tables = (
        "us_cities",
        "customer_address",
        "customer_survey",
        "recipe_tags",
        "customer_data",
    )
    return reports.customer_preferences(*_read_tables(spark, source, *tables))


def recipe_suggestion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mailing list with one recipe matching each customer's first preference."""
    recipes = SourceTables(spark, source).read("recipe")
    return reports.recipe_suggestion(customer_preferences(spark, source), recipes)


def affected_customers(
    spark: SparkSession,
    source: Source,
    towns: Sequence[Town] = reports.AFFECTED_TOWNS,
    anchors: Mapping[str, Town] = reports.ANCHOR_CITIES,
) -> DataFrame:
    """Return customers in outage-affected towns, with miles to Chicago and Gary by default.

    ``towns`` are case-insensitive (city, state) pairs. ``anchors`` maps each distance column's
    prefix to its reference city, which must be spelled as in the city lookup table.
    """
    tables = "us_cities", "customer_address", "customer_data", "customer_survey"
    return reports.affected_customers(
        *_read_tables(spark, source, *tables), towns, anchors
    )


def site_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the two published web metrics: mean running session duration and mean view position."""
    columns = "event_id", "session_id", "event_timestamp", "event_details"
    return reports.site_metrics(
        SourceTables(spark, source).read("website_activity", *columns)
    )


def session_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the web metrics over whole sessions, plus the session count and most viewed recipe."""
    return reports.session_summary(*_read_tables(spark, source, "website_activity"))


def top_urgent_lines(
    spark: SparkSession,
    source: Source,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
    limit: int | None = 100,
) -> DataFrame:
    """Return the highest-priced urgent order lines, for 100 automobile customers by default.

    Slot 3 duplicates slot 2 to match the published report.
    """
    tables = _read_tables(spark, source, "customer", "orders", "lineitem")
    return reports.top_urgent_lines(*tables, segment, priority, limit)


def top_urgent_lines_corrected(
    spark: SparkSession,
    source: Source,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
    limit: int | None = 100,
) -> DataFrame:
    """Return the ``top_urgent_lines`` report with the third-ranked line in slot 3."""
    tables = _read_tables(spark, source, "customer", "orders", "lineitem")
    return reports.top_urgent_lines(
        *tables, segment, priority, limit, slot_ranks=(1, 2, 3)
    )
