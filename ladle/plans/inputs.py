"""Input readers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators.geocoding import Places
from ladle.operators.order_lines import get_customer_orders
from ladle.operators.preferences import collect_liked_tags
from ladle.sources.tables import Source, SourceTables


def read_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw web event log."""
    return SourceTables(spark, source).read("website_activity")


def read_likes(spark: SparkSession, source: Source) -> DataFrame:
    """Read each customer's ``likes``: the sorted, distinct tags from their active survey answers."""
    tables = SourceTables(spark, source)
    return collect_liked_tags(
        tables.read("customer_survey"), tables.read("recipe_tags")
    )


def read_addresses(spark: SparkSession, source: Source) -> tuple[DataFrame, Places]:
    """Read the customer addresses and the place lookup."""
    tables = SourceTables(spark, source)
    return tables.read("customer_address"), Places(tables.read("us_cities"))


def read_suppliers(spark: SparkSession, source: Source) -> tuple[DataFrame, Places]:
    """Read the suppliers and the place lookup."""
    tables = SourceTables(spark, source)
    return tables.read("supplier_info"), Places(tables.read("us_cities"))


def read_network(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, Places]:
    """Read the customer addresses, the suppliers and the place lookup."""
    return SourceTables(spark, source).read("customer_address"), *read_suppliers(
        spark, source
    )


def read_orders(
    spark: SparkSession,
    source: Source,
    segment: str | None = None,
    priority: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read all order lines, plus known customers' orders filtered by segment and priority if given."""
    tables = SourceTables(spark, source)
    orders = get_customer_orders(
        tables.read("customer"), tables.read("orders"), segment, priority
    )
    return tables.read("lineitem"), orders
