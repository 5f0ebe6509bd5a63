"""Extracts of orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_first, try_divide, upper, when

from ladle.functions.numbers import money
from ladle.functions.times import to_date
from ladle.operators import order_lines
from ladle.operators.ranking import value_at_rank, concat_by_rank, top_k
from ladle.operators.running import RunningMax, RunningMin, RunningMeasure, Rank
from ladle.operators.slicing import SlicedGroups
from ladle.sources.tables import Source, SourceTables

_LATEST_PER_CUSTOMER = 3


def order_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders with the column names used in reports."""
    orders = SourceTables(spark, source).read("orders")
    return orders.select(
        col("o_orderkey").alias("order_key"),
        col("o_custkey").alias("customer_key"),
        to_date("o_orderdate").alias("order_date"),
        col("o_orderpriority").alias("priority"),
    )


def urgent_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with urgent priority, matched case-insensitively."""
    return order_headers(spark, source).filter(upper("priority") == order_lines.URGENT)


def urgent_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's date as ``urgent_since``, or null if the order is not urgent."""
    urgent_since = when(upper("priority") == order_lines.URGENT, col("order_date"))
    return order_headers(spark, source).select(
        "order_key", urgent_since.alias("urgent_since")
    )


def last_order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of each customer's latest order."""
    last_order_date = F.max("order_date").alias("last_order_date")
    return order_headers(spark, source).groupBy("customer_key").agg(last_order_date)


def newest_orders(spark: SparkSession, source: Source, limit: int = 100) -> DataFrame:
    """Return the ``limit`` most recent orders, null dates first."""
    sort_order = [desc_nulls_first("order_date"), "order_key"]
    return order_headers(spark, source).orderBy(*sort_order).limit(limit)


def latest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's three latest orders with their ``rank``, null dates first."""
    sort_order = [desc_nulls_first("order_date"), "order_key"]
    return top_k(
        order_headers(spark, source), ["customer_key"], sort_order, _LATEST_PER_CUSTOMER
    )


def latest_orders_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the keys of each customer's ``latest_orders`` into one column per rank."""
    pivot_cols = [
        value_at_rank("order_key", n + 1).alias(f"order_{n + 1}")
        for n in range(_LATEST_PER_CUSTOMER)
    ]
    return latest_orders(spark, source).groupBy("customer_key").agg(*pivot_cols)


def latest_order_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the keys of each customer's ``latest_orders`` into one string."""
    order_numbers = concat_by_rank("order_key").alias("order_numbers")
    return latest_orders(spark, source).groupBy("customer_key").agg(order_numbers)


def order_date_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each customer's orders by date. Orders on the same date share a rank."""
    return _add_running_aggregates(
        order_headers(spark, source), "order_date", date_rank=Rank()
    )


def earliest_dates_so_far(spark: SparkSession, source: Source) -> DataFrame:
    """Add the running minimum order date per customer, ordered by order key."""
    return _add_running_aggregates(
        order_headers(spark, source),
        "order_key",
        earliest_date=RunningMin("order_date"),
    )


def latest_dates_so_far(spark: SparkSession, source: Source) -> DataFrame:
    """Add each customer's running maximum order date by order key, to detect backdated orders."""
    return _add_running_aggregates(
        order_headers(spark, source), "order_key", latest_date=RunningMax("order_date")
    )


def unit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line with its price rounded to cents and the resulting unit price."""
    return _read_order_lines(spark, source).withColumn(
        "unit_price", try_divide("part_price", "part_quantity")
    )


def mean_line_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the mean order line price."""
    return _read_order_lines(spark, source).agg(avg("part_price").alias("mean_price"))


def revenue_per_part(spark: SparkSession, source: Source) -> DataFrame:
    """Sum line prices per part using exact decimal arithmetic."""
    revenue = F.sum(money("part_price")).cast("double").alias("revenue")
    return _read_order_lines(spark, source).groupBy("part_key").agg(revenue)


def best_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three highest-priced order lines per part, including ties."""
    return order_lines.get_top_priced_lines(
        _read_order_lines(spark, source), ["part_key"]
    )


def order_highlights(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the part, quantity and cost of each order's three highest-priced lines into columns."""
    max_aggs = [F.max(name).alias(name) for name in ("part_key", "part_quantity")]
    top_price_levels = order_lines.get_top_price_levels(
        _read_order_lines(spark, source), ["order_key"], *max_aggs
    )
    return top_price_levels.groupBy("order_key").agg(
        *order_lines.line_slot_aggregates()
    )


def _read_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    return order_lines.normalize_lines(SourceTables(spark, source).read("lineitem"))


def _add_running_aggregates(
    orders: DataFrame, order_by: str, **measures: RunningMeasure
) -> DataFrame:
    return SlicedGroups(orders, ["customer_key"], [order_by]).running(
        orders, **measures
    )
