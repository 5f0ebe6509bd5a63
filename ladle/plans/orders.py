"""Order spend analysis, focused on urgent orders. Monetary sums use exact arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, try_divide, when, year

from ladle.operators import order_lines
from ladle.operators.joins import broadcast_if_small
from ladle.operators.order_lines import AUTOMOBILE, URGENT
from ladle.operators.running import Rank, RunningSum
from ladle.operators.slicing import SlicedGroups
from ladle.plans.inputs import read_orders
from ladle.sources.scratch import materialise
from ladle.sources.tables import Source


def ranked_order_lines(
    spark: SparkSession,
    source: Source,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
) -> DataFrame:
    """Rank each customer's order lines by price for the given market segment and priority."""
    lines = order_lines.join_lines_to_orders(
        *read_orders(spark, source, segment, priority)
    )
    return order_lines.rank_lines(materialise(lines.drop("segment", "priority")))


def top_lines_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the three highest-priced order lines into one row per customer and order priority."""
    lines = order_lines.join_lines_to_orders(*read_orders(spark, source)).filter(
        isnotnull("priority")
    )
    return order_lines.summarise_top_lines(
        lines, keys=["customer_key", "priority", "segment"]
    )


def urgent_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate urgent and total spend by market segment and year, with all subtotals."""
    is_urgent = col("priority") == URGENT
    dimensions = ["segment", "order_year"]
    customer_spend = (
        order_lines.compute_order_totals(*read_orders(spark, source))
        .withColumn("order_year", year("order_date").cast("string"))
        .fillna("unknown", dimensions)
        .groupBy(
            *dimensions, when(is_urgent, col("customer_key")).alias("urgent_customer")
        )
        .agg(F.sum("spent").alias("spent"))
    )
    urgent_spent = when(isnotnull("urgent_customer"), col("spent")).otherwise(0)
    return (
        customer_spend.cube(*dimensions)
        .agg(
            F.sum("spent").cast("double").alias("total_spent"),
            F.sum(urgent_spent).cast("double").alias("urgent_spent"),
            count_distinct("urgent_customer").alias("urgent_customers"),
        )
        .withColumn("urgent_share", try_divide("urgent_spent", "total_spent"))
        .fillna("all", dimensions)
    )


def urgent_spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by urgent spend within each segment and compute the cumulative share."""
    customer_spend = materialise(
        order_lines.compute_order_totals(*read_orders(spark, source, priority=URGENT))
        .filter(isnotnull("segment"))
        .groupBy("customer_key", "segment")
        .agg(F.sum("spent").alias("spent"))
    ).withColumn("most_first", -col("spent"))
    ranked = SlicedGroups(customer_spend, ["segment"], ["most_first"]).running(
        customer_spend, spend_rank=Rank(), so_far=RunningSum("spent")
    )
    segment_totals = customer_spend.groupBy("segment").agg(
        F.sum("spent").cast("double").alias("total")
    )
    return ranked.join(broadcast_if_small(segment_totals), "segment").select(
        "customer_key",
        "segment",
        col("spent").cast("double").alias("urgent_spent"),
        "spend_rank",
        try_divide(col("so_far").cast("double"), "total").alias("cumulative_share"),
    )
