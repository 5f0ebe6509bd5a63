"""Join order lines to their customers and rank them by price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_first, lit

from ladle.functions.numbers import money, round_to_cents
from ladle.operators.joins import broadcast_if_small
from ladle.operators.ranking import value_at_rank, concat_by_rank, top_k
from ladle.operators.running import Rank
from ladle.operators.slicing import SlicedGroups
from ladle.sources.scratch import materialise

# The market segment and order priority that the urgent-lines reports cover.
AUTOMOBILE = "AUTOMOBILE"
URGENT = "1-URGENT"

RANK = "price_ranking"
MAX_RANK = 3


def get_customer_orders(
    customers: DataFrame,
    orders: DataFrame,
    segment: str | None = None,
    priority: str | None = None,
) -> DataFrame:
    """Return orders with a matching customer, with ``segment`` and ``priority`` uppercased.

    Pass ``segment`` or ``priority`` to filter on that value.
    """
    customer_segments = customers.selectExpr(
        "c_custkey AS customer_key", "upper(c_mktsegment) AS segment"
    )
    order_headers = orders.selectExpr(
        "o_custkey AS customer_key",
        "o_orderkey AS order_key",
        "date(o_orderdate) AS order_date",
        "upper(o_orderpriority) AS priority",
    )
    if priority is not None:
        order_headers = order_headers.filter(col("priority") == priority.upper())
    if segment is None:
        return order_headers.join(customer_segments, "customer_key")
    # A semi-join cannot add rows, which gives the planner a tighter size estimate for the next join.
    segment_customers = customer_segments.filter(col("segment") == segment.upper())
    segment_orders = order_headers.join(segment_customers, "customer_key", "left_semi")
    return segment_orders.withColumn("segment", lit(segment.upper()))


def normalize_lines(lineitem: DataFrame) -> DataFrame:
    """Rename order line columns to the report schema and round prices to cents."""
    return lineitem.select(
        col("l_orderkey").alias("order_key"),
        col("l_partkey").alias("part_key"),
        col("l_quantity").alias("part_quantity"),
        round_to_cents("l_extendedprice").alias("part_price"),
    )


def join_lines_to_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Join normalized lines to the output of ``get_customer_orders``, order columns first."""
    joined = normalize_lines(lineitem).join(orders, "order_key")
    return joined.select(*orders.columns, "part_key", "part_quantity", "part_price")


def compute_order_totals(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the exact total ``spent`` to ``get_customer_orders`` rows, dropping those with no lines."""
    spent = coalesce(F.sum(money("l_extendedprice")), lit(0))
    totals = lineitem.groupBy(col("l_orderkey").alias("order_key")).agg(
        spent.alias("spent")
    )
    return totals.join(orders, "order_key")


def rank_lines(lines: DataFrame, keys: Sequence[str] = ("customer_key",)) -> DataFrame:
    """Rank all lines in each group by descending price, nulls first. Ties share a rank.

    ``lines`` is sampled to detect skewed keys, so it should be materialised first.
    """
    with_sort_key = lines.withColumn(
        "_saving", coalesce(-col("part_price"), lit(float("-inf")))
    )
    groups = SlicedGroups(with_sort_key, keys, ["_saving"])
    return groups.running(with_sort_key, **{RANK: Rank()}).drop("_saving")


def get_top_price_levels(
    lines: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group and price that ``rank_lines`` ranks 1 to 3, with a ``lines`` count.

    Tied lines are aggregated map-side, so only distinct prices are ranked. Any additional
    ``aggregates`` are computed over the lines at each price.
    """
    order_by = [desc_nulls_first("part_price")]
    price_levels = lines.groupBy(*keys, "part_price").agg(
        count("*").alias("lines"), *aggregates
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = top_k(price_levels, keys, order_by, MAX_RANK, RANK)
    return ranked.withColumn(RANK, cumulative_lines - col("lines") + 1).filter(
        col(RANK) <= MAX_RANK
    )


def get_top_priced_lines(
    lines: DataFrame, keys: Sequence[str] = ("customer_key",)
) -> DataFrame:
    """Return the lines that ``rank_lines`` ranks 1 to 3, without forcing ties into one task."""
    join_keys = [*keys, "part_price"]
    top_prices = get_top_price_levels(lines, keys).select(*join_keys, RANK)
    top_prices = materialise(
        top_prices.toDF(*[f"_kept_{name}" for name in join_keys], RANK)
    )
    join_conditions = [col(name).eqNullSafe(col(f"_kept_{name}")) for name in join_keys]
    return lines.join(broadcast_if_small(top_prices), join_conditions).select(
        *lines.columns, RANK
    )


def line_total_aggregates() -> list[Column]:
    """Return aggregates for the latest order date, order keys and total price of ranked lines."""
    return [
        F.max("order_date").alias("last_order_date"),
        concat_by_rank("order_key", RANK).alias("order_numbers"),
        F.sum(money("part_price")).cast("double").alias("total_spent"),
    ]


def line_slot_aggregates(ranks: Sequence[int] = (1, 2, 3)) -> list[Column]:
    """Return aggregates that pivot part, quantity and cost by rank, for lines or price levels.

    Each column is an independent maximum, so one slot can mix values from different tied lines.
    """
    columns_by_suffix = {
        "key": "part_key",
        "quantity": "part_quantity",
        "total_cost": "part_price",
    }
    return [
        value_at_rank(column, rank, RANK).alias(f"part_{slot}_{suffix}")
        for slot, rank in enumerate(ranks, start=1)
        for suffix, column in columns_by_suffix.items()
    ]


def summarise_top_lines(
    lines: DataFrame,
    keys: Sequence[str] = ("customer_key",),
    ranks: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Pivot each group's highest-priced lines into one row. ``ranks`` sets each slot's rank.

    The row lists the order key of every tied line, so ties must be colocated anyway and a single
    shuffle covers both ranking and aggregation.
    """
    top_lines = top_k(
        lines, keys, [desc_nulls_first("part_price")], MAX_RANK, RANK, with_ties=True
    )
    return top_lines.groupBy(*keys).agg(
        *line_total_aggregates(), *line_slot_aggregates(ranks)
    )
