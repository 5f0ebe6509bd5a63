"""Per-customer streaming tables built from addresses, survey answers and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    sort_array,
    split,
    struct,
)

from ladle.functions.geo import centimiles_to_miles
from ladle.functions.numbers import money
from ladle.operators import order_lines
from ladle.operators.geocoding import Places, normalize_address_towns
from ladle.operators.order_lines import AUTOMOBILE, RANK, URGENT
from ladle.operators.preferences import filter_active_answers, with_tag_text
from ladle.operators.suppliers import find_nearest_to_towns
from ladle.sources.scratch import materialise
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables
from ladle.streaming.keyed_table import KeyedTable, build_range_filter
from ladle.streaming.runner import run_streaming_upsert


def stream_nearest_supplier(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``live_nearest_supplier``: each customer's closest address-supplier pair."""
    tables = SourceTables(spark, source)
    places = Places(tables.read("us_cities"))
    nearest_by_town_df = materialise(
        find_nearest_to_towns(tables.read("supplier_info"), places)
    )
    addresses_df = tables.read_stream("customer_address", files_per_batch).dropna(
        subset="customer_id"
    )
    nearest = F.min(struct("centimiles", "supplier_id", "address_id"))
    matches_df = (
        places.attach(normalize_address_towns(addresses_df), nearest_by_town_df)
        .groupBy("customer_id")
        .agg(
            nearest["address_id"].alias("address_id"),
            nearest["supplier_id"].alias("supplier_id"),
            centimiles_to_miles(nearest["centimiles"]).alias("distance_in_miles"),
        )
    )
    stored_table = OutputFolder(spark, output_dir).table("live_nearest_supplier")
    return run_streaming_upsert(KeyedTable(stored_table, ["customer_id"]), matches_df)


def stream_customer_preferences(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``live_preferences``: active answer count and first three distinct tags by customer.

    State per customer is bounded: a count and a subset of the tag dictionary.
    """
    tables = SourceTables(spark, source)
    answers_df = filter_active_answers(
        tables.read_stream("customer_survey", files_per_batch)
    )
    sorted_tags = sort_array(collect_set("tag_property"))
    preferences_df = (
        with_tag_text(answers_df, tables.read("recipe_tags"), "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("food_pref_count"),
            *[
                get(sorted_tags, position).alias(f"pref_{position + 1}")
                for position in range(3)
            ],
        )
    )
    stored_table = OutputFolder(spark, output_dir).table("live_preferences")
    return run_streaming_upsert(
        KeyedTable(stored_table, ["customer_id"]), preferences_df
    )


def stream_top_urgent_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``live_urgent_lines``: the highest-priced urgent lines per automobile customer.

    A line that drops out of the top ranks can never re-enter, so each batch is ranked only against
    the stored top lines. These are rebuilt from a customer's order numbers and up to three
    ``levels``, each holding a price, its rank, its line count and its latest order date.
    """
    tables = SourceTables(spark, source)
    orders_df = order_lines.get_customer_orders(
        tables.read("customer"), tables.read("orders"), AUTOMOBILE, URGENT
    )
    orders_df = materialise(orders_df.drop("segment", "priority"))
    table = KeyedTable(
        OutputFolder(spark, output_dir).table("live_urgent_lines"), ["customer_key"]
    )
    line_columns = ("customer_key", "order_key", "order_date", "part_price")

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        pruned_orders_df = orders_df.filter(
            build_range_filter(batch_df.select(col("l_orderkey").alias("order_key")))
        )
        lines_df = materialise(
            order_lines.join_lines_to_orders(batch_df, pruned_orders_df).select(
                *line_columns
            )
        )
        if (
            existing_df := table.rows_before(batch_id, lines_df.select("customer_key"))
        ) is not None:
            order_keys = F.slice(split("order_numbers", ", "), col(RANK), col("lines"))
            existing_df = existing_df.select(
                "customer_key", "order_numbers", inline("levels")
            )
            existing_df = existing_df.withColumn(
                "order_key", explode(order_keys.cast("array<bigint>"))
            )
            lines_df = lines_df.union(existing_df.select(*line_columns))
        return _aggregate_line_items(order_lines.get_top_priced_lines(lines_df))

    stream_df = tables.read_stream("lineitem", files_per_batch)
    return run_streaming_upsert(table, stream_df, compute_changes).drop("levels")


def _aggregate_line_items(ranked_df: DataFrame) -> DataFrame:
    """Aggregate ranked lines by order, then price, then customer, building strings last."""

    def concat_order_numbers(value_expr: str, order_by: str) -> Column:
        return expr(
            f"listagg({value_expr}, ', ') WITHIN GROUP (ORDER BY {order_by}) AS order_numbers"
        )

    level_columns = ["customer_key", RANK, "part_price"]
    latest_order_date = F.max("order_date").alias("order_date")
    repeated_key_expr = "concat(repeat(concat(order_key, ', '), lines - 1), order_key)"
    return (
        ranked_df.groupBy(*level_columns, "order_key")
        .agg(
            count("*").alias("lines"),
            F.sum(money("part_price")).alias("spent"),
            latest_order_date,
        )
        .groupBy(*level_columns)
        .agg(
            *[F.sum(name).alias(name) for name in ("lines", "spent")],
            latest_order_date,
            concat_order_numbers(repeated_key_expr, "order_key"),
        )
        .groupBy("customer_key")
        .agg(
            F.sum("lines").alias("kept_lines"),
            F.max("order_date").alias("last_order_date"),
            concat_order_numbers("order_numbers", RANK),
            F.sum("spent").cast("double").alias("total_spent"),
            collect_list(struct("part_price", RANK, "lines", "order_date")).alias(
                "levels"
            ),
        )
    )
