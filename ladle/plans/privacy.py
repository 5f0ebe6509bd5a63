"""Purge orphaned records that belong to deleted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from ladle.operators.joins import broadcast_if_small
from ladle.operators.sessions import SESSION
from ladle.sources.scratch import materialise, temporary_tables
from ladle.sources.stored import OutputFolder, StoredTable
from ladle.sources.tables import Source, SourceTables, create_literal_table

PURGED_TABLES = ("customer_address", "customer_survey", "website_activity")

_SUMMARY_SCHEMA = (
    "source_table string, deleted_customers bigint, erased_customer_rows bigint, "
    "erased_anonymous_rows bigint, kept_rows bigint"
)


def purge_deleted_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write purged copies of the address, survey and web log tables, and return summary counts.

    An account counts as deleted if its ID is missing from ``customer_data``. Its rows are removed,
    along with the anonymous rows of every session in which it appears. Source tables are not
    modified. A rerun replaces the copies for all readers, but files from earlier runs remain
    until their owner removes them.
    """
    tables = SourceTables(spark, source)
    output = OutputFolder(spark, output_dir)
    accounts = tables.read("customer_data", "customer_id")
    source_dfs = {name: tables.read_as_stored(name) for name in PURGED_TABLES}
    with temporary_tables():
        counts = [
            (name, *_purge_table(source_dfs[name], accounts, output.table(name)))
            for name in source_dfs
        ]
    return create_literal_table(spark, counts, _SUMMARY_SCHEMA)


def _purge_table(
    df: DataFrame, accounts: DataFrame, target_table: StoredTable
) -> tuple[int, int, int, int]:
    """Write a purged copy of ``df`` to ``target_table`` and return its summary counts.

    Each distinct ID is checked against ``accounts`` once, so full rows are joined only to the
    customer and session IDs being purged.
    """
    rows_per_customer = df.dropna(subset="customer_id").groupBy("customer_id").count()
    deleted_customers = materialise(
        rows_per_customer.join(accounts, "customer_id", "anti")
    )
    deleted_customer_count, orphaned_row_count = deleted_customers.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    deleted_ids = broadcast_if_small(deleted_customers.select("customer_id"))
    retained_df = df.join(deleted_ids, "customer_id", "anti")
    if SESSION in map(str.lower, df.columns):
        affected_sessions = df.join(deleted_ids, "customer_id", "semi").select(
            col(SESSION).alias("_erased")
        )
        is_linked_anonymous_row = (col(SESSION) == col("_erased")) & isnull(
            "customer_id"
        )
        retained_df = retained_df.join(
            broadcast_if_small(materialise(affected_sessions.distinct())),
            is_linked_anonymous_row,
            "anti",
        )
    retained_row_count = target_table.write(retained_df.to(df.schema)).count()
    return (
        deleted_customer_count,
        orphaned_row_count,
        df.count() - orphaned_row_count - retained_row_count,
        retained_row_count,
    )
