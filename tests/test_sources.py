"""Test source table reads and the shared scratch directory."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ladle.sources.schemas import SchemaError
from ladle.sources.scratch import materialise, get_shared_folder, temporary_tables
from ladle.sources.tables import SourceTables, create_literal_table
from tests.support import assert_rows, write_tables


def test_warehouse_column_names_and_types_are_normalised(spark, tmp_path):
    orders = {
        "o_comment": ["not needed"],
        "o_orderpriority": ["1-URGENT"],
        "O_ORDERDATE": [date(1995, 1, 2)],
        "o_custkey": pa.array([7], pa.int32()),
        "o_orderkey": pa.array([Decimal(1)], pa.decimal128(38, 0)),
    }
    pq.write_table(pa.table(orders), tmp_path / "orders.parquet")
    df = SourceTables(spark, tmp_path).read("orders")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "timestamp_ntz",
        "string",
    ]
    assert_rows(df, [(1, 7, datetime(1995, 1, 2), "1-URGENT")])


def test_schema_error_lists_all_mismatches_in_overwritten_table(spark, tmp_path):
    tables = SourceTables(spark, write_tables(tmp_path))
    tables.read("us_cities")
    invalid_data = {"city_name": [1], "geo_location": [{"lat": 1.0}]}
    pq.write_table(pa.table(invalid_data), tmp_path / "us_cities.parquet")
    with pytest.raises(
        SchemaError, match="city_name is bigint.*state_abbr is missing.*geo_location"
    ):
        tables.read("us_cities")


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="recipe.parquet"):
        SourceTables(spark, tmp_path).read("recipe")


def test_directory_names_are_not_treated_as_globs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "export [2024]", customer=[(1, "A")])
    assert_rows(SourceTables(spark, data_dir).read("customer"), [(1, "A")])


def test_reads_tables_from_catalog(spark):
    df = create_literal_table(spark, [("A", 1)], "c_mktsegment string, c_custkey int")
    df.createOrReplaceGlobalTempView("customer")
    assert_rows(SourceTables(spark, "catalog:global_temp").read("customer"), [(1, "A")])


def test_catalog_table_fingerprint_changes_when_files_change(spark):
    spark.sql("CREATE DATABASE shop")
    df = create_literal_table(spark, [(1, "A")], "c_custkey long, c_mktsegment string")
    df.write.saveAsTable("shop.customer")
    tables = SourceTables(spark, "catalog:shop")
    initial_fingerprint = tables.fingerprint("customer")
    assert tables.fingerprint("customer") == initial_fingerprint
    df.write.insertInto("shop.customer")
    assert tables.fingerprint("customer") != initial_fingerprint


def test_dataframe_source_schemas_are_validated(spark):
    df = create_literal_table(spark, [("A", 1)], "c_mktsegment string, c_custkey int")
    tables = SourceTables(spark, {"customer": df, "orders": df})
    assert_rows(tables.read("customer"), [(1, "A")])
    assert tables.fingerprint("customer") != tables.fingerprint("customer")
    with pytest.raises(SchemaError, match="o_orderkey is missing"):
        tables.read("orders")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    retained_df = materialise(spark.range(1))
    with temporary_tables():
        files = [
            Path(urlparse(file).path)
            for file in materialise(spark.range(1)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert_rows(retained_df, [(0,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
