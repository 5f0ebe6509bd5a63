"""Read the shop's source tables using their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from ladle.sources.files import HadoopPath
from ladle.sources.footers import infer_distinct_schemas
from ladle.sources.schemas import SCHEMAS, SchemaError, check_schema

CATALOG_PREFIX = "catalog:"

# A source is one of: a directory with a ``<table>.parquet`` file or directory per table, on any
# file system Spark can access; ``catalog:<database>``; or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


class SourceTables:
    """Reader for the tables of a ``Source``."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._frames = self._database = self._folder = None
        if isinstance(source, Mapping):
            self._frames = source
        elif str(source).startswith(CATALOG_PREFIX):
            self._database = source.removeprefix(CATALOG_PREFIX)
        else:
            self._folder = HadoopPath(spark, source)

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read all declared columns, or only ``columns``, validated and cast to declared types."""
        declared_schema = SCHEMAS[table]
        expected_schema = (
            StructType([declared_schema[name] for name in columns])
            if columns
            else declared_schema
        )
        return _conform_to_schema(table, self._open(table), expected_schema)

    def read_as_stored(self, table: str, **extra_columns: DataType) -> DataFrame:
        """Validate the declared columns and ``extra_columns``, then return the table unchanged."""
        df = self._open(table)
        extra_fields = [
            StructField(name, dtype) for name, dtype in extra_columns.items()
        ]
        check_schema(table, df.schema, StructType([*SCHEMAS[table], *extra_fields]))
        return df

    def check_every_file(self, table: str) -> None:
        """Raise ``SchemaError`` unless all files have the declared columns with consistent types.

        ``read`` validates only one file, and Spark fills in nulls for columns missing from others.
        """
        if self._folder is None:
            return
        expected_schema = SCHEMAS[table]
        path_by_types = {}
        for path, file_schema in infer_distinct_schemas(
            self._folder / f"{table}.parquet"
        ).items():
            check_schema(f"{table} in {path}", file_schema, expected_schema)
            types = {
                field.name.lower(): field.dataType.simpleString()
                for field in file_schema
            }
            path_by_types[tuple(map(types.get, expected_schema.names))] = path
        if len(path_by_types) > 1:
            raise SchemaError(
                f"table {table}: types differ in {' and '.join(path_by_types.values())}"
            )

    def read_stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of incoming files. A DataFrame source must be streaming."""
        expected_schema = SCHEMAS[table]
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._folder is not None:
            reader = reader.schema(self._open(table).schema)
            table_path = self._folder / f"{table}.parquet"
            if not table_path.is_file():
                reader = reader.option("basePath", table_path.path)
            # The file source treats a plain path as a directory. A glob can also match a file.
            df = reader.parquet(f"{self._folder.pattern}/{{{table}.parquet}}")
        elif self._database is not None:
            df = reader.table(f"{self._database}.{table}")
        else:
            df = self._frames[table]
        return _conform_to_schema(table, df, expected_schema)

    def fingerprint(self, *tables: str) -> str:
        """Return a short hash that changes whenever the files of these tables change.

        Sources that are not backed by files get a different value on every call.
        """
        if self._folder is not None:
            paths = [[f"{self._folder.pattern}/{table}.parquet"] for table in tables]
        else:
            paths = [self.read(table).inputFiles() for table in tables]
        if self._frames is not None or not all(paths):
            return uuid.uuid4().hex[:16]
        # Only file metadata is read, not file contents.
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([path for table_paths in paths for path in table_paths])
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    def _open(self, table: str) -> DataFrame:
        if self._frames is not None:
            return self._frames[table]
        if self._database is not None:
            return self.spark.table(f"{self._database}.{table}")
        table_path = self._folder / f"{table}.parquet"
        reader = self.spark.read
        # Cache schemas for single files only: modifying a file doesn't change its directory's stamp.
        if (stamp := table_path.stamp()) and table_path.is_file():
            reader = reader.schema(
                _read_file_schema(self.spark, table_path.pattern, stamp)
            )
        return reader.parquet(table_path.pattern)


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _conform_to_schema(
    table: str, df: DataFrame, expected_schema: StructType
) -> DataFrame:
    check_schema(table, df.schema, expected_schema)
    return df if df.schema == expected_schema else df.to(expected_schema)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, pattern: str, stamp: tuple[int, int]
) -> StructType:
    """Read a Parquet file's schema. Cached by ``stamp``, since reading a footer triggers a job."""
    return spark.read.parquet(pattern).schema
