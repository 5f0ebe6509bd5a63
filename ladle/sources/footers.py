"""Schema inference across all files of a Parquet table, since Spark inspects only one."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladle.sources.files import HadoopPath

_FILES_PER_TASK = 200


def infer_distinct_schemas(table: HadoopPath) -> dict[str, StructType]:
    """Map one sample file path per distinct schema to the schema that Spark infers for it.

    Executors read the footers and group the files by schema. If Arrow cannot access the file
    system, each file forms its own group and Spark reads its footer, which is slower.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
            return FileSystem.from_uri(
                f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
            )

        def read_schema_key(uri: str) -> str:
            parsed_uri = urlsplit(uri)
            try:
                fs, root = get_filesystem(parsed_uri.scheme, parsed_uri.netloc)
                with fs.open_input_file(
                    root.rstrip("/") + unquote(parsed_uri.path)
                ) as file:
                    return pq.read_schema(file).remove_metadata().to_string()
            except (OSError, pa.ArrowException):
                return uri

        for batch in batches:
            yield batch.append_column(
                "layout", list(map(read_schema_key, batch["uri"].to_pylist()))
            )

    spark = table.spark
    table_df = spark.read.parquet(table.pattern)
    if len(uris := table_df.inputFiles()) < 2:
        return {table.path: table_df.schema}
    files_df = spark.createDataFrame(pa.table({"uri": uris}))
    files_df = files_df.repartition(math.ceil(len(uris) / _FILES_PER_TASK))
    by_schema = files_df.mapInArrow(read_footers, "uri string, layout string").groupBy(
        "layout"
    )
    sample_files = [
        HadoopPath(spark, unquote(uri))
        for _, uri in by_schema.agg(F.min("uri")).collect()
    ]
    reader = spark.read.option("basePath", table.path)
    return {file.path: reader.parquet(file.pattern).schema for file in sample_files}
