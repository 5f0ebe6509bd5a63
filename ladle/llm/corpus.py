"""Spark helpers shared by the operators: document keys, materialisation and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
    unhex,
    xxhash64,
)

from ladle.llm.arrays import CHUNK_BYTES, chunk_slices
from ladle.operators.joins import prepare_for_skew_join
from ladle.session import session_settings, small_table_tasks
from ladle.sources.files import HadoopPath
from ladle.sources.scratch import materialise, temporary_tables

# Composite key that identifies a document. The column order defines the document sort order.
DOCUMENT_KEY_COLUMNS = ["sort_id", "text_hash"]

_SMALL_FILE_BYTES = 128 << 20
_MAX_SORT_ID = (1 << 63) - 1
_MATERIALISE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark can access."""
    return spark.read.parquet(f"{HadoopPath(spark, folder).pattern}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file to avoid running in one task."""
    docs = read_table(spark, folder, "documents")
    path = HadoopPath(spark, folder) / "documents.parquet"
    is_small_file = path.is_file() and path.stamp()[1] < _SMALL_FILE_BYTES
    return docs.repartition(small_table_tasks(spark)) if is_small_file else docs


def store(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialise a DataFrame in the shared scratch folder and clean up its shuffle files."""
    with session_settings(rows.sparkSession, _MATERIALISE_CONF):
        return materialise(rows, lasting)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to ``store`` its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: object) -> DataFrame:
        with temporary_tables():
            return store(step(*args), lasting=True)

    return wrapper


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, which is collision-resistant at any corpus size."""
    return unhex(sha2(text_or_empty(), 256))


def sort_id(id_column: str = "doc_id") -> Column:
    """Cast the id to long, replacing nulls with the maximum value so that they sort last."""
    return coalesce(col(id_column).cast("long"), lit(_MAX_SORT_ID))


def document_key(id_column: str = "doc_id") -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY_COLUMNS``."""
    return [
        sort_id(id_column).alias("sort_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def attach(docs: DataFrame, lookup: DataFrame, name: str, **keys: Column) -> DataFrame:
    """Left-join the column ``name`` from ``lookup``, which must have at most one row per document.

    ``keys`` maps the join columns of ``lookup`` to expressions on ``docs``. The default join key
    is ``DOCUMENT_KEY_COLUMNS``.
    """
    keys = keys or {"sort_id": sort_id(), "text_hash": xxhash64(text_or_empty())}
    prefix = unused_column_name(docs)
    lookup = lookup.select(
        *(col(column).alias(prefix + column) for column in [*keys, name])
    )
    # Projecting the join keys as columns lets Spark prune the text if nothing else needs it.
    doc_keys = {f"{prefix}own_{column}": value for column, value in keys.items()}
    conditions = [
        col(left) == col(right) for left, right in zip(doc_keys, lookup.columns)
    ]
    # ``lookup`` grows with the corpus. Hint a sort-merge join so small test runs use the same plan.
    joined = docs.withColumns(doc_keys).join(
        prepare_for_skew_join(lookup).hint("merge"), conditions, "left"
    )
    return joined.withColumn(name, col(prefix + name)).drop(*doc_keys, *lookup.columns)


def unused_column_name(docs: DataFrame) -> str:
    """Return a name that is neither a column name in ``docs`` nor a prefix of one."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in docs.columns))


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    temp_column = unused_column_name(docs)
    docs = docs.withColumn(temp_column, struct)
    fields = docs.schema[temp_column].dataType.names
    return docs.withColumns({name: col(temp_column)[name] for name in fields}).drop(
        temp_column
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialise distinct texts with their ``digest``, ``first_id`` and document key.

    ``first_id`` and ``DOCUMENT_KEY_COLUMNS`` come from the duplicate with the lowest ``doc_id``.
    """
    first_id = F.min("doc_id").cast("long").alias("first_id")
    texts = docs.groupBy(text_or_empty().alias("text")).agg(first_id)
    digest = text_digest().alias("digest")
    return materialise_with_text_ids(
        texts.select("*", digest, *document_key("first_id"))
    )


def materialise_with_text_ids(texts: DataFrame) -> DataFrame:
    """Materialise texts with their ``n_bytes`` and a ``text_id`` that is sequential per file."""
    new_columns = {
        "text_id": monotonically_increasing_id(),
        "n_bytes": octet_length("text"),
    }
    return store(texts.withColumns(new_columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside higher-order functions."""
    return transform(array(value), lambda x: func(x))[0]


def make_chunked_arrow_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to one size-bounded chunk at a time."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for rows in chunk_slices(values, chunk_bytes):
                yield function(values[rows])

    # Marked nondeterministic only to stop the optimiser from duplicating the call at each use.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
