"""Pipeline stages that wrap operators. Each takes the session, documents and source directory.

Filter stages return exactly their input columns, regardless of the column names. No stage drops a
document just because its input text is null or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from ladle.llm.bpe import round_trip
from ladle.llm.corpus import read_table
from ladle.llm.decontamination import flag_contamination
from ladle.llm.jaccard_join import drop_near_duplicates
from ladle.llm.jobs import load_codec, toxicity_training_labels
from ladle.llm.line_dedup import remove_repeated_lines
from ladle.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Train a classifier on the documents' ``labels`` and drop those it classifies as toxic."""
    model = fit_toxicity(docs, toxicity_training_labels(spark, source))
    scored = score_toxicity(_alias_input_columns(docs), model)
    return _restore_input_columns(
        scored.filter(col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate runs of lines, drop documents left blank as a result, and update ``n_chars``."""
    is_unchanged = size("removed_lines") == 0
    cleaned = remove_repeated_lines(_alias_input_columns(docs)).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if n_chars_col := _build_column_aliases(docs).get("n_chars"):
        length = when(is_unchanged, col(n_chars_col)).otherwise(F.length("text"))
        cleaned = cleaned.withColumn(n_chars_col, length)
    return _restore_input_columns(cleaned, docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the earliest document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop contaminated documents: those containing most of an item in the ``benchmark`` table."""
    flagged = flag_contamination(
        _alias_input_columns(docs), read_table(spark, source, "benchmark")
    )
    return _restore_input_columns(flagged.filter(~col("contaminated")), docs)


def as_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize each text, replacing it with ``n_tokens``, ``packed_ids`` and ``decoded``."""
    return round_trip(docs, load_codec()).drop("text")


def _build_column_aliases(docs: DataFrame) -> dict[str, str]:
    """Map input columns to aliases that avoid collisions with operator output columns."""
    columns = enumerate(docs.columns)
    return {
        name: name if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in columns
    }


def _alias_input_columns(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_build_column_aliases(docs).values())


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_build_column_aliases(docs).values()).toDF(*docs.columns)
