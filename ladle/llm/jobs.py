"""Report jobs that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``). Two of the jobs also need
``labels`` (``doc_id``, ``toxic``) or ``benchmark`` (``item_id``, ``text``). Where an operator's
output is as large as the corpus, the report gives its SHA-256, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ladle.llm.bpe import BytePairCodec, round_trip
from ladle.llm.corpus import read_documents, read_table
from ladle.llm.decontamination import flag_contamination
from ladle.llm.jaccard_join import near_duplicate_groups
from ladle.llm.language_model import fit_class_model, score_texts
from ladle.llm.line_dedup import remove_repeated_lines
from ladle.llm.quality import assess_quality
from ladle.llm.secret_scan import BASE_SECRET_PATTERNS, SECRET_PATTERNS, find_secrets
from ladle.llm.spans import total_span_length
from ladle.llm.substring_dedup import remove_repeated_substrings
from ladle.llm.token_counts import context_limits, length_histogram
from ladle.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def load_codec(tokenizer: str | None = None) -> BytePairCodec:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if tokenizer is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR for {DEFAULT_TOKENIZER}"
        )
    return BytePairCodec(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding the third held out to evaluate the classifier."""
    return read_table(spark, source, "labels").filter(~in_fold(1, 3))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each text the three-line windows that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_documents(spark, source))
    n_removed = total_span_length(col("removed_lines")).alias("n_removed_lines")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics, quality probability and whether it passes the filter."""
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = assess_quality(read_documents(spark, source).select("doc_id", "text"))
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "quality")


def token_budget(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Report the documents truncated and the tokens retained at each context limit."""
    docs = read_documents(spark, source)
    return context_limits(length_histogram(docs, load_codec(tokenizer)))


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report each text's credential spans and how many look live or are copied examples.

    For base patterns the span covers the whole match, so an assignment includes the variable name.
    """
    base_kinds = [pattern.name for pattern in BASE_SECRET_PATTERNS]

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = when(kind.isin(base_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = array_position(lit([pattern.name for pattern in SECRET_PATTERNS]), kind)
        fields = {"start": start, "rank": rank, "kind": kind, "end": finding["end"]}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return find_secrets(read_documents(spark, source)).select(
        "doc_id",
        *(count_findings("kind", name) for name in base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_documents(spark, source)
    model = fit_toxicity(docs, toxicity_training_labels(spark, source))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 90% of the corpus."""
    docs = read_documents(spark, source)
    docs = docs.select("doc_id", "text", in_fold(0, 10).alias("held_out"))
    model = fit_class_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    count_columns = ("n_tokens", "n_known", train_tokens)
    score_columns = ("base_score", "score", "perplexity")
    return score_texts(docs, model).select(
        "doc_id", "held_out", *count_columns, *score_columns
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the highest-coverage item."""
    docs = read_documents(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def token_digests(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return round_trip(read_documents(spark, source), load_codec(tokenizer)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Count each text's bytes in previously seen 100-byte substrings and hash the remainder."""
    removed_spans = col("removed_bytes")
    return remove_repeated_substrings(read_documents(spark, source)).select(
        "doc_id",
        (length("kept_bytes") + total_span_length(removed_spans)).alias("n_bytes"),
        total_span_length(removed_spans).alias("n_removed"),
        size(removed_spans).cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group (five-word shingles, Jaccard >= 0.75)."""
    groups = near_duplicate_groups(read_documents(spark, source))
    return groups.select("doc_id", "n_shingles", "component_id")


JOBS = (
    deduplicated_lines,
    quality_verdicts,
    token_budget,
    secret_findings,
    toxicity_scores,
    language_model_scores,
    benchmark_leaks,
    token_digests,
    deduplicated_substrings,
    near_duplicates,
)
