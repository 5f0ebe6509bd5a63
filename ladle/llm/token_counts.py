"""Compute exact token statistics from a small histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and the effect of any context limit are derived
from suffix sums over the histogram, without sampling or rescanning the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    sequence,
)

from ladle.llm.bpe import BytePairCodec, encoded_length
from ladle.llm.corpus import store

_BAND_WIDTH = 4096


def length_histogram(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``n_documents`` per distinct ``n_tokens``. All rows count; null text has 0 tokens.

    Histograms from multiple corpora can be unioned and used as a single histogram.
    """
    lengths = docs.select(encoded_length("text", codec).alias("n_tokens"))
    return store(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for each ``context_limit`` from 0 to the maximum length.

    ``n_documents`` counts documents with exactly that many tokens and ``n_truncated`` those with
    more. ``kept_tokens`` and ``lost_tokens`` count the tokens retained and dropped by truncating at
    the limit. ``share_whole`` is the fraction of documents that fit, and ``percentiles`` lists each
    p from 1 to 100 for which this is the smallest limit that fits p% of them. ``total_documents``
    and ``total_tokens`` are the same in every row. An empty histogram produces no rows.
    """
    limit = col("context_limit")
    n_documents = col("n_documents")
    aggregates = (
        F.max("n_tokens"),
        F.sum(n_documents),
        F.sum(n_documents * col("n_tokens")),
    )
    max_length, document_count, token_count = histogram.agg(*aggregates).first()
    limits = histogram.sparkSession.range(0 if max_length is None else max_length + 1)
    counts = (
        limits.select("id", lit(0))
        .union(histogram.select("n_tokens", "n_documents"))
        .toDF("context_limit", "n_documents")
        .groupBy(limit)
        .agg(F.sum(n_documents).alias("n_documents"))
    )
    suffix_sums = _add_suffix_sums(
        counts.withColumn("n_tokens", limit * n_documents), ["n_documents", "n_tokens"]
    )

    total_documents = lit(document_count).cast("long")
    total_tokens = lit(token_count).cast("long")
    n_truncated = col("later_n_documents")
    lost_tokens = col("later_n_tokens") - limit * n_truncated
    n_within_limit = total_documents - n_truncated
    prev_percentile, percentile = (
        call_function("div", 100 * count, total_documents).cast("int")
        for count in (n_within_limit - n_documents, n_within_limit)
    )
    return suffix_sums.select(
        limit,
        n_documents,
        n_truncated.alias("n_truncated"),
        (total_tokens - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        (n_within_limit / total_documents).alias("share_whole"),
        array_remove(sequence(prev_percentile, percentile), prev_percentile).alias(
            "percentiles"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def _add_suffix_sums(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``later_<column>``, the sum over all greater limits, computed in parallel per band.

    A text has fewer than 2**31 tokens, so there are at most about half a million bands.
    """

    def exclusive_running_sums(window: Window, prefix: str) -> dict:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            prefix + name: coalesce(F.sum(name).over(frame), lit(0)) for name in columns
        }

    banded = counts.withColumn("band", expr(f"context_limit div {_BAND_WIDTH}"))
    band_totals = banded.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    band_offsets = band_totals.withColumns(
        exclusive_running_sums(Window.orderBy(desc("band")), "carried_")
    )
    local_sums = exclusive_running_sums(
        Window.partitionBy("band").orderBy(desc("context_limit")), "later_"
    )
    joined = banded.withColumns(local_sums).join(
        broadcast(band_offsets.drop(*columns)), "band"
    )
    return joined.withColumns(
        {
            f"later_{name}": col(f"later_{name}") + col(f"carried_{name}")
            for name in columns
        }
    )
