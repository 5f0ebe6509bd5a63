"""Deduplicate runs of lines across the corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ladle.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    evaluate_once,
    document_key,
    store,
    stored_step,
    text_or_empty,
)
from ladle.llm.spans import complement_spans, merge_spans, span
from ladle.operators.joins import join_to_aggregate

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of ``window_lines`` consecutive lines that duplicates an earlier one.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are skipped when building
    windows, and are removed only if they fall inside a removed window. The first occurrence of a
    window, in an earlier document or earlier in the same one, does not trigger removal.
    Duplicates are detected on the original input, not on the text left after removal.

    ``text`` is replaced with the remaining lines; null texts and texts with too few lines are
    unchanged. ``removed_lines`` holds the merged spans of zero-based line numbers.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    removed = col("removed_lines")
    remaining = evaluate_once(
        split("text", "\n"), lambda lines: _remove_line_spans(lines, removed)
    )
    return attach(
        docs, _find_lines_to_remove(docs, window_lines), "removed_lines"
    ).withColumns(
        {
            "text": when(removed.isNull(), col("text")).otherwise(remaining),
            "removed_lines": coalesce(removed, array()),
        }
    )


@stored_step
def _find_lines_to_remove(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``removed_lines`` for each document that has lines to remove."""
    # Compute the key in a separate projection to avoid rehashing the whole text for every window.
    keyed = docs.select(*document_key(), "text")
    windows = store(
        keyed.select(*DOCUMENT_KEY_COLUMNS, inline(_hash_line_windows(window_lines)))
    )
    position = struct(*DOCUMENT_KEY_COLUMNS, "lines")
    # Map-side aggregation emits one row per window per task, and AQE handles skew in the join back.
    repeated = (
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    duplicates = join_to_aggregate(windows, repeated, ["hash_a", "hash_b"]).filter(
        position > col("first")
    )
    return duplicates.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        merge_spans(collect_set("lines")).alias("removed_lines")
    )


def _hash_line_windows(window_lines: int) -> Column:
    """Hash each sliding window of lines to 128 bits, as 64 would collide in a large corpus."""

    def hash_line(line: Column, line_no: Column) -> Column:
        a = xxhash64(line)
        b = xxhash64(lit("b"), line)
        return when(
            line != "", struct(line_no.alias("number"), a.alias("a"), b.alias("b"))
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(first: Column, index: Column) -> Column:
            window = [
                first,
                *(lines[index + offset] for offset in range(1, window_lines)),
            ]
            return struct(
                xxhash64(*(line["a"] for line in window)).alias("hash_a"),
                xxhash64(*(line["b"] for line in window)).alias("hash_b"),
                span(first["number"], window[-1]["number"] + 1).alias("lines"),
            )

        n_windows = greatest(size(lines) - window_lines + 1, lit(0))
        return transform(F.slice(lines, 1, n_windows), hash_window)

    lines = transform(split(text_or_empty(), "\n"), _trim_line)
    return evaluate_once(array_compact(transform(lines, hash_line)), build_windows)


def _trim_line(line: Column) -> Column:
    # Trimming a set of characters scans the whole line, so only trim lines that need it.
    is_padded = greatest(
        *(line.startswith(pad) | line.endswith(pad) for pad in _WHITESPACE_CHARS)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    def slice_lines(gap: Column) -> Column:
        return F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"])

    return array_join(
        flatten(transform(complement_spans(spans, size(lines)), slice_lines)), "\n"
    )
