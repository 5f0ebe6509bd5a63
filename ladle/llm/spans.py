"""Column functions on arrays of spans. A span is a struct of ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from ladle.llm.corpus import evaluate_once


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. Input spans must not be nested."""

    def merge(sorted_spans: Column) -> Column:
        def is_run_start(start: Column, index: Column) -> Column:
            return coalesce(start > get(sorted_spans, index - 1)["end"], lit(True))

        def is_run_end(end: Column, index: Column) -> Column:
            return coalesce(end < get(sorted_spans, index + 1)["start"], lit(True))

        return zip_with(
            F.filter(sorted_spans["start"], is_run_start),
            F.filter(sorted_spans["end"], is_run_end),
            span,
        )

    return evaluate_once(sort_array(spans), merge)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` around sorted, disjoint spans. Gaps may be empty."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length)), span)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
