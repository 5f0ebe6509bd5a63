"""Spelling suggestions for city names, based on edit distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
)

from ladle.operators.geocoding import TOWN_COLUMNS, Places
from ladle.operators.joins import join_to_aggregate
from ladle.operators.ranking import first_per_group


def suggest_cities(
    df: DataFrame, id_column: str, places: Places, max_edits: int
) -> DataFrame:
    """Suggest the same-state city with the fewest ``edits``, if any, for rows with unknown towns.

    ``df`` must have normalised ``city`` and ``state`` columns; rows with blanks are excluded.
    Ties are broken alphabetically. Each distinct misspelling is looked up once.
    """
    is_non_blank = (col("city") != "") & (col("state") != "")
    known_towns = places.rows().filter(is_non_blank).select(*TOWN_COLUMNS).distinct()
    unmatched = places.attach(df.filter(is_non_blank), known_towns, "left_anti")
    unmatched = unmatched.select(id_column, "state", col("city").alias("typed"))

    misspellings = unmatched.select("state", "typed").distinct()
    candidates = fuzzy_join(
        misspellings, known_towns.toDF("known", "state"), ["state"], max_edits
    )
    best_matches = first_per_group(candidates, ["state", "typed"], ["edits", "known"])
    return join_to_aggregate(
        unmatched, best_matches, ["state", "typed"], "left"
    ).selectExpr(
        id_column, "typed AS typed_city", "state", "known AS suggested_city", "edits"
    )


def fuzzy_join(
    input_df: DataFrame, reference_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all ``typed`` and ``known`` string pairs with equal ``keys``, within ``max_edits``.

    Each reference string is split into ``max_edits + 1`` segments. In any match, at least one
    segment is unedited and has a bounded shift, so each input string only probes the index with a
    few of its substrings (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    segment_numbers = explode(sequence(lit(0), lit(max_edits)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            floor(col("length") * (col("number") + n) / num_segments) for n in (0, 1)
        )
        return when(start + shift >= 0, substr(column, start + shift + 1, end - start))

    index = (
        reference_df.withColumn("length", length("known"))
        .withColumn("number", segment_numbers)
        .withColumn("piece", extract_segment("known", lit(0)))
    )
    # A shift requires edits before the segment; the remaining length change requires edits after it.
    min_edits = F.abs("shift") + F.abs(col("growth") - col("shift"))
    probes = (
        input_df.withColumn("growth", offsets)
        .withColumn("shift", offsets)
        .filter(min_edits <= max_edits)
        .withColumn("length", length("typed") - col("growth"))
        .withColumn("number", segment_numbers)
        .withColumn("piece", extract_segment("typed", col("shift")))
    )
    return (
        probes.join(index, [*keys, "length", "number", "piece"])
        .select(
            *keys,
            "typed",
            "known",
            levenshtein("typed", "known").cast("long").alias("edits"),
        )
        .filter(col("edits") <= max_edits)
        .distinct()
    )
