"""Frequent itemset mining over tags, extending one tag at a time to prune candidates early.

Each row holds a prefix (``subset``) and the sorted suffix (``tags``) that can still extend it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size

from ladle.operators.joins import join_to_aggregate, union_by_name
from ladle.sources.scratch import materialise, release, materialise_and_release


def with_empty_subset(df: DataFrame) -> DataFrame:
    """Add an empty ``subset`` column, to be extended from the sorted ``tags`` array."""
    return df.withColumn("subset", F.slice("tags", 1, 0))


def extend(df: DataFrame) -> DataFrame:
    """Return one row per tag, appending it to ``subset`` and keeping only the ``tags`` after it."""
    other_cols = [name for name in df.columns if name not in ("subset", "tags")]
    return df.selectExpr("*", "posexplode(tags) AS (_at, _tag)").selectExpr(
        *other_cols,
        "array_append(subset, _tag) AS subset",
        "slice(tags, _at + 2, size(tags)) AS tags",
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find each non-empty ``subset`` of ``tags`` whose total ``weight`` is at least ``min_support``.

    Uses pattern growth, with one pass per itemset size. MLlib's FP-growth would build a tag's whole
    conditional tree in one task, and overflows the stack on a basket of a few hundred tags.
    """
    candidates = with_empty_subset(baskets.select("tags", "weight"))
    levels = []
    while True:
        frequent = materialise(
            candidates.selectExpr("subset", "explode(tags) AS tag", "weight")
            .groupBy("subset", "tag")
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") >= min_support)
        )
        levels.append(
            frequent.selectExpr("array_append(subset, tag) AS subset", "weight")
        )
        # Apriori property: a tag that is infrequent with a subset is infrequent with its supersets.
        extensions = frequent.groupBy("subset").agg(collect_list("tag").alias("viable"))
        extensions = extensions.filter(size("viable") > 1)
        if extensions.isEmpty():
            release(candidates)
            return union_by_name(levels)
        pruned = candidates
        # Skip the join on the first pass, where every row has the same key (the empty subset).
        if len(levels) > 1:
            prune_expr = "filter(tags, tag -> array_contains(viable, tag)) AS tags"
            pruned = join_to_aggregate(candidates, extensions, "subset").selectExpr(
                "subset", prune_expr, "weight"
            )
        extended = extend(pruned).filter(size("tags") > 0).groupBy("subset", "tags")
        candidates = materialise_and_release(
            candidates, extended.agg(F.sum("weight").alias("weight"))
        )
