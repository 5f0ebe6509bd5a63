"""Exact set similarity search that only compares sets with a signature in common.

Items have an ``id`` and ``members``, a sorted array with no duplicates or nulls. Identical sets
are deduplicated before the search, and items with an empty set never match.

Spark estimates a stored table's size from its compressed size, and an exploded table's from its
input rows. It could mistake millions of members or signatures for a small table and collect them
on the driver to broadcast, so joins here use a merge hint unless one side has been measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ladle.operators.components import connected_components
from ladle.operators.joins import broadcast_if_small, join_to_aggregate
from ladle.session import task_count
from ladle.sources.scratch import materialise

# (max set size, signature length). Longer signatures are more selective, but large sets generate
# too many of them; sets above the last size use single-member signatures.
_SIGNATURE_LENGTHS = ((20, 6), (40, 4), (80, 3), (400, 2))
# Floating-point tolerance, so a product such as 10 * (1 - 0.8) is not floored to the wrong integer.
_EPSILON = 1e-9
_ITEMS_PER_PART = 1000


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    Items with identical sets all match each other, so many duplicates produce a large result;
    see ``cluster_similar_items``.
    """
    sets = _deduplicate_sets(items)
    set_pairs = _find_similar_set_pairs(sets, threshold).select(
        "set_id_a", "set_id_b", "parts_b", "similarity"
    )
    set_pairs = set_pairs.union(sets.select("set_id", "set_id", "parts", lit(1.0)))
    # Salt the items of very frequent sets to spread their pairs across tasks.
    salted_items = items.join(sets.hint("merge"), "members")
    salted_items = salted_items.selectExpr(
        "set_id", "id", "pmod(hash(id), parts) AS part"
    )
    return (
        set_pairs.join(_suffix_columns(salted_items, "a").hint("merge"), "set_id_a")
        .selectExpr("*", "explode(sequence(0, parts_b - 1)) AS part_b")
        .repartition(task_count(items.sparkSession), "set_id_b", "part_b")
        .join(_suffix_columns(salted_items, "b").hint("merge"), ["set_id_b", "part_b"])
        .filter("set_id_a != set_id_b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
        )
    )


def cluster_similar_items(items: DataFrame, threshold: float) -> DataFrame:
    """Return each item's ``id`` with the minimum id and the size of its cluster.

    A cluster is a connected component of the similarity graph. Item pairs are never generated.
    """
    sets = _deduplicate_sets(items)
    edges = _find_similar_set_pairs(sets, threshold).selectExpr(
        "set_id_a AS a", "set_id_b AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    labelled = sets.join(components.hint("merge"), "set_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "set_id"))
    cluster_stats = labelled.groupBy("component").agg(
        F.min("lowest_id").alias("family_id"), F.sum("items").alias("family_size")
    )
    set_clusters = join_to_aggregate(labelled, cluster_stats, "component")
    return items.join(set_clusters, "members", "left").selectExpr(
        "id",
        "coalesce(family_id, id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def _deduplicate_sets(items: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its ``set_id``, ``items`` count and ``lowest_id``."""
    return materialise(
        items.filter(F.size("members") > 0)
        .groupBy("members")
        .agg(count("*").alias("items"), F.min("id").alias("lowest_id"))
        .withColumn("parts", ceil(col("items") / _ITEMS_PER_PART))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _find_similar_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each pair of distinct sets that meets the threshold, once, with its ``similarity``."""
    overlap = F.size(array_intersect("members_a", "members_b"))
    return (
        generate_candidate_pairs(sets, threshold)
        .join(_suffix_columns(sets, "a").hint("merge"), "set_id_a")
        .join(_suffix_columns(sets, "b").hint("merge"), "set_id_b")
        .withColumn(
            "similarity",
            overlap / (F.size("members_a") + F.size("members_b") - overlap),
        )
        .filter(col("similarity") >= threshold)
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs of distinct sets by prefix filtering, with no false negatives.

    Similar sets differ in only a few members, so their first few common members fall within a
    short prefix of both. Each combination of that many prefix members is a signature. The smaller
    set of a pair determines the signature length, and allows fewer unmatched members than the
    larger.
    """
    size = F.size("members")
    sets = _sort_members_by_frequency(sets, threshold)
    smaller = _generate_signatures(
        sets.withColumn("length", _signature_length(size)),
        may_lack=floor(size * (1 - threshold) / (1 + threshold) + _EPSILON),
    )
    candidate_sizes = sequence(ceil(size * threshold - _EPSILON).cast("int"), size)
    lengths = array_distinct(transform(candidate_sizes, _signature_length))
    larger = _generate_signatures(
        sets.withColumn("length", explode(lengths)),
        may_lack=floor(size * (1 - threshold) + _EPSILON),
    )
    # Salt hot signatures to spread their share of the join across tasks.
    salt_buckets = ceil(count("*") / _ITEMS_PER_PART).alias("parts")
    hot_signatures = smaller.groupBy("signature").agg(salt_buckets).filter("parts > 1")
    hot_signatures = broadcast_if_small(materialise(hot_signatures))
    smaller = smaller.join(hot_signatures, "signature", "left").selectExpr(
        "signature", "owner AS a", "pmod(hash(owner), coalesce(parts, 1)) AS part"
    )
    larger = larger.join(hot_signatures, "signature", "left").selectExpr(
        "signature",
        "owner AS b",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS part",
    )
    return (
        smaller.join(larger.hint("merge"), ["signature", "part"])
        .filter((col("a") < col("b")) & (col("a.size") / col("b.size") >= threshold))
        .select(col("a.set_id").alias("set_id_a"), col("b.set_id").alias("set_id_b"))
        .distinct()
    )


def _sort_members_by_frequency(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's ``size`` and hashed ``members``, sorted by ascending frequency.

    This order avoids signatures made up of frequent members alone. Sets that cannot meet the
    threshold, because too many of their members appear in no other set, are pruned early.
    """
    set_members = sets.select("set_id", explode("members").alias("member"))
    set_members = set_members.withColumn("member", xxhash64("member"))
    member_counts = broadcast_if_small(
        materialise(set_members.groupBy("member").count())
    )
    by_frequency = sort_array(collect_list(struct("count", "member")))
    return materialise(
        set_members.hint("merge")
        .join(member_counts, "member")
        .groupBy("set_id")
        .agg(
            by_frequency["member"].alias("members"),
            count_if(col("count") == 1).alias("own"),
        )
        .withColumn("size", F.size("members"))
        .filter(col("own") <= col("size") * (1 - threshold) + _EPSILON)
    )


def _signature_length(size: Column) -> Column:
    length = lit(1)
    for max_size, signature_length in reversed(_SIGNATURE_LENGTHS):
        length = when(size <= max_size, signature_length).otherwise(length)
    # Small sets can be similar without sharing a full-length signature.
    return least(length, size)


def _generate_signatures(sets: DataFrame, may_lack: Column) -> DataFrame:
    """Hash each combination of ``length`` members that skips at most ``may_lack`` members."""
    signatures = sets.withColumns({"skipped": lit(0), "signature": lit(0)})
    for position in range(_SIGNATURE_LENGTHS[0][1]):
        is_incomplete = col("length") > position
        skip_counts = sequence(
            "skipped",
            when(is_incomplete, may_lack.cast("int")).otherwise(col("skipped")),
        )
        member = when(is_incomplete, get("members", col("skipped") + position))
        signatures = signatures.withColumn("skipped", explode(skip_counts))
        signatures = signatures.withColumn("signature", xxhash64("signature", member))
    return signatures.select("signature", struct("size", "set_id").alias("owner"))
