"""Weighted PageRank using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from ladle.operators.joins import prepare_for_skew_join
from ladle.sources.scratch import materialise, materialise_and_release

# Number of iterations planned as one job between checkpoints.
ITERATIONS_PER_PASS = 10
# Out-degree above which a node's edges are split across tasks in each iteration.
HUB_LINKS = 1_000_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-8
) -> DataFrame:
    """Compute the PageRank ``share`` of each ``node`` from (source, target, weight) edges.

    With probability ``damping``, the random walk follows an edge in proportion to its weight.
    Otherwise, and always at a dangling node, it teleports to a random node. The total (L1) error
    of the result is less than ``tolerance``.
    """
    edges = materialise(edges.select("source", "target", "weight"))
    nodes = materialise(_build_adjacency_lists(edges))
    node_count, max_out_degree = nodes.agg(count("*"), F.max("links")).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("share"))
    transitions = materialise_and_release(edges, _moves(edges, nodes, damping))

    # Scores are scaled so that teleportation adds exactly 1 to every node per iteration.
    update_aggregates = [
        expr("1 + sum(visits * chance) AS visits"),
        expr("max(visits) FILTER (WHERE jump_chance IS NOT NULL) AS before"),
        expr("max(jump_chance) AS jumps"),
    ]
    checkpoint = scores = nodes.select("id", lit(1.0).alias("visits"))
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            source_scores = (
                prepare_for_skew_join(scores) if max_out_degree > HUB_LINKS else scores
            )
            contributions = transitions.join(source_scores.hint("shuffle_hash"), "id")
            scores = contributions.groupBy(expr("target AS id")).agg(*update_aggregates)
        checkpoint = scores = materialise_and_release(checkpoint, scores)
        total_mass, teleport_mass, l1_delta = scores.selectExpr(
            "sum(visits)", "sum(visits * jumps)", "sum(abs(visits - before))"
        ).first()
        # Each further delta is at most ``damping`` times the previous one, which bounds the error.
        if 2 * l1_delta / total_mass * damping / (1 - damping) < tolerance:
            return nodes.join(scores, "id").select(
                "node", (col("visits") / total_mass).alias("share")
            )
        scores = scores.select(
            "id", (col("visits") * (node_count / teleport_mass)).alias("visits")
        )


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each node's numeric ``id``, out-degree (``links``) and out-weight (``outflow``)."""
    endpoints = edges.selectExpr("source AS node", "weight").union(
        edges.selectExpr("target", "NULL")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("outflow"), count("weight").alias("links"))
        .withColumn("id", monotonically_increasing_id())
    )


def _moves(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (``chance``) from ``id`` to ``target``.

    Each node also gets a zero-probability self-loop, which keeps it in every iteration's result
    and holds its teleport probability (``jump_chance``).
    """
    edge_transitions = (
        edges.join(nodes.selectExpr("node AS source", "id", "outflow"), "source")
        .join(nodes.selectExpr("node AS target", "id AS target_id"), "target")
        .select("id", "target_id", damping * col("weight") / col("outflow"), lit(None))
    )
    teleport_probability = when(col("links") > 0, 1 - damping).otherwise(1.0)
    self_loops = nodes.select("id", "id", lit(0.0), teleport_probability)
    return edge_transitions.union(self_loops).toDF(
        "id", "target", "chance", "jump_chance"
    )
