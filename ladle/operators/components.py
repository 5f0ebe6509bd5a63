"""Connected components by randomised contraction.

Each task finds the components of its own edge partition and labels each with the node that has
the lowest random priority. Every node then takes its lowest-priority label across all tasks. This
shrinks the graph by a constant factor per iteration regardless of diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Partitioning is by edge rather than by
node, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ladle.sources.scratch import materialise, release, materialise_and_release

EDGES_PER_TASK_SETTING = "spark.ladle.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``: non-null bigint) with its ``component``.

    The label is the ID of an arbitrary node in the component.
    """
    conf_value = edges.sparkSession.conf.get(
        EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)
    )
    edges_per_task = edges_per_task or int(conf_value)
    edges = materialise(edges.select("a", "b"))
    mappings = []
    for seed in itertools.count():
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        local_labels = materialise_and_release(
            edges,
            _find_local_components(edges.repartition(num_partitions, "a", "b"), seed),
        )
        if num_partitions == 1:
            break
        best_label = min_by(
            "component", struct(xxhash64("component", lit(seed)), "component")
        )
        mapping = materialise(
            local_labels.groupBy("node").agg(best_label.alias("component"))
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(local_labels.toDF("a", "b"), "a", mapping), "b", mapping
        )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialise_and_release(
            local_labels,
            relabelled.filter(col("a") != col("b")).select(*endpoints).distinct(),
        )

    labels = local_labels
    for mapping in reversed(mappings):
        labels = materialise_and_release(
            labels, _relabel_nodes(mapping, "component", labels)
        )
        release(mapping)
    return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("node", "component").toDF(column, "_name"), column, "left"
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        a, b, priority_a, priority_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.r_[priority_a, priority_b][first_indices], kind="stable"
        )
        nodes = nodes[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    priorities = [
        xxhash64(endpoint, lit(seed)).alias(f"priority_{endpoint}") for endpoint in "ab"
    ]
    return edges.select("a", "b", *priorities).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
