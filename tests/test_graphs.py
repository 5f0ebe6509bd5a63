"""Test connected components and PageRank against reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from ladle.operators.components import connected_components
from ladle.operators.pagerank import page_rank
from ladle.plans import recipes, recipes_sql
from ladle.sources.tables import create_literal_table
from tests.support import find_connected_components, fetch_sql_rows, collect_tuples


@pytest.mark.parametrize("edges_per_task", [500, 1_000_000])
def test_connected_components_with_long_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [(2**60 + n, 2**60 + n + 1) for n in range(1500)]
    edges += [(-1, n) for n in range(5000, 6000)] + [(9999, 9999), (-1, 5000)]
    edges += [(rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    labels_df = connected_components(
        create_literal_table(spark, edges, "a long, b long"), edges_per_task
    )
    actual = [
        nodes
        for _, nodes in collect_tuples(
            labels_df.groupBy("component").agg(collect_list("node"))
        )
    ]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, find_connected_components(edges))
    )


def assert_is_stationary(result, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )

    actual_nodes, scores = zip(*sorted(collect_tuples(result)))
    assert list(actual_nodes) == nodes
    assert sum(scores) == pytest.approx(1, abs=1e-12)
    assert np.abs(scores - expected).sum() < 5e-8


def test_recipe_importance(spark, data_dir):
    edges = fetch_sql_rows(data_dir, recipes_sql.VIEW_STEPS)
    assert_is_stationary(recipes.recipe_importance(spark, data_dir), edges)


def test_page_rank_with_hub_dangling_and_source_nodes(spark, monkeypatch):
    monkeypatch.setattr("ladle.operators.pagerank.HUB_LINKS", 2)
    edges = [("start", "hub", 1), ("a", "b", 2)] + [
        ("hub", target, 3) for target in "abcd"
    ]
    edges_df = create_literal_table(
        spark, edges, "source string, target string, weight long"
    )
    assert_is_stationary(page_rank(edges_df), edges)
