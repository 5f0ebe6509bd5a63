"""Test network planning jobs against brute-force results over all addresses."""

import math
from collections import Counter, defaultdict

import pytest

from ladle.operators.assignment import assign_with_capacity
from ladle.operators.components import EDGES_PER_TASK_SETTING
from ladle.plans import common_sql, network
from ladle.plans.inputs import read_network
from ladle.session import session_settings
from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_rows,
    great_circle_centimiles,
    find_connected_components,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


def load_address_points(data_dir):
    rows = fetch_sql_rows(
        data_dir,
        f"WITH {common_sql.GEOGRAPHY} SELECT address_id, lat, lon FROM lowest_homes",
    )
    return {address: (lat, lon) for address, lat, lon in rows}


def compute_supplier_distances(data_dir, points):
    """Return each point's distance to each supplier's nearest site, in hundredths of a mile."""
    sites_by_supplier = defaultdict(list)
    sql = f"WITH {common_sql.GEOGRAPHY} SELECT supplier_id, lat, lon FROM sites"
    for supplier, *site in fetch_sql_rows(data_dir, sql):
        sites_by_supplier[supplier].append(site)
    return {
        point: {
            supplier: min(great_circle_centimiles(point, site) for site in sites)
            for supplier, sites in sites_by_supplier.items()
        }
        for point in set(points)
    }


def test_new_supplier_sites_match_greedy_selection(spark, data_dir):
    weights = Counter(load_address_points(data_dir).values())
    cost = {
        point: min(by_supplier.values())
        for point, by_supplier in compute_supplier_distances(data_dir, weights).items()
    }
    distances = {
        site: {point: great_circle_centimiles(site, point) for point in weights}
        for site in weights
    }

    def compute_gain(site):
        improved_points = [
            point for point in weights if distances[site][point] < cost[point]
        ]
        savings = sum(
            weights[point] * (cost[point] - distances[site][point])
            for point in improved_points
        )
        return savings / 100, sum(weights[point] for point in improved_points)

    expected = []
    for rank in range(1, 6):
        best_site = min(weights, key=lambda site: (-compute_gain(site)[0], site))
        expected.append((rank, *best_site, *compute_gain(best_site)))
        cost = {
            point: min(cost[point], distances[best_site][point]) for point in weights
        }
    assert_rows(network.new_supplier_sites(spark, data_dir), expected)


def test_site_selection_stops_when_no_gain_remains(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        us_cities=[("A", "X", (0, 0)), ("B", "X", (0, 1)), ("C", "X", (0, -1))],
        supplier_info=[(1, None, "A", "X")],
        customer_address=[
            (1, None, "A", "X"),
            (2, None, "B", "X"),
            (3, None, "C", "X"),
        ],
    )
    expected = [(1, 0.0, -1.0, 69.11, 1), (2, 0.0, 1.0, 69.11, 1)]
    assert_rows(network.new_supplier_sites(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [network.new_supplier_sites, network.capacity_assignment]
)
def test_result_is_empty_without_suppliers(spark, tmp_path, job):
    assert_rows(
        job(
            spark,
            write_tables(tmp_path, **{**generate_messy_tables(1), "supplier_info": []}),
        ),
        [],
    )


def test_capacity_assignment_is_stable(spark, data_dir):
    locations = load_address_points(data_dir)
    distances = compute_supplier_distances(data_dir, locations.values())
    capacity = math.ceil(1.25 * len(locations) / len(next(iter(distances.values()))))
    assignments = collect_tuples(network.capacity_assignment(spark, data_dir))
    assert sorted(address for address, _, _ in assignments) == sorted(locations)

    assigned_distances = defaultdict(list)
    for address, supplier, miles in assignments:
        assert miles == distances[locations[address]][supplier] / 100
        assigned_distances[supplier].append(distances[locations[address]][supplier])
    assert max(map(len, assigned_distances.values())) <= capacity
    for address, supplier, _ in assignments:
        candidates = distances[locations[address]]
        for candidate, distance in candidates.items():
            if distance < candidates[supplier]:
                assert (
                    len(assigned_distances[candidate]) == capacity
                    and max(assigned_distances[candidate]) <= distance
                )


def test_multi_pass_assignment_matches_single_pass(spark, messy_dir, as_if_large):
    def assign(*passes):
        return assign_with_capacity(
            *read_network(spark, messy_dir), passes=[*passes, 12_500]
        )

    assert_rows(assign(150), collect_tuples(assign()))


def test_delivery_zones(spark, data_dir):
    locations = load_address_points(data_dir)
    points = sorted(set(locations.values()))
    edges = [
        (a, b)
        for a in points
        for b in points
        if abs(a[0] - b[0]) < 1 and great_circle_centimiles(a, b) <= 1500
    ]
    expected = []
    for zone in find_connected_components(edges):
        addresses = [address for address, point in locations.items() if point in zone]
        expected += [
            (address, min(addresses), len(addresses), len(zone))
            for address in addresses
        ]
    assert_rows(network.delivery_zones(spark, data_dir), expected)
    with session_settings(spark, {EDGES_PER_TASK_SETTING: str(len(points) // 4)}):
        assert_rows(network.delivery_zones(spark, data_dir), expected)
