"""Compare grid-based spatial joins with brute-force pairwise results."""

import random

import pytest

from ladle.operators.spatial import (
    compute_diameters,
    find_nearest_sites,
    find_pairs_within_radius,
)
from ladle.sources.tables import create_literal_table
from tests.support import assert_rows, great_circle_centimiles

# (centre, spread in degrees) pairs covering the globe, a pole, the antimeridian and a dense city.
POINT_CLUSTERS = [
    ((0, 0), 180),
    ((89, 0), 180),
    ((50, 180), 2),
    ((40, -90), 3),
    ((40, -90), 0.001),
]


def generate_points(count, seed):
    rng = random.Random(seed)
    points = [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)][: count // 10]
    while len(points) < count:
        (lat, lon), spread = rng.choice(POINT_CLUSTERS)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-1, 1) * min(spread, 90 - lat)))
        points.append((lat, (lon + rng.uniform(-spread, spread) + 180) % 360 - 180))
    return points


def create_origin_and_site_dfs(spark, origins, sites):
    origins, sites = (
        [(key, *point) for key, point in keyed_points]
        for keyed_points in (origins, sites)
    )
    return (
        create_literal_table(spark, origins, "key long, lat double, lon double"),
        create_literal_table(
            spark, sites, "site long, site_lat double, site_lon double"
        ),
    )


@pytest.mark.parametrize("site_count, k", [(150, 1), (150, 3), (2, 3), (0, 1)])
def test_nearest_sites_match_brute_force(spark, site_count, k):
    origins = [(n % 250, point) for n, point in enumerate(generate_points(300, 1))]
    sites = [(n % 120, point) for n, point in enumerate(generate_points(site_count, 2))]
    min_distances_by_key = {}
    for key, origin in origins:
        distances = min_distances_by_key.setdefault(key, {})
        for site, point in sites:
            distances[site] = min(
                distances.get(site, float("inf")),
                great_circle_centimiles(origin, point),
            )
    expected = [
        (key, site, distances[site], rank)
        for key, distances in min_distances_by_key.items()
        for rank, site in enumerate(
            sorted(sorted(distances), key=distances.get)[:k], start=1
        )
    ]
    assert_rows(
        find_nearest_sites(
            *create_origin_and_site_dfs(spark, origins, sites), ["key"], "site", k
        ),
        expected,
    )


@pytest.mark.parametrize("reach", [0, 1500, 100_000, 2_000_000, "key"])
def test_pairs_within_radius_match_brute_force(spark, reach):
    origins = [(n**2 * 15, point) for n, point in enumerate(generate_points(300, 3))]
    sites = list(enumerate(generate_points(100, 4)))
    expected = [
        (key, site, distance)
        for key, origin in origins
        for site, point in sites
        if (distance := great_circle_centimiles(origin, point))
        <= (key if reach == "key" else reach)
    ]
    pairs_df = find_pairs_within_radius(
        *create_origin_and_site_dfs(spark, origins, sites), reach
    )
    assert_rows(pairs_df.select("key", "site", "centimiles"), expected)


def test_diameters_match_brute_force(spark):
    groups = {size: generate_points(size, size) for size in (1, 2, 3, 5, 9, 200)}
    groups[0] = [(0.0, 0.0), (0.0, 180.0)]
    points_df, _ = create_origin_and_site_dfs(
        spark, [(key, point) for key in groups for point in groups[key]], []
    )
    expected = [
        (key, max(great_circle_centimiles(a, b) for a in points for b in points))
        for key, points in groups.items()
    ]
    assert_rows(compute_diameters(points_df, ["key"]), expected)
