"""Compare menu selection, delivery routes and session concurrency with brute-force results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from ladle.operators.menu import choose_menu
from ladle.plans import common_sql, network, sessions
from ladle.plans.inputs import read_likes
from ladle.sources.tables import SourceTables
from tests.support import (
    assert_rows,
    great_circle_centimiles,
    great_circle_miles,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("size, page_recipes", [(10, 8192), (2, 40)])
def test_choose_menu_matches_greedy_max_coverage(spark, data_dir, size, page_recipes):
    customers_by_tag = defaultdict(set)
    for customer, tag in fetch_sql_rows(
        data_dir, f"WITH {common_sql.LIKES} FROM likes"
    ):
        customers_by_tag[tag].add(customer)
    recipes = sorted(fetch_sql_rows(data_dir, "FROM recipe"))
    coverage = {
        row[:2]: set().union(*(customers_by_tag[tag] for tag in row[2] or []))
        for row in recipes
    }
    all_customers, covered, expected = (
        set().union(*customers_by_tag.values()),
        set(),
        [],
    )
    for rank in range(1, size + 1):
        best_recipe = max(coverage, key=lambda recipe: len(coverage[recipe] - covered))
        if newly_covered := coverage[best_recipe] - covered:
            covered |= newly_covered
            expected.append(
                (
                    rank,
                    *best_recipe,
                    len(newly_covered),
                    len(covered) / len(all_customers),
                )
            )
    recipes_df = SourceTables(spark, data_dir).read("recipe")
    assert_rows(
        choose_menu(read_likes(spark, data_dir), recipes_df, size, page_recipes),
        expected,
    )


def test_choose_menu_collects_only_selected_recipes(spark, monkeypatch):
    likes_df = spark.createDataFrame(
        [(["a", "b"],)] * 3 + [(["c"],)] * 4, "likes array<string>"
    )
    rows = [(f"r{n:02}", "stew", ["a", "b"]) for n in range(50)] + [
        ("r50", "soup", ["c"])
    ]
    schema = "recipe_id string, recipe_name string, tag_list array<string>"
    original_collect = type(likes_df).collect
    collected_counts = []

    def counting_collect(df):
        collected_counts.append(len(collected := original_collect(df)))
        return collected

    with monkeypatch.context() as patch:
        patch.setattr(type(likes_df), "collect", counting_collect)
        menu_df = choose_menu(
            likes_df, spark.createDataFrame(rows, schema), 3, page_recipes=8
        )
    assert_rows(menu_df, [(1, "r50", "soup", 4, 4 / 7), (2, "r00", "stew", 3, 1.0)])
    assert max(collected_counts) == 1


def spanning_tree_miles(points):
    visited, unvisited, total_miles = points[:1], set(points[1:]), 0
    while unvisited:
        distance, point = min(
            (great_circle_miles(a, b), b) for a in visited for b in unvisited
        )
        visited, unvisited, total_miles = (
            [*visited, point],
            unvisited - {point},
            total_miles + distance,
        )
    return total_miles


def test_routes_are_within_spanning_tree_bound_and_two_opt_optimal(spark, tmp_path):
    rng = random.Random(0)
    # The cities lie on both sides of the antimeridian.
    points = [
        (rng.uniform(50, 55), (rng.uniform(175, 185) + 180) % 360 - 180)
        for _ in range(150)
    ]
    write_tables(
        tmp_path,
        us_cities=[(f"T{n}", "AK", point) for n, point in enumerate(points)],
        supplier_info=[(n, None, f"t{n % 3}", "ak") for n in range(5)],
        customer_address=[(n, None, f" t{n % 150}", "AK") for n in range(200)],
    )
    routes = defaultdict(list)
    route_rows = collect_tuples(network.delivery_routes(spark, tmp_path))
    for stop, lat, lon, address_count, supplier, *rest in route_rows:
        assert (lat, lon) == points[stop] and address_count == 1 + (stop < 50)
        assert supplier == min(
            range(3), key=lambda n: great_circle_centimiles(points[n], points[stop])
        )
        routes[supplier].append((*rest, points[stop]))
    assert sum(map(len, routes.values())) == 150

    for supplier, stops in routes.items():
        stop_numbers, leg_miles, route_miles, stop_points = zip(*sorted(stops))
        tour = list(pairwise([points[supplier], *stop_points, points[supplier]]))
        assert stop_numbers == tuple(range(1, len(stops) + 1))
        assert leg_miles == pytest.approx(
            [great_circle_miles(*leg) for leg in tour[:-1]], abs=1e-6
        )
        assert list(set(route_miles)) == pytest.approx(
            [sum(great_circle_miles(*leg) for leg in tour)]
        )
        assert route_miles[0] <= 2 * spanning_tree_miles(
            [points[supplier], *stop_points]
        )
        for (a, b), (c, d) in combinations(tour, 2):
            assert (
                great_circle_miles(a, c) + great_circle_miles(b, d)
                > great_circle_miles(a, b) + great_circle_miles(c, d) - 0.001
            )


def test_concurrent_sessions_match_brute_force_counts(spark, messy_dir):
    events_sql = "SELECT DISTINCT session_id, event_timestamp FROM website_activity"
    events = [row for row in fetch_sql_rows(messy_dir, events_sql) if None not in row]
    change_times = {
        time + delay for _, time in events for delay in (timedelta(), HALF_HOUR)
    }
    expected = []
    for hour in {ts.replace(minute=0, second=0, microsecond=0) for ts in change_times}:
        boundaries = sorted(
            {hour, hour + HOUR} | {ts for ts in change_times if hour < ts < hour + HOUR}
        )
        active = {
            ts: {s for s, t in events if t <= ts < t + HALF_HOUR}
            for ts in boundaries[:-1]
        }
        if session_ids := set().union(*active.values()):
            peak_at = max(active, key=lambda ts: len(active[ts]))
            mean_concurrency = sum(
                (end - start) / HOUR * len(active[start])
                for start, end in pairwise(boundaries)
            )
            expected.append(
                (
                    hour,
                    len(session_ids),
                    len(active[peak_at]),
                    peak_at,
                    mean_concurrency,
                )
            )
    assert_rows(sessions.concurrent_sessions(spark, messy_dir), expected)
