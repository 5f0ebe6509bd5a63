"""Tests that ML models produce valid output on dirty data and beat baselines on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from ladle.plans import common_sql, learning
from tests.support import (
    assert_rows,
    great_circle_miles,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_ranked_lists(result):
    """Return ranked items per key, asserting ranks 1..n and finite, non-increasing scores."""
    rows_by_key = defaultdict(list)
    for key, *row in sorted(collect_tuples(result)):
        rows_by_key[key].append(row)
    items_by_key = {}
    for key, rows in rows_by_key.items():
        ranks, items_by_key[key], scores = map(list, zip(*rows))
        assert ranks == list(range(1, len(set(items_by_key[key])) + 1))
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return items_by_key


def test_taste_segments(spark, data_dir):
    sql = f"""
        WITH {common_sql.LIKES}
        SELECT customer_id, list(tag ORDER BY tag) FROM likes GROUP BY 1"""
    likes = dict(fetch_sql_rows(data_dir, sql))
    customers, counts, segments, distances = zip(
        *collect_tuples(learning.taste_segments(spark, data_dir))
    )
    assert sorted(customers) == sorted(likes)
    assert list(counts) == [len(likes[customer]) for customer in customers]
    tag_sets = [tuple(likes[customer]) for customer in customers]
    assert len(set(zip(tag_sets, segments))) == len(set(tag_sets))

    tags = sorted({tag for tag_set in tag_sets for tag in tag_set})
    vectors = (
        np.array([[tag in tag_set for tag in tags] for tag_set in tag_sets])
        / np.sqrt(counts)[:, None]
    )
    segments = np.array(segments)
    assert set(segments) == set(range(8))
    centroid_sq_distances = np.array(
        [((vectors - vectors[segments == n].mean(0)) ** 2).sum(1) for n in range(8)]
    )
    assigned_sq_distances = centroid_sq_distances[segments, np.arange(len(segments))]
    assert np.abs(assigned_sq_distances - distances).max() < 1e-9
    assert (
        np.mean(assigned_sq_distances <= centroid_sq_distances.min(0) + 1e-12) >= 0.98
    )
    assert (
        assigned_sq_distances.sum() <= 0.95 * ((vectors - vectors.mean(0)) ** 2).sum()
    )


def spherical_centroid(points):
    lat, lon = np.radians(points).T
    x = np.cos(lat) @ np.cos(lon)
    y = np.cos(lat) @ np.sin(lon)
    z = np.sin(lat).sum()
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def test_depot_regions(spark, data_dir):
    sql = f"WITH {common_sql.GEOGRAPHY} SELECT address_id, lat, lon FROM lowest_homes"
    locations = {
        address: (lat, lon) for address, lat, lon in fetch_sql_rows(data_dir, sql)
    }
    rows = collect_tuples(learning.depot_regions(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(locations)
    assert len({(locations[row[0]], row[1]) for row in rows}) == len(
        set(locations.values())
    )

    depots = [
        spherical_centroid([locations[row[0]] for row in rows if row[1] == n])
        for n in range(10)
    ]
    nearest_count = 0
    for address, region, lat, lon, distance in rows:
        assert great_circle_miles((lat, lon), depots[region]) < 1e-6
        assert math.isclose(
            distance,
            great_circle_miles(locations[address], depots[region]),
            abs_tol=1e-6,
        )
        nearest_count += (
            distance
            <= min(great_circle_miles(locations[address], depot) for depot in depots)
            + 1e-6
        )
    assert nearest_count >= 0.98 * len(rows)
    centroid = spherical_centroid(list(locations.values()))
    assert sum(row[4] for row in rows) <= 0.35 * sum(
        great_circle_miles(point, centroid) for point in locations.values()
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, data_dir):
    sql = f"""
        WITH {common_sql.EVENTS}
        SELECT customer_id, recipe_id,
               event_timestamp::DATE > max(event_timestamp::DATE) OVER () - 7
        FROM delivered SEMI JOIN recipe USING (recipe_id)
        WHERE action = 'view_recipe' AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL"""
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    for customer, recipe, in_last_week in fetch_sql_rows(data_dir, sql):
        (test_views if in_last_week else train_views)[customer].add(recipe)
    catalogue = {
        recipe for (recipe,) in fetch_sql_rows(data_dir, "SELECT recipe_id FROM recipe")
    }

    recommendations = collect_ranked_lists(learning.recipe_recommender(spark, data_dir))
    assert recommendations.keys() == train_views.keys()
    for customer, recipes in recommendations.items():
        assert len(recipes) == 10 and catalogue.issuperset(recipes)
        assert train_views[customer].isdisjoint(recipes)

    eval_customers = train_views.keys() & test_views.keys()
    if len(eval_customers) >= 500:
        popular = Counter(
            recipe for seen in train_views.values() for recipe in seen
        ).most_common()
        hits = baseline_hits = 0
        for customer in eval_customers:
            unseen = (
                recipe for recipe, _ in popular if recipe not in train_views[customer]
            )
            baseline_hits += not test_views[customer].isdisjoint(islice(unseen, 10))
            hits += not test_views[customer].isdisjoint(recommendations[customer])
        assert hits >= 1.4 * baseline_hits


def test_recommendations_when_untagged_catalogue_is_exhausted(spark, tmp_path):
    def make_view(customer, recipe, day):
        payload = f'{{"event":"view_recipe","recipe_id":"r{recipe}"}}'
        return 1, None, datetime(2024, 1, day), payload, customer

    views = [make_view(1, n, 1) for n in range(30)] + [
        make_view(2, n, 1) for n in range(28)
    ]
    data_dir = write_tables(
        tmp_path,
        recipe=[(f"r{n}", None, None) for n in range(30)],
        website_activity=[*views, make_view(3, 0, 8)],
    )
    assert collect_ranked_lists(learning.recipe_recommender(spark, data_dir)) == {
        2: ["r28", "r29"]
    }


def test_save_propensity_is_calibrated_and_meets_auc_threshold(spark, data_dir):
    sql = f"""
        WITH {common_sql.EVENTS}
        SELECT session_id, count(*) FILTER (action = 'save_recipe' AND n > 3) > 0
        FROM timeline GROUP BY session_id, session_day HAVING count(*) >= 3
        QUALIFY session_day > max(session_day) OVER () - 7"""
    predictions = learning.save_propensity(spark, data_dir).toArrow()
    assert_rows(
        predictions.select(["session_id", "saved"]), fetch_sql_rows(data_dir, sql)
    )
    labels = predictions["saved"].to_numpy()
    probabilities = pd.Series(predictions["save_probability"].to_numpy())
    assert probabilities.between(0, 1).all()
    if len(labels) >= 1000:
        area_under_roc = (
            probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2
        ) / (~labels).sum()
        assert area_under_roc >= 0.7
        assert abs(probabilities.mean() - labels.mean()) <= 0.03


def test_save_propensity_without_training_data(spark, tmp_path):
    events = [
        (n, "s", datetime(2024, 1, 1) + timedelta(seconds=n), None, None)
        for n in range(3)
    ]
    predictions_df = learning.save_propensity(
        spark, write_tables(tmp_path, website_activity=events)
    )
    assert_rows(predictions_df, [("s", False, 0.5)])


def test_predicted_tags_beat_most_frequent_baseline(spark, data_dir):
    sql = "SELECT recipe_id, tag_list FROM recipe WHERE recipe_name IS NOT NULL"
    tags = {
        recipe: set(tag_list or []) - {None}
        for recipe, tag_list in fetch_sql_rows(data_dir, sql)
    }
    held_out = {recipe for recipe in tags if tags[recipe] and recipe[-1] in "01"}
    train_counts = Counter(
        tag for recipe in tags.keys() - held_out for tag in tags[recipe]
    )

    predicted = collect_ranked_lists(learning.recipe_tag_prediction(spark, data_dir))
    assert predicted.keys() == held_out | {
        recipe for recipe in tags if not tags[recipe]
    }
    assert all(
        len(top_tags) == 3 and train_counts.keys() >= set(top_tags)
        for top_tags in predicted.values()
    )
    if len(held_out) >= 500:
        baseline_tags = [tag for tag, _ in train_counts.most_common(3)]
        hits = sum(
            len(tags[recipe].intersection(predicted[recipe])) for recipe in held_out
        )
        assert hits >= 2 * sum(
            len(tags[recipe].intersection(baseline_tags)) for recipe in held_out
        )


def test_predicted_tags_depend_only_on_name_tokens(spark, tmp_path):
    recipes = [
        ("r2", "weiß bean soup", ["bean"]),
        ("r3", "apple pie", ["apple"]),
        ("r10", "weiß bean", ["secret"]),
        ("r11", "WEISS   Bean", None),
    ]
    rows = collect_tuples(
        learning.recipe_tag_prediction(spark, write_tables(tmp_path, recipe=recipes))
    )
    first, second = (
        [row[1:] for row in sorted(rows) if row[0] == key] for key in ("r10", "r11")
    )
    assert first == second and [tag for _, tag, _ in first] == ["bean", "apple"]
