"""Test similarity joins, frequent itemsets and payload counts against brute-force results."""

import json
import random
from collections import defaultdict
from itertools import combinations

import pytest

from ladle.operators.itemsets import find_frequent_itemsets
from ladle.operators.similarity import find_similar_pairs
from ladle.operators.spelling import fuzzy_join
from ladle.plans import common_sql, places, recipes, tastes
from ladle.sources.tables import create_literal_table
from tests.support import assert_rows, fetch_sql_rows, collect_tuples


@pytest.mark.parametrize(
    "threshold, sizes", [(0.8, [*range(1, 27), 40, 44, 80, 90]), (0.5, range(1, 9))]
)
def test_similar_pairs_match_brute_force(spark, threshold, sizes):
    rng = random.Random(1)
    sets = [set()]
    for size in sizes:
        base = rng.sample(range(200), size)
        for _ in range(8):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            sets.append(
                {*subset, *rng.sample(range(200), rng.randint(0, 1 + size // 8))}
            )
    expected = [
        (a, b, similarity)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (similarity := len(set_a & set_b) / len(set_a | set_b)) >= threshold
    ]
    items_df = create_literal_table(
        spark, enumerate(map(sorted, sets)), "id long, members array<int>"
    )
    assert_rows(find_similar_pairs(items_df, threshold), expected)


def test_duplicate_sets_are_paired_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("ladle.operators.similarity._ITEMS_PER_PART", 4)
    sets = [[1, 2, 3, 4, 5], [1, 2, 3, 4]] * 15
    items_df = create_literal_table(
        spark, enumerate(sets), "id long, members array<int>"
    )
    expected = [
        (a, b, 1.0 if sets[a] == sets[b] else 0.8)
        for a, b in combinations(range(30), 2)
    ]
    assert_rows(find_similar_pairs(items_df, 0.8), expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(2)
    input_words, known_words = (
        {"".join(rng.choices("aé𝔣", k=rng.randint(1, 9))) for _ in range(250)}
        for _ in range(2)
    )
    matches_df = fuzzy_join(
        create_literal_table(
            spark, [(0, word) for word in input_words], "key int, typed string"
        ),
        create_literal_table(
            spark,
            [(0, word) for word in known_words] + [(1, "a")],
            "key int, known string",
        ),
        ["key"],
        max_edits=2,
    )
    assert_rows(
        matches_df,
        [
            (0, a, b, n)
            for a in input_words
            for b in known_words
            if (n := edit_distance(a, b)) <= 2
        ],
    )


SUPPLIER_TOWNS = f"""(
    SELECT supplier_id, {common_sql.clean("supplier_city")} AS city,
           {common_sql.clean("supplier_state")} AS state
    FROM supplier_info
)"""


@pytest.mark.parametrize(
    "job, key, typed_rows",
    [
        (places.city_spelling_repair, "address_id", "typed"),
        (places.supplier_spelling_repair, "supplier_id", SUPPLIER_TOWNS),
    ],
    ids=["addresses", "suppliers"],
)
def test_spelling_repair(spark, data_dir, job, key, typed_rows):
    def fetch_nonempty_places(columns, table):
        sql = f"SELECT {columns} FROM {table} WHERE city <> '' AND state <> ''"
        return fetch_sql_rows(data_dir, f"WITH {common_sql.GEOGRAPHY} {sql}")

    cities_by_state = defaultdict(set)
    for city, state in fetch_nonempty_places("city, state", "lookup"):
        cities_by_state[state].add(city)
    expected = []
    for row_id, input_city, state in fetch_nonempty_places(
        f"{key}, city, state", typed_rows
    ):
        if input_city not in cities_by_state[state]:
            candidates = [
                (n, city)
                for city in cities_by_state[state]
                if (n := edit_distance(input_city, city)) <= 2
            ]
            expected.append(
                (
                    row_id,
                    input_city,
                    state,
                    *reversed(min(candidates, default=(None, None))),
                )
            )
    assert_rows(job(spark, data_dir), expected)


def test_frequent_tag_sets(spark, data_dir):
    customers_by_tag = defaultdict(set)
    for customer, tag in fetch_sql_rows(
        data_dir, f"WITH {common_sql.LIKES} FROM likes"
    ):
        customers_by_tag[tag].add(customer)
    all_customers = set().union(*customers_by_tag.values())

    def extend_itemset(tags, customers, remaining_tags):
        for i, tag in enumerate(remaining_tags):
            matching = customers & customers_by_tag[tag]
            if len(matching) >= max(5, len(all_customers) / 1000):
                yield [*tags, tag], len(tags) + 1, len(matching), len(matching) / len(
                    all_customers
                )
                yield from extend_itemset(
                    [*tags, tag], matching, remaining_tags[i + 1 :]
                )

    assert_rows(
        tastes.frequent_tag_sets(spark, data_dir),
        extend_itemset([], all_customers, sorted(customers_by_tag)),
    )


def test_frequent_itemsets_with_basket_containing_all_tags(spark):
    baskets = [(list(range(3000)), 1), ([1, 5, 2999], 4), ([5, 7], 3)]
    itemsets_df = find_frequent_itemsets(
        create_literal_table(spark, baskets, "tags array<int>, weight long"), 5
    )
    subsets = [
        list(tags) for size in (1, 2, 3) for tags in combinations([1, 5, 2999], size)
    ]
    assert_rows(itemsets_df, [(tags, 8 if tags == [5] else 5) for tags in subsets])


def test_recipe_activity(spark, data_dir):
    def try_parse_json(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return None

    sql = "SELECT event_details, count(*) FROM website_activity GROUP BY 1"
    counts = {
        text: n
        for text, n in fetch_sql_rows(data_dir, sql)
        if "recipe" in (text or "").lower()
    }
    rows = collect_tuples(recipes.recipe_activity(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(counts)
    for text, normalised, recipe_id, views in rows:
        payload = try_parse_json(text)
        expected_id = payload.get("recipe_id") if isinstance(payload, dict) else None
        assert try_parse_json(normalised) == payload
        assert (recipe_id, views) == (
            (None, 0) if expected_id is None else (str(expected_id), counts[text])
        )
