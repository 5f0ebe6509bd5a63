"""Test the standard reports against small, hand-computed cases. All names are fictional."""

from datetime import date, datetime

import pytest

from ladle.operators import reports as operators
from ladle.plans import reports
from ladle.sources.tables import SourceTables
from tests.support import assert_rows, write_tables

# On the equator one degree is 69.11 miles.
CITIES = [
    ("A", "XX", (0, 0)),
    ("B", "XX", (0, 1)),
    ("B", "XX", (0, 1)),
    ("C", "XX", (0, 5)),
    ("D", "XX", (0, 10)),
]
SHOP_TABLES = {
    "us_cities": CITIES,
    "supplier_info": [
        (1, "One", "a", "xx"),
        (2, "Two", "D", "XX"),
        (3, "Padded", "B ", "XX"),
    ],
    "customer_data": [
        (1, "Al", "Zed", "e1"),
        (2, "Bo", None, "e2"),
        (3, "Cy", "Yu", "e3"),
        (4, "Di", "Abe", "e4"),
    ],
    "customer_address": [
        (1, 1, " b ", "XX"),
        (2, 2, "C", "XX"),
        (3, 3, "Z", "XX"),
        (4, 4, "D", "XX"),
    ],
    "recipe_tags": [(1, "dill"), (2, "corn"), (3, "beef"), (4, "apple")],
    "customer_survey": [(1, 1, True), (1, 2, True), (1, 3, None), (1, 4, False)]
    + [(2, 1, True), (2, 1, True), (3, 4, True)],
    "recipe": [
        ("r10", "Stew", ["beef", "corn"]),
        ("r11", "Pie", ["apple"]),
        ("r12", "Roast", ["apple"]),
    ],
}


@pytest.fixture
def shop(tmp_path):
    return lambda **overrides: write_tables(tmp_path, **{**SHOP_TABLES, **overrides})


def test_nearest_supplier_excludes_untrimmed_supplier_cities_and_breaks_ties_by_id(
    spark, shop
):
    expected = [
        (4, "Di", "Abe", "D", "XX", 2, "Two", "D", "XX", 0.0),
        (1, "Al", "Zed", " b ", "XX", 1, "One", "a", "xx", 69.11),
        (2, "Bo", None, "C", "XX", 1, "One", "a", "xx", 345.54),
    ]
    assert_rows(reports.nearest_supplier(spark, shop()), expected, ordered=True)


def test_nearest_supplier_ties_on_rounded_distance(spark, shop):
    cities = [("A", "XX", (0, -0.00001)), ("C", "XX", (0, 5)), ("D", "XX", (0, 10))]
    result_df = reports.nearest_supplier(spark, shop(us_cities=cities))
    assert_rows(result_df.select("customer_id", "supplier_id"), [(2, 1), (4, 2)])


def test_nearest_supplier_selects_lowest_id_when_all_distances_are_null(spark, shop):
    cities = [("A", "XX", None), ("C", "XX", (0, 5)), ("D", "XX", (0, None))]
    result_df = reports.nearest_supplier(spark, shop(us_cities=cities))
    assignments_df = result_df.select("customer_id", "supplier_id", "distance_in_miles")
    assert_rows(assignments_df, [(2, 1, None), (4, 1, None)])


def test_nearest_supplier_is_empty_without_matched_suppliers(spark, shop):
    assert_rows(
        reports.nearest_supplier(spark, shop(supplier_info=[(3, "", "B ", "XX")])), []
    )


def test_recipe_suggestion_sorts_tags_and_keeps_duplicate_and_inactive_responses(
    spark, shop
):
    expected = [
        (1, "e1", "Al", "apple", "beef", "corn", "r11", "Pie"),
        (2, "e2", "Bo", "dill", "dill", None, None, None),
    ]
    assert_rows(reports.recipe_suggestion(spark, shop()), expected)


def test_city_with_two_locations_duplicates_each_preference(spark, shop):
    result_df = reports.customer_preferences(
        spark, shop(us_cities=[*CITIES, ("B", "XX", (0, 2))])
    )
    assert_rows(
        result_df.filter("customer_id = 1"), [(1, "e1", "Al", "apple", "apple", "beef")]
    )


@pytest.mark.parametrize(
    "far_anchor, expected",
    [
        (
            "D",
            [
                ("Al Zed", " b ", "XX", 2, 69, 622),
                ("Al Zed", " b ", "XX", 2, 69, 622),
                (None, "C", "XX", 2, 346, 346),
                ("Cy Yu", "Z", "XX", 1, None, None),
            ],
        ),
        ("d", []),
    ],
)
def test_affected_customers_with_custom_towns_and_anchors(
    spark, shop, far_anchor, expected
):
    table_names = "us_cities", "customer_address", "customer_data", "customer_survey"
    result_df = operators.affected_customers(
        *map(SourceTables(spark, shop()).read, table_names),
        towns=[(city, "xx") for city in "abcdz"],
        anchors={"near": ("A", "XX"), "far": (far_anchor, "XX")},
    )
    assert_rows(result_df, expected)


def test_site_metrics_and_session_summary(spark, shop):
    def build_view_payload(recipe_id):
        return f'{{"event":"view_recipe","recipe_id":"{recipe_id}"}}'

    data_dir = shop(
        website_activity=[
            (
                2,
                "s1",
                datetime(2024, 1, 1, 0, 0, 0, 900_000),
                '{"event":"search"}',
                None,
            ),
            (
                1,
                "s1",
                datetime(2024, 1, 1, 0, 0, 10, 100_000),
                build_view_payload("r1"),
                None,
            ),
            (3, "s1", datetime(2024, 1, 1, 0, 0, 30), build_view_payload("r2"), None),
            (4, "s2", datetime(2024, 1, 1, 0, 1), build_view_payload("r1"), None),
        ]
    )
    # In event ID order, running durations are 0, 10, 30 and 0 seconds; view positions are 2, 3 and 1.
    assert_rows(reports.site_metrics(spark, data_dir), [(10.0, 2.0)])
    assert_rows(reports.session_summary(spark, data_dir), [(2, 15.0, 1.5, "r1")])


def test_top_urgent_lines_with_tied_prices(spark, shop):
    line_items = [(10, 1, 1, 400), (10, 2, 2, 300), (11, 3, 3, 200), (12, 4, 4, 100)]
    line_items += [(20, 5, 9, 500), (21, 6, 1, 500), (22, 7, 2, 100), (30, 8, 1, 50)]
    line_items += [(40, 1, 1, 30), (41, 2, 1, 20), (42, 3, 1, 10), (43, 4, 1, 10)]
    order_keys = {item[0] for item in line_items}
    data_dir = shop(
        customer=[(key, "Automobile") for key in range(1, 5)],
        orders=[
            (key, key // 10, datetime(2000 + key, 1, 1), "1-urgent")
            for key in order_keys
        ],
        lineitem=line_items,
    )
    null_item = (None, None, None)
    expected_corrected = [
        (4, date(2043, 1, 1), "40, 41, 42, 43", 70, 1, 1, 30, 2, 1, 20, 4, 1, 10),
        (3, date(2030, 1, 1), "30", 50, 8, 1, 50, *null_item, *null_item),
        (2, date(2022, 1, 1), "20, 21, 22", 1100, 6, 9, 500, *null_item, 7, 2, 100),
        (1, date(2011, 1, 1), "10, 10, 11", 900, 1, 1, 400, 2, 2, 300, 3, 3, 200),
    ]
    expected_published = [row[:10] + row[7:10] for row in expected_corrected]
    assert_rows(
        reports.top_urgent_lines_corrected(spark, data_dir),
        expected_corrected,
        ordered=True,
    )
    assert_rows(
        reports.top_urgent_lines(spark, data_dir), expected_published, ordered=True
    )
