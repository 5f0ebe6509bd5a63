"""Edge-case tests for column expressions. The malformed JSON is synthetic test data."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.functions import geo, numbers, payload, text, times
from ladle.functions.ordering import asc_nulls_last, sort_key
from ladle.operators.events import may_be_action, mentions_view, with_fields
from ladle.sources.tables import create_literal_table
from tests.support import great_circle_miles, collect_tuples


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_literal_table(spark, rows, schema)
            .select(column)
            .collect()
        ]

    return evaluate


def test_clean_trims_spaces_but_not_other_whitespace(apply):
    cleaned = apply(text.clean("s"), "s string", " Á  b\t ", "\xa0A", None)
    assert cleaned == ["á  b\t", "\xa0a", None]


def test_full_name_requires_both_parts(apply):
    names = apply(
        text.full_name("a", "b"), "a string, b string", ("A", ""), ("A", None)
    )
    assert names == ["A ", None]


def test_nulls_sort_last(spark):
    df = create_literal_table(spark, [(2,), (None,), (1,)], "n int")
    assert collect_tuples(df.orderBy(*asc_nulls_last("n"))) == [(1,), (2,), (None,)]
    assert collect_tuples(df.orderBy(sort_key("n"))) == [(1,), (2,), (None,)]


def test_rounds_half_away_from_zero(apply):
    assert apply(numbers.round_to_integer("x"), "x double", 2.5, 2.7, -2.5) == [
        3,
        3,
        -3,
    ]
    prices = 1.005, -2.675, 19.99, 1e300, float("nan"), float("-inf")
    rounded = apply(numbers.round_to_cents("x"), "x double", *prices)
    assert rounded == [1.01, -2.68, 19.99, 1e300, None, None]


@pytest.mark.parametrize(
    "rows, mean",
    [
        ([(0, 19), (1, 1)], 0.1),
        ([(0, 95_004), (1, 4_996)], 0.0),
        ([(2**40, 2**40), (None, 5)], 2.0**40),
        ([(None, 1)], None),
    ],
)
def test_weighted_mean_rounds_exactly(apply, rows, mean):
    assert apply(numbers.mean_to_tenth("x", "n"), "x bigint, n bigint", *rows) == [mean]


def test_seconds_between_counts_boundaries_crossed(apply):
    intervals = [
        (
            datetime(2024, 1, 1, 0, 0, 0, 900_000),
            datetime(2024, 1, 1, 0, 0, 1, 100_000),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        ),
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30)),
    ]
    seconds = apply(
        times.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *intervals
    )
    assert seconds == [1, 1, 3600]


def test_timestamp_truncation_ignores_dst(apply):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert apply(times.hour_start("t"), "t timestamp_ntz", dst_gap_time) == [
        datetime(2024, 3, 10, 2)
    ]
    assert apply(times.week_start("t"), "t timestamp_ntz", dst_gap_time) == [
        date(2024, 3, 4)
    ]


ENDPOINTS_SCHEMA = "a double, b double, c double, d double"
points = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def test_haversine_edge_cases(apply):
    rows = (
        (1, 2, 1, 2),
        (41.9, -87.6, -41.9, 92.4),
        (0, 179.5, 0, -179.5),
        (None, 0, 0, 0),
    )
    metres = apply(
        geo.haversine_metres(("a", "b"), ("c", "d")), ENDPOINTS_SCHEMA, *rows
    )
    assert metres == [0, pytest.approx(20_015_086.8), pytest.approx(111_194.93), None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(points, points), min_size=1))
def test_haversine_is_symmetric_and_matches_reference(apply, pairs):
    rows = [(*a, *b) for a, b in pairs] + [(*b, *a) for a, b in pairs]
    expected = [great_circle_miles(a, b) for a, b in pairs] * 2
    assert apply(
        geo.haversine_miles(("a", "b"), ("c", "d")), ENDPOINTS_SCHEMA, *rows
    ) == pytest.approx(expected, abs=1e-3)


def test_mentions_view_accepts_any_single_character_separator(apply):
    payloads = (
        "VIEW-RECIPE",
        "a view\nrecipe",
        "view😀recipe",
        "viewrecipe",
        "view  recipe",
        None,
    )
    assert (
        apply(mentions_view(), "event_details string", *payloads)
        == [True] * 3 + [False] * 3
    )


def test_prefilter_keeps_unicode_escaped_actions(apply):
    payloads = '{"event":"SEARCH"}', '{"event":"\\u0073earch"}', '{"event":"pageview"}'
    assert apply(may_be_action("search"), "event_details string", *payloads) == [
        True,
        True,
        False,
    ]


MALFORMED_JSON = [
    "",
    " ",
    "{",
    '{"id":"a"',
    '{"id":"a",',
    '{"id":"a",}',
    '{"id":"a","b":[1',
    '{"id":"a"} x',
    '{"id":"a"}]',
    '{"id":"a"}{"id":"a"}',
    '{"id":"a"},{"id":"a"}',
    "{'id':'a'}",
    '{"id":"a","b":NaN}',
    '{"id":"a","b":012}',
    '{"id":"a","b":"\\x"}',
    '{"id":"a\tb"}',
]


def test_field_extraction_requires_single_valid_json_object(spark):
    expected = {
        '{"id": 7}': "7",
        ' {"id":"\\u00f1"}\n': "ñ",
        '{"id":"a","id":"b"}': "b",
        '{"id":null}': None,
        '{"Id":"a"}': None,
        '{"x":{"id":"a"}}': None,
        '[{"id":"a"}]': None,
        **dict.fromkeys(MALFORMED_JSON),
    }
    events_df = create_literal_table(
        spark, [(raw_json,) for raw_json in expected], "event_details string"
    )
    assert dict(collect_tuples(with_fields(events_df, "id").drop("action"))) == expected


def test_normalise_json_preserves_values_and_nulls_malformed_input(apply):
    valid = [
        '{ "b": [1, 2.5], "a": "\\u00f1" }',
        '"recipe"',
        "null",
        '[{"a":1}]',
        '{"a":1,"a":2}',
    ]
    normalised = apply(payload.normalise_json("s"), "s string", *valid, *MALFORMED_JSON)
    assert list(map(json.loads, normalised[: len(valid)])) == list(
        map(json.loads, valid)
    )
    assert normalised[len(valid) :] == [None] * len(MALFORMED_JSON)


TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
edge_case_text = st.text('"\\:,{}[] 10aé\n', max_size=4)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | edge_case_text,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(edge_case_text, inner, max_size=2),
    max_leaves=4,
)


def reference_json_types(raw_json):
    try:
        parsed = json.loads(raw_json, parse_constant=int)
    except ValueError:
        return []
    fields = parsed.items() if isinstance(parsed, dict) else []
    return sorted(
        (name, TYPE_NAMES.get(type(value), "number")) for name, value in fields
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dictionaries(edge_case_text, json_values, max_size=4), min_size=5))
def test_field_types_match_reference_for_valid_and_corrupted_json(apply, objects):
    valid = [json.dumps(value) for value in objects] + [
        '{"a":1,"b":{"c":1,"c":2},"a":"1"}'
    ]
    payloads = (
        valid
        + MALFORMED_JSON
        + [s[:i] + s[i + 1 :] for s in valid for i in range(len(s))]
    )
    actual = apply(
        payload.field_types(payload.json_skeleton("s")), "s string", *payloads
    )
    for raw_json, fields in zip(payloads, actual):
        assert sorted(map(tuple, fields or [])) == reference_json_types(
            raw_json
        ), raw_json
