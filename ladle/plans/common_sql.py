"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations


def clean(text: str) -> str:
    """Lowercase and trim spaces only. DuckDB's default ``trim`` strips other whitespace too."""
    return f"lower(trim({text}, ' '))"


def distance_metres(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in metres between rows with ``lat`` and ``lon``."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat))"
        f" * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return f"(2 * 6371000 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def distance_miles(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in miles, rounded to two decimal places."""
    return f"round({distance_metres(a, b)} / 1609, 2)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, each truncated to whole seconds."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def mean_to_tenth(value: str) -> str:
    """Return SQL for the exact mean of non-negative integers, rounded half up to one decimal."""
    return (
        f"(((20 * sum({value}) + count({value})) // (2 * count({value})))::DOUBLE / 10)"
    )


def payload_field(name: str) -> str:
    """Return SQL that extracts a top-level field of the JSON payload as text."""
    return (
        f"(CASE WHEN json_valid(event_details) THEN event_details ->> '$.{name}' END)"
    )


def is_affected(city: str, state: str) -> str:
    """Return a predicate for whether a raw city and state match one of the ``AFFECTED`` towns."""
    return f"EXISTS (FROM affected t WHERE t.city = {clean(city)} AND t.state = {clean(state)})"


def anchor(city: str, state: str) -> str:
    """Return a query for a city's first point in the lookup table, by latitude then longitude."""
    return f"""
        SELECT geo_location.lat, geo_location.lon FROM us_cities
        WHERE city_name = '{city}' AND state_abbr = '{state}' ORDER BY 1, 2 LIMIT 1"""


MENTIONS_VIEW = "event_details ILIKE '%view_recipe%'"
PRICE = "(CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice::VARCHAR::DECIMAL(30, 2) END)"
ADDRESS_MATCH = (
    f"{clean('customer_city')} = {clean('city_name')}"
    f" AND {clean('customer_state')} = {clean('state_abbr')}"
)
ADDRESS_MATCH_UPPER = ADDRESS_MATCH.replace("lower", "upper")
SUPPLIER_MATCH = "lower(supplier_city) = lower(city_name) AND lower(supplier_state) = lower(state_abbr)"

# The remaining constants are common table expressions (CTEs) for use in a WITH clause.

AFFECTED = """
affected(city, state) AS (
    VALUES ('concord', 'ky'), ('georgetown', 'ky'), ('ashland', 'ky'), ('oakland', 'ca'),
           ('pleasant hill', 'ca'), ('arlington', 'tx'), ('brownsville', 'tx')
)"""

GEOGRAPHY = f"""
lookup AS (
    SELECT {clean("city_name")} AS city, {clean("state_abbr")} AS state,
           geo_location.lat, geo_location.lon
    FROM us_cities WHERE city_name IS NOT NULL AND state_abbr IS NOT NULL
),
points AS (SELECT DISTINCT * FROM lookup WHERE lat IS NOT NULL AND lon IS NOT NULL),
typed AS (
    SELECT *, {clean("customer_city")} AS city, {clean("customer_state")} AS state
    FROM customer_address
),
homes AS (SELECT * FROM typed JOIN points USING (city, state)),
lowest_homes AS (
    SELECT * FROM homes QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY lat, lon) = 1
),
sites AS (
    SELECT DISTINCT s.*, geo_location.lat, geo_location.lon
    FROM supplier_info s JOIN us_cities ON {SUPPLIER_MATCH}
    WHERE geo_location.lat IS NOT NULL AND geo_location.lon IS NOT NULL
),
distances AS (
    SELECT customer_id, supplier_id, min({distance_miles("h", "s")}) AS miles
    FROM homes h, sites s WHERE customer_id IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY miles, supplier_id) = 1
)"""

LIKES = """
likes AS (
    SELECT DISTINCT customer_id, tag_property AS tag
    FROM customer_survey JOIN recipe_tags USING (tag_id)
    WHERE is_active AND customer_id IS NOT NULL AND tag_property IS NOT NULL
)"""

TAGGED_RECIPES = """
carried AS (
    SELECT DISTINCT recipe_id, tag FROM (SELECT recipe_id, unnest(tag_list) AS tag FROM recipe)
    WHERE tag IS NOT NULL
)"""

EVENTS = f"""
delivered AS (
    SELECT *, lower({payload_field("event")}) AS action, {payload_field("recipe_id")} AS recipe_id
    FROM website_activity
),
once AS (SELECT DISTINCT * FROM delivered),
timeline AS (
    SELECT *,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY event_timestamp, event_id, event_details, customer_id) AS n,
           min(event_timestamp::DATE) OVER (PARTITION BY session_id) AS session_day
    FROM once WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""

LINES = f"""
lines AS (
    SELECT c_custkey AS customer_key, upper(c_mktsegment) AS segment, o_orderkey AS order_key,
           o_orderdate::DATE AS order_date, upper(o_orderpriority) AS priority,
           l_partkey AS part_key, l_quantity AS part_quantity, {PRICE} AS price,
           rank() OVER (PARTITION BY c_custkey, upper(o_orderpriority)
                        ORDER BY {PRICE} DESC NULLS FIRST) AS place
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
),
urgent_lines AS (SELECT * FROM lines WHERE segment = 'AUTOMOBILE' AND priority = '1-URGENT')"""

LINE_TOTALS = """
    max(order_date) AS last_order_date,
    string_agg(order_key, ', ' ORDER BY place, order_key) AS order_numbers,
    sum(price)::DOUBLE AS total_spent"""


def line_slots(*ranks: int) -> str:
    """Return aggregates that pivot the part key, quantity and cost of ``LINES`` at each rank."""
    measures = {
        "key": "part_key",
        "quantity": "part_quantity",
        "total_cost": "price::DOUBLE",
    }
    return ", ".join(
        f"max({value}) FILTER (place = {rank}) AS part_{slot}_{name}"
        for slot, rank in enumerate(ranks, start=1)
        for name, value in measures.items()
    )
