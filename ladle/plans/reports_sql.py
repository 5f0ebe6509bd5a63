"""DuckDB SQL equivalents of the plans in ``ladle.plans.reports``."""

from ladle.plans import common_sql as sql

BEST_MATCHES = f"""
best_matches AS (
    SELECT a.* EXCLUDE (lat, lon), s.* EXCLUDE (lat, lon), {sql.distance_miles("a", "s")} AS miles
    FROM (SELECT a.*, geo_location.lat, geo_location.lon
          FROM customer_address a JOIN us_cities ON {sql.ADDRESS_MATCH}) a,
         (SELECT s.*, geo_location.lat, geo_location.lon
          FROM supplier_info s JOIN us_cities ON {sql.SUPPLIER_MATCH}) s
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY miles, supplier_id, address_id) = 1
)"""

COMBINATIONS = f"""
matched AS (
    SELECT customer_id
    FROM customer_address JOIN (SELECT DISTINCT * FROM us_cities) ON {sql.ADDRESS_MATCH}
    WHERE customer_id IS NOT NULL
),
combinations AS (
    SELECT customer_id, list(tag_property ORDER BY tag_property) AS tags
    FROM matched JOIN customer_survey USING (customer_id) JOIN recipe_tags USING (tag_id)
    GROUP BY ALL
)"""

RUNNING = f"""
running AS (
    SELECT *,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY event_timestamp, event_id, event_details) AS event_position,
           min(event_timestamp) OVER by_id AS first_session_event,
           max(event_timestamp) OVER by_id AS last_session_event
    FROM website_activity WINDOW by_id AS (PARTITION BY session_id ORDER BY event_id)
),
spans AS (SELECT {sql.seconds_between("first_session_event", "last_session_event")} AS span FROM running),
view_positions AS (
    SELECT event_id, min(event_position) OVER (PARTITION BY event_id) AS lowest
    FROM running WHERE {sql.MENTIONS_VIEW}
)"""

ANCHORED = f"""
anchored AS (
    SELECT a.*,
           round({sql.distance_metres("geo_location", "chicago")} / 1609)::BIGINT AS chicago_distance_miles,
           round({sql.distance_metres("geo_location", "gary")} / 1609)::BIGINT AS gary_distance_miles
    FROM customer_address a LEFT JOIN us_cities ON {sql.ADDRESS_MATCH_UPPER},
         ({sql.anchor("CHICAGO", "IL")}) chicago, ({sql.anchor("GARY", "IN")}) gary
)"""

NEAREST_SUPPLIER = f"""
WITH {BEST_MATCHES}
SELECT customer_id, first_name, last_name, customer_city, customer_state, supplier_id,
       supplier_name, supplier_city, supplier_state, miles AS distance_in_miles
FROM best_matches JOIN customer_data USING (customer_id)
ORDER BY last_name, first_name, customer_id
"""

CUSTOMER_PREFERENCES = f"""
WITH {COMBINATIONS}
SELECT customer_id, email, first_name, tags[1] AS pref_1, tags[2] AS pref_2, tags[3] AS pref_3
FROM combinations JOIN customer_data USING (customer_id)
"""

RECIPE_SUGGESTION = f"""
WITH {sql.TAGGED_RECIPES}, firsts AS (SELECT tag, min(recipe_id) AS recipe_id FROM carried GROUP BY ALL)
SELECT p.*, recipe_id, recipe_name
FROM ({CUSTOMER_PREFERENCES}) p LEFT JOIN firsts ON tag = pref_1 LEFT JOIN recipe USING (recipe_id)
"""

AFFECTED_CUSTOMERS = f"""
WITH {sql.AFFECTED}, {ANCHORED},
answers AS (
    SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active
    GROUP BY ALL
)
SELECT first_name || ' ' || last_name AS customer_name, customer_city, customer_state,
       food_pref_count, chicago_distance_miles, gary_distance_miles
FROM anchored JOIN customer_data USING (customer_id) JOIN answers USING (customer_id)
WHERE {sql.is_affected("customer_city", "customer_state")}
"""

SITE_METRICS = f"""
WITH {RUNNING}
SELECT (SELECT {sql.mean_to_tenth("span")} FROM spans) AS avg_session_duration,
       (SELECT {sql.mean_to_tenth("lowest")} FROM view_positions) AS avg_searches_to_recipe_view
"""

SESSION_SUMMARY = f"""
WITH {sql.EVENTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id
                                 ORDER BY event_timestamp, event_id, event_details) AS n
    FROM once WHERE session_id IS NOT NULL
),
sessions AS (
    SELECT {sql.seconds_between("min(event_timestamp)", "max(event_timestamp)")} AS duration,
           min(n) FILTER ({sql.MENTIONS_VIEW}) AS first_view
    FROM numbered GROUP BY session_id
)
SELECT count(*) AS total_unique_sessions, {sql.mean_to_tenth("duration")} AS avg_session_duration,
       {sql.mean_to_tenth("first_view")} AS avg_first_view_position,
       (SELECT recipe_id FROM numbered WHERE {sql.MENTIONS_VIEW} AND recipe_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_viewed_recipe
FROM sessions
"""


def _top_urgent_lines_sql(*slot_ranks: int) -> str:
    return f"""
        WITH {sql.LINES}
        SELECT customer_key, {sql.LINE_TOTALS}, {sql.line_slots(*slot_ranks)}
        FROM urgent_lines WHERE place <= 3 GROUP BY customer_key
        ORDER BY last_order_date DESC NULLS FIRST, customer_key LIMIT 100
    """


TOP_URGENT_LINES = _top_urgent_lines_sql(1, 2, 2)
TOP_URGENT_LINES_CORRECTED = _top_urgent_lines_sql(1, 2, 3)
