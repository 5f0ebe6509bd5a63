"""DuckDB reference queries for ``ladle.plans.places``.

Spelling repair has no reference query because DuckDB measures edit distance in bytes.
"""

from ladle.plans import common_sql as sql
from ladle.plans.reports_sql import ANCHORED

GEOCODE_ADDRESSES = f"""
WITH {sql.GEOGRAPHY}
SELECT a.address_id, a.customer_id, lat, lon,
       (SELECT count(*) FROM homes h WHERE h.address_id = a.address_id) AS candidate_points
FROM customer_address a LEFT JOIN lowest_homes USING (address_id)
"""

GEOCODE_SUPPLIERS = f"""
SELECT s.*, geo_location.lat, geo_location.lon
FROM supplier_info s JOIN us_cities ON {sql.SUPPLIER_MATCH}
"""

GEOCODE_CUSTOMERS = f"""
SELECT a.*, geo_location.lat, geo_location.lon
FROM customer_address a JOIN (SELECT DISTINCT * FROM us_cities) ON {sql.ADDRESS_MATCH}
"""

GEOCODE_KEEP_UNMATCHED = f"""
SELECT a.*, geo_location.lat, geo_location.lon
FROM customer_address a LEFT JOIN us_cities ON {sql.ADDRESS_MATCH_UPPER}
"""

_ADDRESS_COUNT = (
    "(SELECT count(*) FROM typed a WHERE a.city = p.city AND a.state = p.state)"
)

UNIQUE_PLACES = f"""
WITH {sql.GEOGRAPHY}
SELECT city_name, state_abbr, lat, lon, {_ADDRESS_COUNT} AS addresses
FROM (SELECT *, {sql.clean("city_name")} AS city, {sql.clean("state_abbr")} AS state,
             geo_location.lat, geo_location.lon
      FROM (SELECT DISTINCT * FROM us_cities)) p
WHERE city IS NOT NULL AND state IS NOT NULL
"""

ANCHOR_LOCATION = f"""
WITH {sql.GEOGRAPHY}
SELECT *, {_ADDRESS_COUNT} AS addresses
FROM (SELECT 'chicago' AS city, 'il' AS state, * FROM ({sql.anchor("CHICAGO", "IL")})
      UNION ALL SELECT 'gary', 'in', * FROM ({sql.anchor("GARY", "IN")})) p
"""

CUSTOMERS_IN_PLACES = f"""
WITH {sql.AFFECTED}
SELECT customer_id, first_name || ' ' || last_name AS customer_name, customer_city, customer_state
FROM customer_address JOIN customer_data USING (customer_id)
WHERE {sql.is_affected("customer_city", "customer_state")}
"""

ANCHOR_DISTANCES = f"WITH {ANCHORED} SELECT * FROM anchored"

GEOCODE_AUDIT = f"""
WITH {sql.GEOGRAPHY},
named AS (
    SELECT 'customer_address' AS source_table, city, state, false AS padded FROM typed
    UNION ALL
    SELECT 'supplier_info', {sql.clean("supplier_city")}, {sql.clean("supplier_state")},
           NOT EXISTS (FROM us_cities WHERE {sql.SUPPLIER_MATCH})
    FROM supplier_info
),
judged AS (
    SELECT source_table,
           CASE WHEN coalesce(city, '') = '' OR coalesce(state, '') = '' THEN 'blank'
                WHEN NOT EXISTS (FROM lookup l WHERE l.city = n.city AND l.state = n.state)
                    THEN 'unknown'
                WHEN padded THEN 'padded'
                ELSE CASE (SELECT count(*) FROM points p
                           WHERE p.city = n.city AND p.state = n.state)
                     WHEN 0 THEN 'no_point' WHEN 1 THEN 'located' ELSE 'ambiguous' END
           END AS outcome
    FROM named n
)
SELECT source_table, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share
FROM judged GROUP BY 1, 2
"""

AMBIGUOUS_PLACES = f"""
WITH {sql.GEOGRAPHY},
spreads AS (
    SELECT city, state, count(DISTINCT (a.lat, a.lon)) AS n, max({sql.distance_miles("a", "b")}) AS miles
    FROM points a JOIN points b USING (city, state) GROUP BY ALL
)
SELECT p.*, coalesce(n, 0) AS distinct_points, miles AS spread_miles, {_ADDRESS_COUNT} AS addresses
FROM (SELECT city, state, count(*) AS lookup_rows FROM lookup GROUP BY ALL) p
LEFT JOIN spreads USING (city, state)
WHERE lookup_rows > 1
"""
