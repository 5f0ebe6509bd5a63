"""DuckDB reference queries for ``ladle.plans.delivery``, using all-pairs comparisons."""

from ladle.plans import common_sql as sql
from ladle.plans.reports_sql import BEST_MATCHES

DISTANCE_MATRIX = f"""
WITH {sql.GEOGRAPHY}
SELECT city AS customer_city, state AS customer_state, lower(s.supplier_city) AS supplier_city,
       lower(s.supplier_state) AS supplier_state, min({sql.distance_miles("h", "s")}) AS distance_in_miles
FROM (SELECT DISTINCT city, state, lat, lon FROM homes) h, sites s GROUP BY 1, 2, 3, 4
"""

NEAREST_FACILITY = f"""
WITH {BEST_MATCHES}
SELECT customer_id, address_id, supplier_id, miles AS distance_in_miles FROM best_matches
"""

BACKUP_SUPPLIERS = f"""
WITH {sql.GEOGRAPHY}
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY miles, supplier_id) AS supplier_rank,
       supplier_id, miles AS distance_in_miles
FROM distances QUALIFY supplier_rank <= 3
"""

SUPPLIERS_WITHIN_RADIUS = f"""
WITH {sql.GEOGRAPHY}
SELECT customer_id, count(*) FILTER (miles <= 25) AS within_25,
       count(*) FILTER (miles <= 50) AS within_50, count(*) FILTER (miles <= 100) AS within_100
FROM (SELECT DISTINCT customer_id FROM homes WHERE customer_id IS NOT NULL)
LEFT JOIN distances USING (customer_id) GROUP BY 1
"""

SUPPLIER_CATCHMENTS = f"""
WITH {sql.GEOGRAPHY}
SELECT supplier_id, count(miles) AS customers, avg(miles) AS mean_miles,
       median(miles) AS median_miles, max(miles) AS max_miles
FROM supplier_info LEFT JOIN nearest USING (supplier_id) GROUP BY 1
"""

COVERAGE_BY_STATE = f"""
WITH {sql.GEOGRAPHY},
per_address AS (
    SELECT address_id, city, state, min({sql.distance_miles("h", "s")}) AS miles
    FROM homes h LEFT JOIN sites s ON true GROUP BY ALL
),
levels AS (
    SELECT 'city' AS area_level, state, city, miles FROM per_address
    UNION ALL SELECT 'state', state, '', miles FROM per_address
    UNION ALL SELECT 'total', '', '', miles FROM per_address
)
SELECT area_level, state, city, count(*) AS addresses, count(*) FILTER (miles <= 50) AS covered,
       avg(miles) AS mean_miles
FROM levels GROUP BY ALL
"""

OUTAGE_REASSIGNMENT = f"""
WITH {sql.GEOGRAPHY}, {sql.AFFECTED},
closed AS (
    SELECT supplier_id FROM supplier_info WHERE {sql.is_affected("supplier_city", "supplier_state")}
),
fallback AS (
    SELECT * FROM distances ANTI JOIN closed USING (supplier_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY miles, supplier_id) = 1
)
SELECT customer_id, n.supplier_id AS old_supplier_id, n.miles AS old_miles,
       f.supplier_id AS new_supplier_id, f.miles AS new_miles,
       round(f.miles - n.miles, 2) AS extra_miles
FROM nearest n LEFT JOIN fallback f USING (customer_id) WHERE n.supplier_id IN (FROM closed)
"""

CUSTOMERS_NEAR_AFFECTED_PLACES = f"""
WITH {sql.GEOGRAPHY}, {sql.AFFECTED}
SELECT customer_id, email, p.city AS affected_city, p.state AS affected_state,
       {sql.distance_miles("h", "p")} AS distance_in_miles
FROM homes h JOIN customer_data USING (customer_id), (FROM points NATURAL JOIN affected) p
WHERE distance_in_miles <= 50
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_in_miles, p.city) = 1
"""
