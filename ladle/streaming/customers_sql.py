"""DuckDB batch queries that compute the final tables of ``ladle.streaming.customers``."""

from ladle.plans import common_sql as sql

STREAM_NEAREST_SUPPLIER = f"""
WITH {sql.GEOGRAPHY}
SELECT customer_id, address_id, supplier_id, {sql.distance_miles("h", "s")} AS distance_in_miles
FROM homes h, sites s WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY distance_in_miles, supplier_id, address_id) = 1
"""

STREAM_CUSTOMER_PREFERENCES = """
SELECT customer_id, food_pref_count, tags[1] AS pref_1, tags[2] AS pref_2, tags[3] AS pref_3
FROM (SELECT customer_id, count(*) AS food_pref_count,
             list(DISTINCT tag_property ORDER BY tag_property) AS tags
      FROM customer_survey LEFT JOIN recipe_tags USING (tag_id)
      WHERE is_active AND customer_id IS NOT NULL GROUP BY 1)
"""

STREAM_TOP_URGENT_LINES = f"""
WITH {sql.LINES}
SELECT customer_key, count(*) AS kept_lines, {sql.LINE_TOTALS}
FROM urgent_lines WHERE place <= 3 GROUP BY 1
"""
