"""DuckDB reference queries for ``ladle.plans.orders``."""

from ladle.plans import common_sql as sql

RANKED_ORDER_LINES = f"""
WITH {sql.LINES}
SELECT customer_key, order_key, order_date, part_key, part_quantity, price::DOUBLE AS part_price,
       place AS price_ranking
FROM urgent_lines
"""

TOP_LINES_SUMMARY = f"""
WITH {sql.LINES}
SELECT customer_key, priority, segment, {sql.LINE_TOTALS}, {sql.line_slots(1, 2, 3)}
FROM lines WHERE place <= 3 AND priority IS NOT NULL GROUP BY 1, 2, 3
"""

URGENT_SPEND_ROLLUP = f"""
WITH {sql.LINES},
levels AS (
    SELECT * REPLACE (unnest([coalesce(segment, 'unknown'), 'all']) AS segment)
    FROM (SELECT *, unnest([coalesce(year(order_date)::VARCHAR, 'unknown'), 'all']) AS order_year
          FROM lines)
)
SELECT segment, order_year, coalesce(sum(price), 0)::DOUBLE AS total_spent,
       coalesce(sum(price) FILTER (priority = '1-URGENT'), 0)::DOUBLE AS urgent_spent,
       count(DISTINCT customer_key) FILTER (priority = '1-URGENT') AS urgent_customers,
       urgent_spent / nullif(total_spent, 0) AS urgent_share
FROM levels GROUP BY 1, 2
"""

URGENT_SPEND_CONCENTRATION = f"""
WITH {sql.LINES},
spenders AS (
    SELECT customer_key, segment, coalesce(sum(price), 0) AS spent
    FROM lines WHERE priority = '1-URGENT' AND segment IS NOT NULL GROUP BY ALL
)
SELECT customer_key, segment, spent::DOUBLE AS urgent_spent, rank() OVER most_first AS spend_rank,
       sum(spent) OVER most_first / nullif(sum(spent) OVER (PARTITION BY segment), 0)
           AS cumulative_share
FROM spenders WINDOW most_first AS (PARTITION BY segment ORDER BY spent DESC)
"""
