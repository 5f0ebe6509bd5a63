"""DuckDB reference query for ``ladle.plans.privacy``."""

PURGE_DELETED_CUSTOMERS = """
WITH marked AS (
    SELECT *, customer_id IS NOT NULL
              AND customer_id NOT IN (SELECT customer_id FROM customer_data) AS deleted
    FROM (SELECT 'website_activity' AS source_table, customer_id, session_id FROM website_activity
          UNION ALL SELECT 'customer_address', customer_id, NULL FROM customer_address
          UNION ALL SELECT 'customer_survey', customer_id, NULL FROM customer_survey)
),
judged AS (
    SELECT *, customer_id IS NULL
              AND EXISTS (FROM marked d WHERE d.deleted AND d.session_id = m.session_id) AS trace
    FROM marked m
)
SELECT source_table, count(DISTINCT customer_id) FILTER (deleted) AS deleted_customers,
       count(*) FILTER (deleted) AS erased_customer_rows,
       count(*) FILTER (trace) AS erased_anonymous_rows,
       count(*) FILTER (NOT deleted AND NOT trace) AS kept_rows
FROM (VALUES ('customer_address'), ('customer_survey'), ('website_activity')) t(source_table)
LEFT JOIN judged USING (source_table) GROUP BY source_table
"""
