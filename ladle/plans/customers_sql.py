"""DuckDB reference queries for ``ladle.plans.customers``."""

from ladle.plans import common_sql as sql

CUSTOMER_PROFILE = f"""
WITH {sql.GEOGRAPHY}, {sql.LIKES}
SELECT customer_id,
       (SELECT count(*) FROM customer_address WHERE customer_id = c.customer_id) AS addresses,
       (SELECT count(*) FROM customer_survey WHERE customer_id = c.customer_id AND is_active)
           AS active_answers,
       (SELECT min(tag) FROM likes WHERE customer_id = c.customer_id) AS first_tag,
       supplier_id, miles AS distance_in_miles,
       (SELECT count(DISTINCT session_id) FROM website_activity WHERE customer_id = c.customer_id)
           AS sessions,
       (SELECT max(event_timestamp) FROM website_activity WHERE customer_id = c.customer_id)
           AS last_seen
FROM customer_data c LEFT JOIN nearest USING (customer_id)
"""

DUPLICATE_CUSTOMERS = f"""
WITH RECURSIVE claims AS (
    SELECT customer_id, [{sql.clean("email")}] AS texts FROM customer_data
    UNION
    SELECT customer_id, [{sql.clean("first_name")}, {sql.clean("last_name")},
                         {sql.clean("customer_city")}, {sql.clean("customer_state")}]
    FROM customer_data JOIN customer_address USING (customer_id)
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM claims a JOIN claims b USING (texts)
    WHERE list_count(texts) = len(texts) AND NOT list_contains(texts, '')
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customer_data
    UNION SELECT customer_id, b FROM reached JOIN links ON other = a
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY 1
"""

WEEKLY_RETENTION = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('week', event_timestamp)::DATE AS week
    FROM website_activity WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
expected AS (
    SELECT *, unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1)) AS weeks_later
    FROM (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY 1)
)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(week) AS active_customers,
       count(week) / count(*) AS retention
FROM expected e
LEFT JOIN active a ON a.customer_id = e.customer_id AND week = cohort_week + 7 * weeks_later::INT
GROUP BY 1, 2
"""
