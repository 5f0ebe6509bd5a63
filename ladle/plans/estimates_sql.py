"""DuckDB reference queries for the exact values that ``ladle.plans.estimates`` approximates."""

from ladle.plans import common_sql as sql

EXACT_ACTIVE_AUDIENCE = """
SELECT event_day, count(DISTINCT session_id) FILTER (age < 1) AS sessions_1d,
       count(DISTINCT session_id) FILTER (age < 7) AS sessions_7d,
       count(DISTINCT customer_id) FILTER (age < 1) AS customers_1d,
       count(DISTINCT customer_id) FILTER (age < 7) AS customers_7d,
       count(DISTINCT customer_id) FILTER (age < 28) AS customers_28d
FROM (SELECT *, event_day - event_timestamp::DATE AS age
      FROM (SELECT DISTINCT event_timestamp::DATE AS event_day FROM website_activity),
           website_activity)
WHERE age >= 0 GROUP BY 1
"""

SESSION_LENGTHS_BY_DAY = f"""
SELECT session_day, list(duration ORDER BY duration) AS durations
FROM (SELECT min(event_timestamp)::DATE AS session_day,
             {sql.seconds_between("min(event_timestamp)", "max(event_timestamp)")} AS duration
      FROM website_activity WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
      GROUP BY session_id)
GROUP BY 1
"""

EXACT_SEARCH_COUNTS = f"""
WITH {sql.EVENTS}
SELECT {sql.clean(sql.payload_field("query"))} AS search_term, count(*) AS searches
FROM delivered WHERE action = 'search' AND search_term <> '' GROUP BY 1
"""

EXACT_TAG_REACH = f"""
WITH {sql.LIKES}, {sql.TAGGED_RECIPES}, {sql.EVENTS},
audience AS (
    SELECT tag, customer_id, true AS likes_it FROM likes
    UNION ALL
    SELECT tag, customer_id, false FROM delivered JOIN carried USING (recipe_id)
    WHERE action = 'view_recipe' AND customer_id IS NOT NULL
)
SELECT tag, count(DISTINCT customer_id) FILTER (likes_it) AS likers,
       count(DISTINCT customer_id) FILTER (NOT likes_it) AS viewers,
       count(DISTINCT customer_id) AS reach
FROM audience GROUP BY 1
"""
