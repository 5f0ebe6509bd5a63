"""DuckDB batch queries that compute the final tables of ``ladle.streaming.web``."""

from ladle.plans import common_sql as sql

STREAM_ACTIVITY_MERGE = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM website_activity
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY event_timestamp, session_id, event_details, customer_id) = 1
"""

_FIRST_VIEW = f"min(event_timestamp) FILTER ({sql.MENTIONS_VIEW})"

STREAM_SESSION_STATE = f"""
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       {sql.seconds_between("started_at", "ended_at")} AS duration_seconds,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER ({sql.MENTIONS_VIEW}) AS views,
       {sql.seconds_between("started_at", _FIRST_VIEW)} AS seconds_to_first_view
FROM website_activity WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_TOP_RECIPES = f"""
WITH {sql.EVENTS},
counts AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, recipe_id,
           count(DISTINCT event_id) AS views
    FROM delivered
    WHERE action = 'view_recipe' AND recipe_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, recipe_id) AS view_rank,
       recipe_id, recipe_name, views
FROM counts LEFT JOIN recipe USING (recipe_id) QUALIFY view_rank <= 3
"""

STREAM_SEARCH_OUTCOMES = f"""
WITH {sql.EVENTS}
SELECT s.session_id, s.event_id AS search_event_id, s.event_timestamp AS searched_at,
       v.event_timestamp AS viewed_at, v.recipe_id
FROM (FROM timeline WHERE action = 'search') s
LEFT JOIN (FROM timeline WHERE action = 'view_recipe') v
    ON v.session_id = s.session_id AND v.event_timestamp > s.event_timestamp
   AND v.event_timestamp <= s.event_timestamp + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY s.session_id, s.event_id, s.event_timestamp
                           ORDER BY v.event_timestamp, v.event_id, v.recipe_id) = 1
"""
