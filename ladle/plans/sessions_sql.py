"""DuckDB SQL equivalents of ``ladle.plans.sessions``, computed without slicing sessions."""

from ladle.plans import common_sql as sql
from ladle.plans.reports_sql import RUNNING, SESSION_SUMMARY, SITE_METRICS

_SPAN = f"""
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    {sql.seconds_between("min(event_timestamp)", "max(event_timestamp)")} AS duration_seconds"""

RUNNING_SESSION_BOUNDS = f"""
WITH {RUNNING}
SELECT session_id, event_id, event_timestamp, first_session_event, last_session_event FROM running
"""

MEAN_RUNNING_SPAN = f"SELECT avg_session_duration FROM ({SITE_METRICS})"

MATCHING_EVENT_POSITIONS = f"""
WITH {RUNNING}
SELECT event_id, lowest AS first_search_event_pos, count(*) AS views
FROM view_positions GROUP BY ALL
"""

MEAN_EVENT_POSITION = f"SELECT avg_searches_to_recipe_view FROM ({SITE_METRICS})"

SEQUENCE_EVENTS = f"""
WITH {RUNNING}
SELECT session_id, event_position, event_id, event_timestamp, first_session_event,
       last_session_event
FROM running
"""

SESSION_FACTS = f"""
WITH {sql.EVENTS}
SELECT session_id, first(customer_id ORDER BY n) FILTER (customer_id IS NOT NULL) AS customer_id,
       {_SPAN}, count(*) AS events, count(*) FILTER (action = 'search') AS searches,
       count(*) FILTER (action = 'view_recipe') AS views,
       count(*) FILTER (action = 'save_recipe') AS saves,
       count(DISTINCT recipe_id) FILTER (action = 'view_recipe') AS recipes_viewed,
       first(action ORDER BY n) AS entry_action, last(action ORDER BY n) AS exit_action
FROM timeline GROUP BY 1
"""

DAILY_SITE_METRICS = f"""
WITH {sql.EVENTS},
sessions AS (
    SELECT session_day, {_SPAN}, min(n) FILTER ({sql.MENTIONS_VIEW}) AS first_view
    FROM timeline GROUP BY session_day, session_id
),
favourites AS (
    SELECT session_day, recipe_id FROM timeline
    WHERE {sql.MENTIONS_VIEW} AND recipe_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY session_day ORDER BY count(*) DESC, recipe_id) = 1
)
SELECT session_day, count(*) AS sessions,
       {sql.mean_to_tenth("duration_seconds")} AS avg_session_duration,
       {sql.mean_to_tenth("first_view")} AS avg_first_view_position,
       max(recipe_id) AS most_viewed_recipe
FROM sessions LEFT JOIN favourites USING (session_day) GROUP BY 1
"""

SEARCHES_BEFORE_VIEW = f"""
WITH {sql.EVENTS},
stretches AS (
    SELECT session_id, earlier_views, count(*) FILTER (action = 'search') AS searches
    FROM (SELECT *, count(*) FILTER (action = 'view_recipe') OVER (
                        PARTITION BY session_id ORDER BY n
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_views
          FROM timeline)
    GROUP BY 1, 2 HAVING bool_or(action = 'view_recipe')
)
SELECT session_id, count(*) AS views,
       arg_min(searches, earlier_views) AS searches_before_first_view,
       avg(searches) AS avg_searches_per_view
FROM stretches GROUP BY 1
"""

SESSION_FUNNEL = f"""
WITH {sql.EVENTS},
searches AS (FROM timeline WHERE action = 'search'),
views AS (
    FROM timeline v WHERE action = 'view_recipe' AND EXISTS (
        FROM searches s WHERE s.session_id = v.session_id AND s.event_timestamp < v.event_timestamp)
),
saves AS (
    FROM timeline s WHERE action = 'save_recipe' AND EXISTS (
        FROM views v WHERE v.session_id = s.session_id AND v.recipe_id = s.recipe_id
                       AND v.event_timestamp < s.event_timestamp)
)
SELECT session_day, count(*) AS sessions,
       count(*) FILTER (session_id IN (SELECT session_id FROM searches)) AS searched,
       count(*) FILTER (session_id IN (SELECT session_id FROM views)) AS viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM saves)) AS saved
FROM timeline WHERE n = 1 GROUP BY 1
"""

INACTIVITY_VISITS = f"""
WITH {sql.EVENTS},
paused AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY n)
                                + INTERVAL 30 MINUTES AS after_pause
    FROM timeline
)
SELECT session_id, visit_number, {_SPAN}, count(*) AS events
FROM (SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY n)
                    AS visit_number
      FROM paused)
GROUP BY 1, 2
"""

BURST_SESSIONS = f"""
WITH {sql.EVENTS},
sliding AS (
    SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(event_timestamp)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM timeline
)
SELECT session_id, count(*) AS events, max(recent) AS peak_events,
       first(event_timestamp ORDER BY recent DESC, event_timestamp) AS peak_at
FROM sliding GROUP BY 1 HAVING peak_events >= 30
"""

HUMAN_SESSION_SUMMARY = f"""
WITH humans AS (FROM website_activity ANTI JOIN ({BURST_SESSIONS}) USING (session_id))
SELECT * FROM (WITH website_activity AS (FROM humans) SELECT * FROM ({SESSION_SUMMARY}))
"""

PATHS_TO_RECIPE = f"""
WITH {sql.EVENTS},
paths AS (
    SELECT *, concat_ws('>', lag(step, 3, 'start') OVER w, lag(step, 2, 'start') OVER w,
                        lag(step, 1, 'start') OVER w) AS path
    FROM (SELECT *, coalesce(action, 'unknown') AS step FROM timeline)
    WINDOW w AS (PARTITION BY session_id ORDER BY n)
)
SELECT path, count(*) AS views, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER () AS view_share
FROM paths WHERE action = 'view_recipe' GROUP BY 1
"""

SEARCH_ATTRIBUTION = f"""
WITH {sql.EVENTS},
searches AS (
    SELECT session_id, n, coalesce({sql.clean(sql.payload_field("query"))}, '') AS search_term
    FROM timeline WHERE action = 'search'
),
credits AS (
    SELECT s.*, v.recipe_id
    FROM (FROM timeline WHERE action = 'view_recipe') v
    ASOF JOIN searches s ON v.session_id = s.session_id AND v.n > s.n
),
favourites AS (
    SELECT search_term, recipe_id FROM credits WHERE recipe_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY count(*) DESC, recipe_id) = 1
)
SELECT search_term, count(*) AS searches, count(*) - count(views) AS fruitless_searches,
       coalesce(sum(views), 0)::BIGINT AS credited_views, max(recipe_id) AS top_recipe_id
FROM searches
LEFT JOIN (SELECT session_id, n, count(*) AS views FROM credits GROUP BY ALL) USING (session_id, n)
LEFT JOIN favourites USING (search_term)
GROUP BY 1
"""

RECIPE_VIEW_POSITIONS = f"""
SELECT session_id, event_position, event_id, event_details,
       min(event_position) OVER (PARTITION BY event_id) AS first_search_event_pos
FROM (SELECT *, row_number() OVER (PARTITION BY session_id
                                   ORDER BY event_timestamp, event_id, event_details) event_position
      FROM website_activity)
WHERE {sql.MENTIONS_VIEW}
"""
