"""DuckDB SQL equivalents of the plans in ``ladle.plans.recipes`` that can be expressed in SQL."""

from ladle.plans import common_sql as sql

TRENDING_RECIPES = f"""
WITH {sql.EVENTS},
views AS (
    SELECT recipe_id, event_timestamp::DATE AS viewed_on FROM once
    WHERE action = 'view_recipe' AND recipe_id IS NOT NULL AND event_timestamp IS NOT NULL
),
counted AS (
    SELECT event_day, recipe_id,
           count(*) FILTER (event_day - viewed_on BETWEEN 0 AND 6) AS recent_views,
           count(*) FILTER (event_day - viewed_on BETWEEN 7 AND 13) AS earlier_views,
           recent_views - earlier_views AS growth
    FROM (SELECT DISTINCT viewed_on AS event_day FROM views), views GROUP BY 1, 2
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY growth DESC, recipe_id) AS trend_rank,
       recipe_id, recent_views, earlier_views, growth
FROM counted WHERE growth > 0 QUALIFY trend_rank <= 10
"""

RECIPE_DWELL_TIME = f"""
WITH {sql.EVENTS},
stays AS (
    SELECT v.recipe_id, {sql.seconds_between("v.event_timestamp", "e.event_timestamp")} AS dwell
    FROM timeline v LEFT JOIN timeline e ON e.session_id = v.session_id AND e.n = v.n + 1
    WHERE v.action = 'view_recipe' AND v.recipe_id IS NOT NULL
)
SELECT recipe_id, count(*) AS views, count(*) - count(dwell) AS exits,
       median(dwell) AS median_seconds, avg(dwell) AS mean_seconds
FROM stays GROUP BY 1
"""

VIEW_STEPS = f"""
WITH {sql.EVENTS},
steps AS (
    SELECT *, lead(recipe_id) OVER (PARTITION BY session_id ORDER BY n) AS next_recipe_id
    FROM timeline WHERE action = 'view_recipe' AND recipe_id IS NOT NULL
)
SELECT recipe_id, next_recipe_id, count(DISTINCT session_id) AS sessions
FROM steps WHERE recipe_id <> next_recipe_id GROUP BY 1, 2
"""

VIEWED_NEXT = f"""
SELECT recipe_id,
       row_number() OVER (PARTITION BY recipe_id ORDER BY sessions DESC, next_recipe_id)
           AS next_rank,
       next_recipe_id, sessions
FROM ({VIEW_STEPS}) QUALIFY next_rank <= 5
"""

SIMILAR_RECIPES = f"""
WITH {sql.TAGGED_RECIPES}, sized AS (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS n FROM carried)
SELECT a.recipe_id AS recipe_id_a, b.recipe_id AS recipe_id_b,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (tag) WHERE a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.n, b.n HAVING similarity >= 0.8
"""

RECIPE_FAMILIES = f"""
WITH RECURSIVE pairs(a, b) AS (SELECT recipe_id_a, recipe_id_b FROM ({SIMILAR_RECIPES})),
links AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
reached(recipe_id, other) AS (
    SELECT recipe_id, recipe_id FROM recipe
    UNION SELECT recipe_id, b FROM reached JOIN links ON other = a
)
SELECT recipe_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY 1
"""
