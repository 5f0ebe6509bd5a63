"""DuckDB SQL equivalents of ``ladle.plans.tastes``."""

from ladle.plans import common_sql as sql
from ladle.plans.reports_sql import COMBINATIONS

ELIGIBLE_CUSTOMERS = f"""
WITH {COMBINATIONS} SELECT customer_id, count(*) AS matches FROM matched GROUP BY 1
"""

ACTIVE_ANSWER_COUNTS = """
SELECT customer_id, count(*) AS food_pref_count
FROM customer_survey WHERE is_active AND customer_id IS NOT NULL GROUP BY 1
"""

TOP_PREFERENCES = f"""
WITH {COMBINATIONS}
SELECT customer_id, tags[rank] AS tag_property, rank
FROM combinations, range(1, 4) r(rank) WHERE rank <= len(tags)
"""

FIRST_PREFERENCE = f"""
WITH {COMBINATIONS} SELECT customer_id, tags[1] AS tag_property FROM combinations
"""

TOP_TAGS_BY_STATE = f"""
WITH {sql.LIKES},
residents AS (
    SELECT DISTINCT customer_id, {sql.clean("customer_state")} AS state, tag
    FROM customer_address JOIN likes USING (customer_id) WHERE state <> ''
),
sizes AS (SELECT state, count(DISTINCT customer_id) AS size FROM residents GROUP BY 1)
SELECT state, tag, count(*) AS customers, count(*) / size AS customer_share,
       rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS tag_rank
FROM residents JOIN sizes USING (state) GROUP BY state, tag, size QUALIFY tag_rank <= 3
"""

TAG_AFFINITY = f"""
WITH {sql.LIKES}, counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS likers FROM likes)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS customers,
       count(*) / a.likers AS confidence_a_to_b, count(*) / b.likers AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT customer_id) FROM likes) / (a.likers * b.likers) AS lift
FROM counted a JOIN counted b USING (customer_id)
WHERE a.tag < b.tag GROUP BY a.tag, b.tag, a.likers, b.likers
"""

TAG_SUPPLY_GAP = f"""
WITH {sql.LIKES}, {sql.TAGGED_RECIPES}
SELECT tag, EXISTS (FROM recipe_tags WHERE tag_property = t.tag) AS in_dictionary,
       (SELECT count(*) FROM likes l WHERE l.tag = t.tag) AS customers,
       (SELECT count(*) FROM carried c WHERE c.tag = t.tag) AS recipes,
       (SELECT count(*) FROM likes l WHERE l.tag = t.tag)
           / nullif((SELECT count(*) FROM carried c WHERE c.tag = t.tag), 0) AS customers_per_recipe
FROM (SELECT tag FROM carried UNION SELECT tag_property FROM recipe_tags) t WHERE tag IS NOT NULL
"""

BEST_MATCHING_RECIPES = f"""
WITH {sql.LIKES}, {sql.TAGGED_RECIPES},
wishes AS (FROM likes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tag) <= 3)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, recipe_id)
           AS suggestion_rank,
       recipe_id, count(*) AS matched_tags
FROM wishes JOIN carried USING (tag) GROUP BY customer_id, recipe_id QUALIFY suggestion_rank <= 3
"""

SUPPLIER_TAG_DEMAND = f"""
WITH {sql.GEOGRAPHY}, {sql.LIKES}
SELECT supplier_id,
       row_number() OVER (PARTITION BY supplier_id ORDER BY count(*) DESC, tag) AS tag_rank,
       tag, count(*) AS customers
FROM nearest JOIN likes USING (customer_id) GROUP BY supplier_id, tag QUALIFY tag_rank <= 3
"""

PREFERENCE_VIEW_MATCH = f"""
WITH {sql.LIKES}, {sql.TAGGED_RECIPES}, {sql.EVENTS},
judged AS (
    SELECT customer_id,
           EXISTS (FROM likes l JOIN carried c USING (tag)
                   WHERE l.customer_id = v.customer_id AND c.recipe_id = v.recipe_id) AS hit
    FROM once v
    WHERE action = 'view_recipe' AND recipe_id IN (SELECT recipe_id FROM recipe)
      AND customer_id IN (SELECT customer_id FROM likes)
)
SELECT customer_id, count(*) AS views, count(*) FILTER (hit) AS matching_views,
       avg(hit::INT) AS match_share
FROM judged GROUP BY 1
"""
