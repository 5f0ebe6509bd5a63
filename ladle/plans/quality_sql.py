"""DuckDB SQL equivalents of the plans in ``ladle.plans.quality``."""

from ladle.plans import common_sql as sql

_IS_OBJECT = (
    "(CASE WHEN json_valid(event_details) THEN json_type(event_details) = 'OBJECT' END)"
)


def _foreign_key_check_sql(
    fk_name: str, child_table: str, key: str, parent_table: str
) -> str:
    is_orphan = f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent_table})"
    return f"""
        SELECT '{fk_name}' AS link, count(*) AS row_count, count(*) - count({key}) AS null_rows,
               count(*) FILTER ({is_orphan}) AS orphan_rows,
               count(DISTINCT {key}) FILTER ({is_orphan}) AS orphan_values
        FROM {child_table}"""


BROKEN_REFERENCES = f"""
WITH {sql.EVENTS}
{_foreign_key_check_sql("address_customer", "customer_address", "customer_id", "customer_data")}
UNION ALL {_foreign_key_check_sql("survey_customer", "customer_survey", "customer_id", "customer_data")}
UNION ALL {_foreign_key_check_sql("activity_customer", "website_activity", "customer_id", "customer_data")}
UNION ALL {_foreign_key_check_sql("survey_tag", "customer_survey", "tag_id", "recipe_tags")}
UNION ALL {_foreign_key_check_sql("activity_recipe", "delivered", "recipe_id", "recipe")}
"""

LOAD_ACTIVITY = f"""
WITH {sql.EVENTS}
SELECT event_id, session_id, event_timestamp, customer_id, event_timestamp::DATE AS event_day,
       action, recipe_id, {sql.payload_field("query")} AS search_query, {sql.payload_field("page")} AS page,
       {sql.payload_field("device")} AS device
FROM timeline
WHERE CASE WHEN {_IS_OBJECT} THEN json_type(event_details, '$.event') = 'VARCHAR' END
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH objects AS MATERIALIZED (FROM website_activity WHERE {_IS_OBJECT}),
fields AS (
    SELECT event_timestamp, unnest(json_keys(event_details)) AS field_name,
           unnest(json_type(event_details, '$.*')) AS type
    FROM objects
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS row_count, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM fields GROUP BY 1, 2
"""

EVENT_LATENESS = f"""
WITH firsts AS (
    SELECT event_id, min(event_timestamp) AS time FROM website_activity
    WHERE event_timestamp IS NOT NULL GROUP BY 1
)
SELECT time::DATE AS event_day, count(*) AS events, count(*) FILTER (late > 60) AS over_minute,
       count(*) FILTER (late > 3600) AS over_hour, count(*) FILTER (late > 86400) AS over_day,
       max(late) AS max_late_seconds
FROM (SELECT time, {sql.seconds_between("time", "max(time) OVER (ORDER BY event_id)")} AS late FROM firsts)
GROUP BY 1
"""

LOAD_ORDER_FACTS = f"""
SELECT l_orderkey AS order_key, l_linenumber::BIGINT AS line_number, c_custkey AS customer_key,
       upper(c_mktsegment) AS segment, upper(o_orderpriority) AS priority,
       o_orderdate::DATE AS order_date, date_trunc('month', o_orderdate)::DATE AS order_month,
       l_partkey AS part_key, l_quantity AS part_quantity, {sql.PRICE}::DOUBLE AS part_price
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL AND isfinite(l_extendedprice)
"""

PAYLOAD_STORE = """
WITH found AS (
    SELECT event_id, path, CASE WHEN json_valid(event_details) THEN event_details END AS payload,
           CASE WHEN path LIKE '[%' THEN '$' ELSE '$.' END || path AS rooted,
           replace(lower(json_type(payload, rooted)), 'varchar', 'string') AS own_kind,
           regexp_replace(own_kind, 'u?bigint|double', 'number') AS kind,
           json_extract_string(payload, rooted) AS value
    FROM website_activity,
         unnest(['recipe_id', 'banner.recipe_id', 'filters', 'filters[1]', 'build', 'fatal',
                 '[0].event']) t(path)
)
SELECT event_id, path, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN value END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value
FROM found WHERE kind IS NOT NULL
"""
