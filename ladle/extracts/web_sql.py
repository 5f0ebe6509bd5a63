"""DuckDB SQL equivalents of the extracts in ``ladle.extracts.web``."""

from ladle.plans import common_sql as sql

EVENTS_MENTIONING_VIEWS = f"SELECT * FROM website_activity WHERE {sql.MENTIONS_VIEW}"

EVENT_RECIPES = f"SELECT event_id, {sql.payload_field('recipe_id')} AS recipe_id FROM website_activity"

DAILY_PAYLOAD_HEALTH = """
SELECT event_timestamp::DATE AS event_day, count(*) AS deliveries,
       count(*) FILTER (json_valid(event_details)) AS parsed
FROM website_activity GROUP BY 1
"""

DAILY_SIGNED_IN_ROWS = """
SELECT event_timestamp::DATE AS event_day, count(customer_id) AS signed_in
FROM website_activity GROUP BY 1
"""

RETRY_DELAYS = f"""
SELECT event_id, count(*) AS deliveries,
       {sql.seconds_between("min(event_timestamp)", "max(event_timestamp)")} AS delay_seconds
FROM website_activity GROUP BY 1 HAVING deliveries > 1
"""

LATEST_EVENT = """
SELECT event_id, event_timestamp FROM website_activity WHERE event_timestamp IS NOT NULL
ORDER BY event_timestamp DESC, event_id LIMIT 1
"""
