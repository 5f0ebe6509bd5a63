"""DuckDB SQL equivalents of the plans in ``ladle.plans.publishing``."""

from ladle.plans import common_sql as sql
from ladle.plans import reports_sql as reports

PUBLISH_REPORTS = f"""
SELECT 'nearest_supplier' AS report, count(*) AS row_count FROM ({reports.NEAREST_SUPPLIER})
UNION ALL SELECT 'customer_preferences', count(*) FROM ({reports.CUSTOMER_PREFERENCES})
UNION ALL SELECT 'affected_customers', count(*) FROM ({reports.AFFECTED_CUSTOMERS})
UNION ALL SELECT 'site_metrics', count(*) FROM ({reports.SITE_METRICS})
UNION ALL SELECT 'top_urgent_lines', count(*) FROM ({reports.TOP_URGENT_LINES})
"""


def _spend_request_sql(
    request_name: str, segment: str, priority: str, limit: int | str
) -> str:
    return f"""
        SELECT '{request_name}' AS request, 'top_urgent_lines' AS report, count(*) AS row_count,
               coalesce(sum(spent), 0)::DOUBLE AS control_total
        FROM (SELECT sum(price) AS spent FROM lines
              WHERE segment = '{segment}' AND priority = '{priority}' AND place <= 3
              GROUP BY customer_key ORDER BY max(order_date) DESC NULLS FIRST, customer_key
              LIMIT {limit})"""


def _distance_request_sql(
    request_name: str,
    town_filter: str,
    anchor_a: tuple[str, str],
    anchor_b: tuple[str, str],
) -> str:
    distance_sums = [
        f"coalesce(sum(round({sql.distance_metres('geo_location', alias)} / 1609)), 0)"
        for alias in "ab"
    ]
    return f"""
        SELECT '{request_name}', 'affected_customers', count(*), {" + ".join(distance_sums)}
        FROM customer_address JOIN customer_data USING (customer_id)
        LEFT JOIN us_cities ON {sql.ADDRESS_MATCH_UPPER},
             ({sql.anchor(*anchor_a)}) a, ({sql.anchor(*anchor_b)}) b
        WHERE customer_id IN (SELECT customer_id FROM customer_survey WHERE is_active)
          AND {town_filter}"""


_ADDRESS_TOWN_COLUMNS = "customer_city", "customer_state"
_IN_CHICAGO_OR_GARY = f"[{', '.join(map(sql.clean, _ADDRESS_TOWN_COLUMNS))}] IN (['chicago', 'il'], ['gary', 'in'])"

REQUESTED_REPORTS = f"""
WITH {sql.LINES}, {sql.AFFECTED}
{_spend_request_sql("machinery", "MACHINERY", "2-HIGH", 250)}
UNION ALL {_spend_request_sql("building", "BUILDING", "1-URGENT", "ALL")}
UNION ALL {_distance_request_sql("lakeside", _IN_CHICAGO_OR_GARY, ("OAKLAND", "CA"), ("GEORGETOWN", "KY"))}
UNION ALL {_distance_request_sql("usual", sql.is_affected(*_ADDRESS_TOWN_COLUMNS), ("CHICAGO", "IL"), ("GARY", "IN"))}
"""
