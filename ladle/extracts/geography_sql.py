"""DuckDB SQL equivalents of the extracts in ``ladle.extracts.geography``."""

from ladle.plans import common_sql as sql
from ladle.plans import places_sql as places

ADDRESSES_WITH_TOWNS = f"WITH {sql.GEOGRAPHY} SELECT * FROM typed"

ADDRESSES_TYPED_AS = """
SELECT * FROM customer_address WHERE customer_city = 'Arlington' AND customer_state = 'TX'
"""

AFFECTED_TOWN_SIZES = f"""
WITH {sql.GEOGRAPHY}, {sql.AFFECTED}
SELECT city, state, count(address_id) AS addresses
FROM affected LEFT JOIN typed USING (city, state) GROUP BY 1, 2
"""

AFFECTED_SUPPLIERS = f"""
WITH {sql.AFFECTED}
SELECT * FROM supplier_info WHERE {sql.is_affected("supplier_city", "supplier_state")}
"""

SUPPLIER_MATCH_COUNTS = f"""
SELECT supplier_id, count(*) AS matches FROM ({places.GEOCODE_SUPPLIERS}) GROUP BY 1
"""

ADDRESS_MATCH_COUNTS = f"""
SELECT address_id, count(*) AS matches FROM ({places.GEOCODE_CUSTOMERS}) GROUP BY 1
"""

ADDRESS_LOCATABILITY = f"""
SELECT address_id, count(lat + lon) > 0 AS is_located
FROM ({places.GEOCODE_KEEP_UNMATCHED}) GROUP BY 1
"""

_ROUTES = f"({places.GEOCODE_SUPPLIERS}) s, ({sql.anchor('CHICAGO', 'IL')}) a"

SUPPLIER_ROUTES = f"""
SELECT supplier_id, s.lat, s.lon, a.lat AS anchor_lat, a.lon AS anchor_lon FROM {_ROUTES}
"""

ROUTE_METRES = (
    f"SELECT supplier_id, {sql.distance_metres('s', 'a')} AS metres FROM {_ROUTES}"
)

ROUTE_MILES = f"SELECT supplier_id, metres / 1609 AS miles FROM ({ROUTE_METRES})"

ROUTE_WHOLE_MILES = (
    f"SELECT supplier_id, round(miles)::BIGINT AS miles FROM ({ROUTE_MILES})"
)

ADDRESS_DENSITY = f"""
SELECT lat::VARCHAR::DECIMAL(9, 1)::DOUBLE AS lat, lon::VARCHAR::DECIMAL(9, 1)::DOUBLE AS lon,
       count(*) AS addresses
FROM (SELECT DISTINCT address_id, lat, lon FROM ({places.GEOCODE_CUSTOMERS}))
WHERE lat + lon IS NOT NULL GROUP BY 1, 2
"""
