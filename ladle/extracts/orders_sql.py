"""DuckDB SQL equivalents of the extracts in ``ladle.extracts.orders``."""

from ladle.plans import common_sql as sql

_NEWEST_FIRST = "order_date DESC NULLS FIRST, order_key"

_LINES = f"""
SELECT l_orderkey AS order_key, l_partkey AS part_key, l_quantity AS part_quantity,
       {sql.PRICE}::DOUBLE AS part_price
FROM lineitem
"""

ORDER_HEADERS = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderdate::DATE AS order_date,
       o_orderpriority AS priority
FROM orders
"""

URGENT_ORDERS = f"SELECT * FROM ({ORDER_HEADERS}) WHERE upper(priority) = '1-URGENT'"

URGENT_DATES = f"""
SELECT order_key, CASE WHEN upper(priority) = '1-URGENT' THEN order_date END AS urgent_since
FROM ({ORDER_HEADERS})
"""

LAST_ORDER_DATES = f"""
SELECT customer_key, max(order_date) AS last_order_date FROM ({ORDER_HEADERS}) GROUP BY 1
"""

NEWEST_ORDERS = f"SELECT * FROM ({ORDER_HEADERS}) ORDER BY {_NEWEST_FIRST} LIMIT 100"

LATEST_ORDERS = f"""
SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY {_NEWEST_FIRST}) AS rank
FROM ({ORDER_HEADERS}) QUALIFY rank <= 3
"""

LATEST_ORDERS_WIDE = f"""
SELECT customer_key, keys[1] AS order_1, keys[2] AS order_2, keys[3] AS order_3
FROM (SELECT customer_key, list(order_key ORDER BY rank) AS keys FROM ({LATEST_ORDERS}) GROUP BY 1)
"""

LATEST_ORDER_LISTS = f"""
SELECT customer_key, string_agg(order_key, ', ' ORDER BY rank) AS order_numbers
FROM ({LATEST_ORDERS}) GROUP BY 1
"""

ORDER_DATE_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY customer_key ORDER BY order_date) AS date_rank
FROM ({ORDER_HEADERS})
"""

EARLIEST_DATES_SO_FAR = f"""
SELECT *, min(order_date) OVER (PARTITION BY customer_key ORDER BY order_key) AS earliest_date
FROM ({ORDER_HEADERS})
"""

LATEST_DATES_SO_FAR = f"""
SELECT *, max(order_date) OVER (PARTITION BY customer_key ORDER BY order_key) AS latest_date
FROM ({ORDER_HEADERS})
"""

UNIT_PRICES = (
    f"SELECT *, part_price / nullif(part_quantity, 0) AS unit_price FROM ({_LINES})"
)

MEAN_LINE_PRICE = f"SELECT avg(part_price) AS mean_price FROM ({_LINES})"

REVENUE_PER_PART = f"""
SELECT l_partkey AS part_key, sum({sql.PRICE})::DOUBLE AS revenue FROM lineitem GROUP BY 1
"""

BEST_SALES = f"""
SELECT *, rank() OVER (PARTITION BY part_key ORDER BY part_price DESC NULLS FIRST) AS price_ranking
FROM ({_LINES}) QUALIFY price_ranking <= 3
"""

ORDER_HIGHLIGHTS = f"""
SELECT order_key, {sql.line_slots(1, 2, 3)}
FROM (SELECT *, part_price AS price,
             rank() OVER (PARTITION BY order_key ORDER BY part_price DESC NULLS FIRST) AS place
      FROM ({_LINES}))
GROUP BY 1
"""
