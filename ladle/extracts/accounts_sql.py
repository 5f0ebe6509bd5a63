"""DuckDB SQL equivalents of the extracts in ``ladle.extracts.accounts``."""

from ladle.plans.tastes_sql import ACTIVE_ANSWER_COUNTS

ACCOUNT_LIST = "SELECT * FROM customer_data"

ACCOUNTS_BY_NAME = (
    "SELECT * FROM customer_data ORDER BY last_name, first_name, customer_id"
)

LOWER_CASE_EMAILS = "SELECT customer_id, lower(email) AS email FROM customer_data"

TRIMMED_NAMES = """
SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name
FROM customer_data
"""

FULL_NAMES = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customer_data
"""

NAMED_ADDRESSES = """
SELECT customer_id, * EXCLUDE (customer_id)
FROM customer_address JOIN customer_data USING (customer_id)
"""

LABEL_PLACES = """
SELECT address_id, upper(customer_city) AS customer_city, upper(customer_state) AS customer_state
FROM customer_address
"""

NUMBERED_ADDRESSES = """
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY address_id) AS address_number
FROM customer_address
"""

SECOND_ADDRESSES = f"""
SELECT * EXCLUDE (address_number) FROM ({NUMBERED_ADDRESSES})
WHERE address_number = 2 AND customer_id IS NOT NULL
"""

ADDRESS_COUNT_SPREAD = """
SELECT addresses, count(*) AS customers
FROM (SELECT count(*) AS addresses FROM customer_address WHERE customer_id IS NOT NULL
      GROUP BY customer_id)
GROUP BY 1
"""

ANSWERS_IN_FORCE = (
    "SELECT * FROM customer_survey WHERE is_active AND customer_id IS NOT NULL"
)

DISTINCT_ANSWERS = "SELECT DISTINCT * FROM customer_survey"

ANSWERS_PER_TAG = "SELECT tag_id, count(*) AS answers FROM customer_survey GROUP BY 1"

ANSWERS_WITH_EMAILS = """
SELECT customer_id, email, tag_property, is_active
FROM customer_data JOIN customer_survey USING (customer_id) JOIN recipe_tags USING (tag_id)
"""

KEEN_RESPONDENTS = f"""
WITH counts AS ({ACTIVE_ANSWER_COUNTS})
SELECT * FROM counts WHERE food_pref_count > (SELECT avg(food_pref_count) FROM counts)
"""

ACCOUNT_TOTALS = """
SELECT (SELECT count(*) FROM customer_data) AS accounts,
       (SELECT count(*) FROM customer_address) AS addresses,
       (SELECT count(*) FROM customer_survey) AS answers
"""
