"""DuckDB reference queries for the expected results of the customer jobs."""

from millrace.plans.portfolio.sql import CURRENT_ROWS, CURRENT_CUSTOMERS

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_QUALIFY_LATEST_RECORD = """QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY extracted_at DESC, record_id DESC) = 1"""


def _strip_whitespace_sql(column: str) -> str:
    return f"nullif(regexp_replace({column}, '{_WHITESPACE_PATTERN}', '', 'g'), '')"


def _try_cast_sql(
    column: str, pattern: str, sql_type: str, padding: str = _WHITESPACE_PATTERN
) -> str:
    trimmed = f"regexp_extract({column}, '^{padding}*({pattern}){padding}*$', 1)"
    return f"TRY_CAST(if({trimmed} LIKE '0000-%', NULL, {trimmed}) AS {sql_type})"


CUSTOMER_SILVER_MERGE_SQL = f"""
WITH cleaned AS (
    SELECT * REPLACE ({_strip_whitespace_sql("customer_id")} AS customer_id,
                      {_strip_whitespace_sql("country_code")} AS country_code)
    FROM customer_master
)
SELECT customer_id, record_id, extracted_at, upper(trim(full_name, ' ')) AS full_name,
       {_try_cast_sql("birth_date", _DATE_PATTERN, "DATE", " ")} AS birth_date, country_code,
       country_name AS country, sales_org, segment, account_status
FROM cleaned LEFT JOIN countries USING (country_code) WHERE customer_id IS NOT NULL {_QUALIFY_LATEST_RECORD}
"""

CUSTOMER_GOLD_ANALYTICS_SQL = f"""
SELECT customer_id, segment, country_name AS country, count(update_id) AS offers,
       count(*) FILTER (is_eligible) AS eligible_offers, count(DISTINCT vendor_id) AS vendor_count,
       avg(discount_percentage)::DOUBLE AS mean_discount, max(last_updated) AS last_updated
FROM {CURRENT_CUSTOMERS} LEFT JOIN countries USING (country_code)
LEFT JOIN {CURRENT_ROWS} USING (customer_id) GROUP BY ALL
"""

STRIP_WHITESPACE_SQL = rf"""
SELECT record_id, extracted_at, {_strip_whitespace_sql("COLUMNS(* EXCLUDE (record_id, extracted_at))")} AS "\0"
FROM customer_master
"""

CAST_TEXT_COLUMNS_SQL = f"""
SELECT * EXCLUDE (filled),
       (filled - list_count([birth_date::TEXT, payment_days::TEXT, credit_limit::TEXT]))::INT
           AS failed_casts
FROM (
    SELECT record_id, customer_id, {_try_cast_sql("c.birth_date", _DATE_PATTERN, "DATE")} AS birth_date,
           {_try_cast_sql("c.payment_days", "[+-]?[0-9]+", "INT")} AS payment_days,
           {_try_cast_sql("c.credit_limit", "[+-]?[0-9]+([.][0-9]+)?", "DECIMAL(12,2)")} AS credit_limit,
           list_count([c.birth_date, c.payment_days, c.credit_limit]) AS filled
    FROM customer_master c
)
"""

FILTER_VALUE_LISTS_SQL = """
SELECT record_id, customer_id, source_system, segment, account_status, country_code
FROM customer_master
WHERE source_system IN ('ERP', 'MOBILE', 'WEBSHOP')
  AND account_status NOT IN ('INACTIVE', 'DELETED')
"""

FILTER_CONTAINS_ANY_SQL = """
SELECT record_id, customer_id, full_name, notes FROM customer_master
WHERE regexp_matches(notes, 'urgent|crítico|100%|owner''s')
"""

FAILED_STEP_LOG_SQL = """
SELECT 'require_' || name AS step, 'customer_master' AS source
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customer_master) ON COLUMNS(*))
WHERE value < (SELECT count(*) FROM customer_master)
"""

CHANGED_VALUE_FLAGS_SQL = """
SELECT record_id, customer_id, lag(record_id) OVER w AS previous_record_id,
       account_status IS NOT NULL AND account_status IS DISTINCT FROM lag(account_status) OVER w
           AS status_changed,
       segment IS NOT NULL AND segment IS DISTINCT FROM lag(segment) OVER w AS segment_changed,
       nullif(credit_limit IS NOT NULL AND credit_limit IS DISTINCT FROM lag(credit_limit) OVER w,
              false) AS limit_changed
FROM (SELECT DISTINCT * FROM customer_master WHERE customer_id IS NOT NULL)
WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at, record_id)
"""

FULL_EXTRACT_DIFF_SQL = f"""
WITH extracts AS (
    SELECT age, customer_id, country_code, sales_org, segment, account_status, credit_limit FROM (
        (SELECT 'old' AS age, * FROM customer_master WHERE extracted_at < '2025-06-01' {_QUALIFY_LATEST_RECORD})
        UNION ALL (SELECT 'new', * FROM customer_master {_QUALIFY_LATEST_RECORD})
    ) WHERE customer_id IS NOT NULL AND account_status IS DISTINCT FROM 'DELETED'
),
earlier AS (SELECT * EXCLUDE (age) FROM extracts WHERE age = 'old'),
later AS (SELECT * EXCLUDE (age) FROM extracts WHERE age = 'new')
SELECT 'DELETE' AS change_type, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT 'INSERT', * FROM (FROM later EXCEPT FROM earlier)
"""

CUSTOMER_GROUP_ROOTS_SQL = f"""
WITH RECURSIVE customers AS {CURRENT_CUSTOMERS},
descent AS (
    SELECT customer_id, customer_id AS root_id, 0 AS depth FROM customers
    WHERE parent_customer_id IS NULL
       OR parent_customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT c.customer_id, root_id, depth + 1
    FROM descent d JOIN customers c ON c.parent_customer_id = d.customer_id
)
SELECT customer_id, root_id, depth,
       nullif(count(depth) OVER (PARTITION BY root_id), 0) AS group_size
FROM customers LEFT JOIN descent USING (customer_id)
"""

CUSTOMER_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE raw_tokens AS (
    SELECT customer_id,
           unnest(['t' || {_strip_whitespace_sql("tax_number")}, 'e' || {_strip_whitespace_sql("email")}]) AS raw
    FROM customer_master WHERE customer_id IS NOT NULL
),
tokens AS (
    SELECT DISTINCT customer_id,
           translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM raw_tokens
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM tokens
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN tokens a ON a.customer_id = reached JOIN tokens b ON a.token = b.token
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
