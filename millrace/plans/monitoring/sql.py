"""DuckDB reference queries for the monitoring jobs, with exact values in place of estimates."""

from millrace.plans.portfolio.current import DATA_COLUMNS, TERM_COLUMNS
from millrace.plans.portfolio.sql import KEY, KNOWN_CURRENCY

_FIELD_RULES = [
    *(
        (column, "not_null", "IS NOT NULL")
        for column in DATA_COLUMNS
        if column != "eligibility_reason"
    ),
    ("customer_id", "pattern", "SIMILAR TO 'CUST-[0-9]{5}'"),
    ("material_code", "pattern", "SIMILAR TO 'MAT-[0-9]{5}'"),
    ("vendor_id", "pattern", "SIMILAR TO 'VEND-[0-9]{3}'"),
    ("customer_id", "min_length", ".length() >= 10"),
    ("material_code", "min_length", ".length() >= 8"),
    ("customer_id", "max_length", ".length() <= 15"),
    ("material_code", "max_length", ".length() <= 12"),
    ("eligibility_reason", "max_length", ".length() <= 500"),
    ("currency", "length", ".length() = 3"),
    ("currency", "enum", "IN ('USD', 'EUR', 'COP', 'MXN')"),
    ("price", "min", ">= 0"),
    ("discount_percentage", "min", ">= 0"),
    ("tax_rate", "min", ">= 0"),
    ("price", "max", "<= 9999999.99"),
    ("discount_percentage", "max", "<= 100"),
    ("tax_rate", "max", "<= 100"),
]
_PARENT_TABLES = {
    "customer_id": "customer_master",
    "material_code": "material_catalog",
    "vendor_id": "vendor_products",
}

FIELD_RULE_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS field_name, '{rule}' AS rule_name,
        count(*) FILTER (NOT ({column} {predicate})) AS violations, violations = 0 AS passed
        FROM portfolio_feed""" for column, rule, predicate in _FIELD_RULES
)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS field_name, {column} AS missing_value, count(*) AS row_count,
        min(received_at) AS first_received
        FROM portfolio_feed ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY 2"""
    for column, parent_table in _PARENT_TABLES.items()
)

PORTFOLIO_QUALITY_REPORT_SQL = f"""
WITH measured AS (
    SELECT [count(customer_id) / nullif(count(*), 0),
            count(price) / nullif(count(*), 0),
            count(*) FILTER ({KNOWN_CURRENCY}) / nullif(count(currency), 0),
            count(DISTINCT ({KEY})) / nullif(count(*), 0),
            count(*) FILTER (NOT is_eligible AND nullif(eligibility_reason, '') IS NULL),
            count(*) FILTER (is_eligible AND price <= 0),
            date_diff('microsecond', max(last_updated), TIMESTAMP '2025-07-01') / 3.6e9] AS results
    FROM portfolio_feed
),
checks AS (
    SELECT unnest(['customer_completeness', 'price_completeness', 'currency_validity',
                   'key_uniqueness', 'eligibility_consistency', 'price_positive', 'freshness'])
               AS check_name,
           unnest(results) AS observed, unnest([1, 0.99, 1, 1, 0, 0, 12])::DOUBLE AS threshold,
           generate_subscripts(results, 1) <= 4 AS is_share
    FROM measured
)
SELECT check_name, observed, threshold,
       if(check_name = 'freshness', 'warning', 'error') AS severity,
       coalesce(if(is_share, observed >= threshold, observed <= threshold), false) AS passed
FROM checks
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT {KEY}, count(*) AS row_count, count(DISTINCT update_id) AS distinct_updates,
       count(DISTINCT ({", ".join(TERM_COLUMNS)})) AS variants, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM portfolio_feed GROUP BY ALL HAVING row_count > 1
"""

ERROR_CONTEXT_SAMPLE_SQL = """
SELECT update_id, vendor_id,
       row_number() OVER (PARTITION BY vendor_id ORDER BY update_id)::INT AS sample_no,
       count(*) OVER (PARTITION BY vendor_id) AS offending_rows
FROM (SELECT DISTINCT * FROM portfolio_feed WHERE price IS NULL OR (is_eligible AND price <= 0))
QUALIFY sample_no <= 10
"""

DAILY_QUALITY_SLAS_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS row_count,
       count(price) / row_count AS price_completeness,
       avg(({KNOWN_CURRENCY})::INT) AS currency_validity,
       count(DISTINCT ({KEY})) / row_count AS key_uniqueness,
       price_completeness >= 0.99 AS completeness_met,
       coalesce(currency_validity >= 0.99, false) AS validity_met,
       key_uniqueness = 1 AS uniqueness_met
FROM portfolio_feed GROUP BY 1
"""

DAILY_VOLUME_CHECK_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS received_day
    FROM portfolio_feed
)
SELECT received_day, count(update_id) AS row_count,
       CASE WHEN row_count < 100000 THEN 'low' WHEN row_count > 10000000 THEN 'high' ELSE 'ok' END
           AS verdict,
       greatest(100000 - row_count, 0) AS shortfall
FROM days LEFT JOIN portfolio_feed ON received_at::DATE = received_day GROUP BY 1
"""

SCHEDULED_FRESHNESS_SQL = """
WITH checks AS (
    SELECT vendor_id, unnest(range(TIMESTAMP '2025-06-01 02:00', TIMESTAMP '2025-07-01',
                                   INTERVAL 12 HOURS)) AS checked_at
    FROM (SELECT DISTINCT vendor_id FROM portfolio_feed WHERE vendor_id IS NOT NULL)
)
SELECT c.vendor_id, checked_at, max(last_updated) AS newest_update,
       date_diff('microsecond', newest_update, checked_at) / 1e6 / 3600 AS age_hours,
       coalesce(age_hours <= 12, false) AS is_fresh
FROM checks c LEFT JOIN portfolio_feed f
  ON c.vendor_id = f.vendor_id AND received_at <= checked_at AND last_updated <= checked_at
GROUP BY 1, 2
"""

EXACT_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_estimate FROM portfolio_feed"""
    for column in DATA_COLUMNS
)

EXACT_KEY_GROWTH_SQL = f"""
WITH keys AS (SELECT received_at::DATE AS day, ({KEY}) AS whole_key FROM portfolio_feed)
SELECT received_day, count(*) FILTER (day = received_day) AS row_count,
       count(DISTINCT whole_key) FILTER (day = received_day) AS day_keys,
       count(DISTINCT whole_key) FILTER (day >= received_day - 6) AS week_keys,
       count(DISTINCT whole_key) AS total_keys
FROM (SELECT DISTINCT day AS received_day FROM keys) JOIN keys ON day <= received_day GROUP BY 1
"""

EXACT_VALUE_COUNTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS field_name, {column} AS field_value, count(*) AS row_count
        FROM portfolio_feed WHERE {column} IS NOT NULL GROUP BY 2"""
    for column in _PARENT_TABLES
)

SORTED_DELAYS_SQL = """
SELECT vendor_id,
       list_sort(list(date_diff('microsecond', last_updated, received_at) / 1e6)) AS delays
FROM portfolio_feed WHERE last_updated IS NOT NULL GROUP BY vendor_id
"""

_CUSTOMER_VIOLATION_PREDICATES = {
    ("customer_id", "not_null"): "customer_id IS NULL",
    ("customer_id", "pattern"): "NOT regexp_full_match(customer_id, 'CUST-[0-9]{5,}')",
    ("full_name", "not_null"): "full_name IS NULL",
    ("birth_date", "format"): """birth_date IS NOT NULL AND (
        NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR birth_date < '0001' OR TRY_CAST(birth_date AS DATE) IS NULL)""",
    (
        "account_status",
        "enum",
    ): "account_status NOT IN ('ACTIVE','INACTIVE','BLOCKED','DELETED')",
    ("notes", "max_length"): "length(notes) > 500",
    ("country_code", "length"): "length(country_code) <> 2",
    ("country_code", "foreign_key"): """country_code IS NOT NULL
        AND country_code NOT IN (SELECT country_code FROM countries)""",
    (
        "parent_customer_id",
        "foreign_key",
    ): """parent_customer_id IS NOT NULL AND parent_customer_id
        NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)""",
    ("email", "completeness"): "email IS NULL",
    ("dataset", "primary_key"): "copy_no > 1",
    ("dataset", "custom"): "parent_customer_id = customer_id",
}

CUSTOMER_CONTRACT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{field_name}' AS field_name, '{check_type}' AS check_type,
               count(*) FILTER ({predicate}) AS violations,
               100 * violations <= if(check_type = 'completeness', count(*), 0) AS passed
        FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, extracted_at) AS copy_no
              FROM customer_master)"""
    for (field_name, check_type), predicate in _CUSTOMER_VIOLATION_PREDICATES.items()
)
