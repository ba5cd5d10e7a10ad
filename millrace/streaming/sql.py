"""Equivalent DuckDB batch queries for the final output of the streaming loads."""

from millrace.plans.coverage.sql import NORMALIZED_REPORTS, PERIOD_AND_FLAGS
from millrace.plans.portfolio.sql import CURRENT_ROWS, KNOWN_CURRENCY

STREAM_COVERAGE_SILVER_SQL = f"""
SELECT * EXCLUDE (received_at), {PERIOD_AND_FLAGS} FROM {NORMALIZED_REPORTS}
QUALIFY row_number() OVER (PARTITION BY report_year, report_month, fund ORDER BY report_id) = 1
"""

STREAM_PORTFOLIO_UPSERT_SQL = f"""
SELECT f.* EXCLUDE (received_at), category
FROM {CURRENT_ROWS} f LEFT JOIN material_catalog USING (material_code)
"""

STREAM_DEDUP_APPEND_SQL = """
SELECT DISTINCT *,
       CASE WHEN last_updated IS NULL THEN 'undated'
            WHEN last_updated > received_at THEN 'ahead'
            WHEN last_updated + INTERVAL 12 HOURS < received_at THEN 'late'
            ELSE 'on_time' END AS timeliness
FROM portfolio_feed
"""

STREAM_CHANGELOG_TOTALS_SQL = """
SELECT vendor_id, currency, sum(weight)::BIGINT AS live_rows,
       coalesce(sum(weight) FILTER (is_eligible), 0)::BIGINT AS eligible_rows,
       coalesce(sum(weight * price), 0)::DECIMAL(20,2) AS price_total,
       max(change_ordinal) AS last_ordinal
FROM (SELECT *, if(change_type = 'INSERT', 1, -1) AS weight FROM portfolio_changelog
      WHERE change_type IN ('INSERT', 'DELETE'))
GROUP BY ALL HAVING live_rows <> 0
"""

STREAM_QUALITY_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 12 HOURS, last_updated, INTERVAL 2 HOURS) AS window_start, vendor_id,
       count(*) AS row_count, count(*) - count(price) AS missing_prices,
       count(*) FILTER (NOT {KNOWN_CURRENCY}) AS bad_currencies,
       missing_prices * 100 > row_count OR bad_currencies > 0 AS alert
FROM portfolio_feed WHERE last_updated IS NOT NULL GROUP BY 1, 2
"""

STREAM_DELIVERY_SPELLS_SQL = """
WITH arrivals AS (
    SELECT vendor_id, received_at,
           received_at > lag(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at)
                         + INTERVAL 12 HOURS AS resumes
    FROM portfolio_feed WHERE vendor_id IS NOT NULL
)
SELECT vendor_id, min(received_at) AS spell_start, max(received_at) AS spell_end,
       count(*) AS row_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY vendor_id ORDER BY received_at)
                    AS spell
      FROM arrivals)
GROUP BY vendor_id, spell
"""
