"""DuckDB reference queries for the expected results of the coverage jobs."""

from millrace.plans.coverage.cleaning import COUNTS, FIELDS, MONTH

_COUNT_COLUMNS = ", ".join(COUNTS)
_NORMALIZED_FUND = r"upper(trim(regexp_replace(fund, '[ \t\n\v\f\r]+', ' ', 'g'), ' '))"
_NON_NEGATIVE = "(" + " AND ".join(f"{name} >= 0" for name in COUNTS) + ")"
_CONSISTENT = "(total_covered = total_affiliates::BIGINT + dependants)"
_KEY_PRESENT = (
    "(report_year IS NOT NULL AND report_month IS NOT NULL AND fund IS NOT NULL)"
)

NORMALIZED_REPORTS = (
    f"(SELECT DISTINCT * REPLACE ({_NORMALIZED_FUND} AS fund) FROM coverage_reports)"
)
PERIOD_AND_FLAGS = f"""
    report_year || '-' || printf('%02d', report_month) AS year_month,
    report_month BETWEEN 1 AND 12 AS dq_valid_month,
    {_NON_NEGATIVE} AS dq_non_negative,
    {_CONSISTENT} AS dq_total_consistent,
    {_KEY_PRESENT} AS dq_key_present
"""

_DEDUPLICATED_CTE = f"""kept AS (
    SELECT * FROM {NORMALIZED_REPORTS}
    WHERE {_KEY_PRESENT} AND report_month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY report_year, report_month, fund ORDER BY report_id) = 1
)"""

_RESPONSES_CTE = """responses AS (
    SELECT *, row_number() OVER (PARTITION BY pull_id, page_number ORDER BY response_id) AS attempt,
           CASE WHEN http_status = 200 AND json_type(TRY_CAST(response_body AS JSON)) = 'OBJECT'
                THEN json_extract(TRY_CAST(response_body AS JSON), '$.data[*]') END AS records
    FROM coverage_pages
)"""

_PULLS_CTES = f"""RECURSIVE {_RESPONSES_CTE},
successes AS (
    SELECT * FROM responses WHERE attempt <= 5 AND records IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY pull_id, page_number)
),
tried AS (
    SELECT DISTINCT pull_id, 1 AS page_number FROM responses
    UNION ALL
    SELECT pull_id, page_number + 1 FROM tried JOIN successes USING (pull_id, page_number)
    WHERE len(records) >= page_size
),
pulls AS (
    SELECT pull_id, max(page_number) AS last_page, bool_and(records IS NOT NULL) AS complete,
           coalesce(sum(len(records)), 0)::BIGINT AS record_count
    FROM tried LEFT JOIN successes USING (pull_id, page_number) GROUP BY pull_id
),
unpacked AS (
    SELECT response_id, pull_id, page_number, generate_subscripts(records, 1)::INT AS record_no,
           unnest(records) AS record
    FROM tried JOIN successes USING (pull_id, page_number) JOIN pulls USING (pull_id) WHERE complete
),
landed AS (
    SELECT * EXCLUDE (record), {", ".join(f"record ->> '{name}' AS {name}" for name in FIELDS)}
    FROM unpacked
)"""

_INT_CASTS = ", ".join(
    f"CASE WHEN regexp_full_match({name}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({name} AS INT) END"
    f" AS {name}"
    for name in (*MONTH, *COUNTS)
)

COVERAGE_BRONZE_LANDING_SQL = (
    f"WITH {_PULLS_CTES} SELECT * EXCLUDE (response_id) FROM landed"
)

COVERAGE_FULL_REFRESH_SQL = f"""
WITH {_PULLS_CTES}, typed AS (SELECT * REPLACE ({_INT_CASTS}, {_NORMALIZED_FUND} AS fund) FROM landed)
SELECT {", ".join(FIELDS)}, {PERIOD_AND_FLAGS} FROM typed
QUALIFY row_number() OVER (
    PARTITION BY report_year, report_month, fund ORDER BY response_id, record_no) = 1
"""

API_PULL_AUDIT_SQL = f"""
WITH {_PULLS_CTES},
attempts AS (
    SELECT r.pull_id,
           CASE WHEN r.attempt < max(r.attempt) OVER (PARTITION BY r.pull_id, r.page_number)
                THEN coalesce(r.retry_after, pow(1.5, r.attempt - 1)) END AS wait
    FROM responses r JOIN tried USING (pull_id, page_number)
    LEFT JOIN successes s USING (pull_id, page_number)
    WHERE r.attempt <= coalesce(s.attempt, 5)
)
SELECT p.pull_id, if(complete, 'complete', 'failed') AS outcome, last_page, record_count,
       count(a.pull_id) AS attempts, coalesce(sum(wait), 0) AS wait_seconds
FROM pulls p LEFT JOIN attempts a ON p.pull_id = a.pull_id GROUP BY ALL
"""

API_SCHEMA_DRIFT_SQL = f"""
WITH {_RESPONSES_CTE},
records AS (SELECT pull_id, unnest(records) AS record FROM responses),
fields AS (
    SELECT pull_id, record, unnest(list_distinct(json_keys(record) || {list(FIELDS)})) AS field_name
    FROM records WHERE json_type(record) = 'OBJECT'
),
typed AS (SELECT *, replace(lower(json_type(record -> field_name)), 'varchar', 'string') AS found
          FROM fields)
SELECT field_name,
       if(found IN ('bigint', 'ubigint', 'double'), 'number', coalesce(found, 'absent'))
           AS json_type,
       count(*) AS record_count, count(DISTINCT pull_id) AS pull_count,
       field_name IN {FIELDS} AS declared
FROM typed GROUP BY 1, 2
"""

LAYERED_RUN_ENTRY_SQL = f"""
WITH seen AS (
    SELECT 1 AS run_no, * FROM {NORMALIZED_REPORTS} WHERE received_at < '2025-01-01'
    UNION ALL SELECT unnest([2, 3]), * FROM {NORMALIZED_REPORTS}
),
sizes AS (
    SELECT run_no, count(report_id) AS bronze,
           count(DISTINCT (report_year, report_month, fund)) FILTER {_KEY_PRESENT} AS silver,
           count(DISTINCT (report_year, report_month)) FILTER {_KEY_PRESENT} AS gold
    FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN seen USING (run_no) GROUP BY run_no
),
kept AS (
    SELECT run_no, list(first_id ORDER BY first_id) AS silver_ids
    FROM (SELECT run_no, min(report_id) AS first_id FROM seen WHERE {_KEY_PRESENT}
          GROUP BY run_no, report_year, report_month, fund)
    GROUP BY run_no
),
loads AS (
    SELECT run_no, [bronze, silver, gold] AS target_rows,
           ['full',
            CASE WHEN lag(silver, 1, 0) OVER runs = 0 THEN 'initial'
                 WHEN lag(bronze) OVER runs = bronze THEN 'skipped' ELSE 'incremental' END,
            CASE WHEN lag(gold, 1, 0) OVER runs = 0 THEN 'initial'
                 WHEN lag(silver_ids) OVER runs = silver_ids THEN 'skipped' ELSE 'incremental' END
           ] AS load_types
    FROM sizes LEFT JOIN kept USING (run_no) WINDOW runs AS (ORDER BY run_no)
)
SELECT run_no, unnest(['bronze', 'silver', 'gold']) AS job_name, unnest(load_types) AS load_type,
       unnest(target_rows) AS target_rows, 'OK' AS job_status
FROM loads
"""

DATABASE_EXPORT_SQL = (
    f"WITH {_DEDUPLICATED_CTE} SELECT {', '.join(FIELDS)}, report_id FROM kept"
)

COVERAGE_CATALOG_PUBLISH_SQL = DATABASE_EXPORT_SQL

ERROR_QUARANTINE_LOG_SQL = f"""
SELECT DISTINCT report_id, step, 'coverage_reports' AS source, fund FROM (
    SELECT report_id, fund,
           unnest(['valid_month', 'non_negative', 'total_consistent', 'key_present']) AS step,
           unnest([report_month BETWEEN 1 AND 12, {_NON_NEGATIVE}, {_CONSISTENT}, {_KEY_PRESENT}])
               AS passes
    FROM coverage_reports
) WHERE NOT passes
"""

FUND_QUALITY_SCORECARD_SQL = f"""
SELECT {_NORMALIZED_FUND} AS fund, count(*) AS reports, count(DISTINCT fund) AS spellings,
       count(*) FILTER (report_month NOT BETWEEN 1 AND 12) AS bad_month,
       count(*) FILTER (least({_COUNT_COLUMNS}) < 0) AS negative_count,
       count(*) FILTER (NOT {_CONSISTENT}) AS wrong_total,
       count(*) FILTER (NOT {_KEY_PRESENT}) AS missing_key,
       count(*) FILTER (list_count([report_month, {_COUNT_COLUMNS}]) < 10) AS with_nulls
FROM (SELECT DISTINCT * FROM coverage_reports) GROUP BY 1
"""

COVERAGE_MONTHLY_GOLD_SQL = f"""
WITH {_DEDUPLICATED_CTE}
SELECT report_year, report_month, count(*) AS funds, sum(companies)::BIGINT AS companies,
       sum(total_affiliates)::BIGINT AS total_affiliates, sum(dependants)::BIGINT AS dependants,
       sum(total_covered)::BIGINT AS total_covered,
       sum(dependants) / nullif(sum(total_affiliates), 0) AS dependants_per_affiliate,
       first(fund ORDER BY total_covered DESC NULLS LAST, fund) AS largest_fund
FROM kept WHERE {_NON_NEGATIVE} IS NOT FALSE GROUP BY report_year, report_month
"""

COVERAGE_GROWTH_SQL = f"""
WITH {_DEDUPLICATED_CTE}, months AS (SELECT *, report_year::BIGINT * 12 + report_month AS n FROM kept)
SELECT m.fund, m.report_year, m.report_month, m.total_covered,
       m.total_covered::BIGINT - p.total_covered AS monthly_change,
       CASE WHEN y.total_covered > 0
            THEN (m.total_covered::BIGINT - y.total_covered) / y.total_covered END AS yearly_growth,
       CASE WHEN m.total_covered IS NOT NULL THEN
            rank() OVER (PARTITION BY m.n ORDER BY m.total_covered DESC NULLS LAST)
       END::INT AS month_rank
FROM months m LEFT JOIN months p ON p.fund = m.fund AND p.n = m.n - 1
LEFT JOIN months y ON y.fund = m.fund AND y.n = m.n - 12
"""

COVERAGE_REPORTING_GAPS_SQL = f"""
WITH {_DEDUPLICATED_CTE}, pairs AS (
    SELECT fund, report_year AS after_year, report_month AS after_month,
           lead(report_year) OVER months AS before_year,
           lead(report_month) OVER months AS before_month
    FROM kept WINDOW months AS (PARTITION BY fund ORDER BY report_year, report_month)
)
SELECT *, (before_year::BIGINT - after_year) * 12 + before_month - after_month - 1 AS months_missing
FROM pairs WHERE months_missing > 0
"""

COVERAGE_RESTATEMENTS_SQL = f"""
SELECT report_year, report_month, fund, count(*) AS reports,
       count(DISTINCT ({_COUNT_COLUMNS})) AS variants,
       first(total_covered ORDER BY report_id) AS first_total,
       last(total_covered ORDER BY report_id) AS last_total,
       last_total::BIGINT - first_total AS difference
FROM {NORMALIZED_REPORTS} WHERE {_KEY_PRESENT} GROUP BY 1, 2, 3 HAVING variants > 1
"""

COVERAGE_TREND_FORECAST_SQL = f"""
WITH {_DEDUPLICATED_CTE}, months AS (SELECT *, (report_year::BIGINT - 2020) * 12 + report_month AS n FROM kept)
SELECT fund, count(*) AS months_used, regr_slope(total_covered, n) AS monthly_slope,
       avg(total_covered) + monthly_slope * (66 - avg(n)) AS forecast
FROM months WHERE n BETWEEN 1 AND 65 AND total_covered >= 0 AND {_CONSISTENT}
GROUP BY fund HAVING months_used >= 12
"""
