"""DuckDB reference queries for the CDC jobs, computed by fully materializing every snapshot."""

from millrace.plans.portfolio.current import DATA_COLUMNS, TERM_COLUMNS
from millrace.plans.portfolio.sql import KEY, KEY_NOT_NULL

DATA_COLUMNS_SQL = ", ".join(DATA_COLUMNS)
CONTENT_COLUMNS_SQL = ", ".join(DATA_COLUMNS[:-1])
_ROW_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("last_updated", *TERM_COLUMNS)
)

# The `held` CTE lists the rows of each version `v`, duplicates included. Version 0 is empty.
HISTORY_CTES = f"""
versions AS (
    SELECT *, row_number() OVER (ORDER BY committed_at, snapshot_id) AS v FROM portfolio_snapshots
),
balances AS (
    SELECT later.v, {DATA_COLUMNS_SQL},
           count(*) FILTER (change_type = 'INSERT') - count(*) FILTER (change_type = 'DELETE') AS n
    FROM portfolio_changelog JOIN versions own ON own.snapshot_id = commit_snapshot_id
    JOIN versions later ON later.v >= own.v GROUP BY ALL
),
held AS MATERIALIZED (SELECT v, {DATA_COLUMNS_SQL}, unnest(range(n)) AS copy_no FROM balances WHERE n > 0)
"""
_LATEST_VERSION = "(SELECT max(v) FROM versions)"


def _tagged_version_sql(consumer: str) -> str:
    return f"(SELECT coalesce(max(v), 0) FROM versions WHERE '{consumer}' IN consumer_tags)"


def _tag_commit_time_sql(consumer: str) -> str:
    version = _tagged_version_sql(consumer)
    return (
        f"(SELECT date_trunc('second', committed_at) FROM versions WHERE v = {version})"
    )


def _snapshot_rows_sql(version: str) -> str:
    return f"(SELECT {DATA_COLUMNS_SQL} FROM held WHERE v = {version})"


def deduplicate_by_key_sql(relation: str) -> str:
    """Build a subquery for the latest row per key, dropping rows with a null in any key column."""
    return f"""(SELECT * FROM {relation} WHERE {KEY_NOT_NULL}
                QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {_ROW_ORDER_DESC}) = 1)"""


def null_safe_equal_sql(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two relations on the given columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def changes_since_tag_sql(consumer: str) -> str:
    """Build a WITH clause that diffs a consumer's tagged snapshot against the latest one.

    Defines the CTEs ``earlier``, ``latest``, ``gained``, ``lost`` and ``upserts``.
    """
    return f"""WITH {HISTORY_CTES},
    earlier AS {_snapshot_rows_sql(_tagged_version_sql(consumer))}, latest AS {_snapshot_rows_sql(_LATEST_VERSION)},
    gained AS (FROM latest EXCEPT ALL FROM earlier), lost AS (FROM earlier EXCEPT ALL FROM latest),
    upserts AS (FROM gained ANTI JOIN lost ON {null_safe_equal_sql("gained", "lost", CONTENT_COLUMNS_SQL)})"""


def _merge_batch_sql(batch: str) -> str:
    return f"""FROM {deduplicate_by_key_sql(batch)}
    UNION ALL FROM {deduplicate_by_key_sql("earlier")} ANTI JOIN {batch} USING ({KEY})"""


def changes_between_sql(version_pairs_sql: str) -> str:
    """Build a query for the net inserts and deletes between each pair of versions.

    ``version_pairs_sql`` must select ``snapshot_id``, ``v`` (end) and ``v0`` (start).
    """
    return f"""WITH {HISTORY_CTES}, pairs AS ({version_pairs_sql}),
    later AS (SELECT snapshot_id, {DATA_COLUMNS_SQL} FROM pairs JOIN held USING (v)),
    earlier AS (SELECT snapshot_id, {DATA_COLUMNS_SQL} FROM pairs JOIN held ON held.v = v0)
    SELECT snapshot_id, 'INSERT' AS change_type, {DATA_COLUMNS_SQL} FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT snapshot_id, 'DELETE', {DATA_COLUMNS_SQL} FROM (FROM earlier EXCEPT ALL FROM later)"""


LATEST_VERSION_READ_SQL = f"""
WITH {HISTORY_CTES} SELECT snapshot_id, {DATA_COLUMNS_SQL} FROM held JOIN versions USING (v) WHERE v = {_LATEST_VERSION}
"""

VERSION_AS_OF_TIME_SQL = f"""
WITH {HISTORY_CTES},
times AS (SELECT unnest(['2025-06-01', '2025-06-15', '2025-06-25'])::TIMESTAMP AS as_of),
chosen AS (SELECT as_of, max(v) AS v FROM times JOIN versions ON committed_at <= as_of GROUP BY 1)
SELECT as_of, snapshot_id, {DATA_COLUMNS_SQL} FROM chosen JOIN versions USING (v) JOIN held USING (v)
"""

NET_CHANGELOG_SQL = f"""
{changes_since_tag_sql("gold")}
SELECT 'INSERT' AS change_type, * FROM gained UNION ALL SELECT 'DELETE', * FROM lost
"""

EFFECTIVE_UPSERTS_SQL = f"{changes_since_tag_sql('gold')} FROM upserts"

DELETED_KEYS_SQL = f"""
{changes_since_tag_sql("silver")}
SELECT {KEY}, count(*) AS rows_removed, max(last_updated) AS last_updated
FROM earlier ANTI JOIN latest ON {null_safe_equal_sql("earlier", "latest", KEY)} GROUP BY ALL
"""

CHANGES_SINCE_DATE_SQL = f"""
WITH {HISTORY_CTES}
SELECT * FROM portfolio_feed
WHERE {_tagged_version_sql("export")} = 0
   OR ({_tagged_version_sql("export")} < {_LATEST_VERSION} AND last_updated >= {_tag_commit_time_sql("export")} - INTERVAL 2 HOURS)
"""

UNCHANGED_REWRITES_SQL = f"""
SELECT {CONTENT_COLUMNS_SQL}, count(DISTINCT commit_snapshot_id) AS rewrites,
       max(change_ordinal) AS last_ordinal
FROM portfolio_changelog i SEMI JOIN portfolio_changelog d
  ON d.change_type = 'DELETE' AND {null_safe_equal_sql("i", "d", f"commit_snapshot_id, {CONTENT_COLUMNS_SQL}")}
WHERE change_type = 'INSERT' GROUP BY ALL
"""

CONSUMER_BACKLOG_SQL = f"""
WITH {HISTORY_CTES},
consumers AS (
    SELECT consumer, max(v) AS v FROM (SELECT v, unnest(consumer_tags) AS consumer FROM versions)
    WHERE consumer IS NOT NULL GROUP BY 1
),
earlier AS (SELECT consumer, {DATA_COLUMNS_SQL} FROM consumers JOIN held USING (v)),
latest AS (SELECT consumer, {DATA_COLUMNS_SQL} FROM (SELECT consumer, {_LATEST_VERSION} AS v FROM consumers)
           JOIN held USING (v)),
gained AS (FROM latest EXCEPT ALL FROM earlier), lost AS (FROM earlier EXCEPT ALL FROM latest),
upserts AS (FROM gained ANTI JOIN lost ON {null_safe_equal_sql("gained", "lost", f"consumer, {CONTENT_COLUMNS_SQL}")})
SELECT consumer, snapshot_id, {_LATEST_VERSION} - v AS commits_behind, {_LATEST_VERSION} > v AS has_changed,
       (SELECT count(*) FROM gained x WHERE x.consumer = c.consumer) AS net_inserts,
       (SELECT count(*) FROM lost x WHERE x.consumer = c.consumer) AS net_deletes,
       (SELECT count(*) FROM upserts x WHERE x.consumer = c.consumer) AS real_upserts
FROM consumers c JOIN versions USING (v)
"""

COMMIT_CHURN_REPORT_SQL = f"""
WITH {HISTORY_CTES},
written AS (
    SELECT commit_snapshot_id AS snapshot_id, count(*) FILTER (change_type = 'INSERT') AS i,
           count(*) FILTER (change_type = 'DELETE') AS d
    FROM portfolio_changelog GROUP BY commit_snapshot_id, {DATA_COLUMNS_SQL}
),
sizes AS (SELECT v, count(*) AS copies FROM held GROUP BY v)
SELECT snapshot_id, v::INT AS version_no, coalesce(sum(i), 0)::BIGINT AS inserts,
       coalesce(sum(d), 0)::BIGINT AS deletes,
       coalesce(sum(least(i, d)), 0)::BIGINT AS carried_over,
       coalesce(max(copies), 0) AS rows_after
FROM versions LEFT JOIN written USING (snapshot_id) LEFT JOIN sizes USING (v) GROUP BY 1, 2
"""

ROW_HISTORY_INTERVALS_SQL = f"""
WITH {HISTORY_CTES},
islands AS (
    SELECT *, v - row_number() OVER (PARTITION BY {DATA_COLUMNS_SQL} ORDER BY v) AS island
    FROM held WHERE copy_no = 0
),
runs AS (SELECT {DATA_COLUMNS_SQL}, island, min(v) AS first_v, max(v) AS last_v FROM islands GROUP BY ALL)
SELECT {DATA_COLUMNS_SQL}, a.snapshot_id AS from_snapshot_id, a.committed_at AS valid_from,
       z.snapshot_id AS to_snapshot_id, z.committed_at AS valid_to
FROM runs JOIN versions a ON a.v = first_v LEFT JOIN versions z ON z.v = last_v + 1
"""

LOOKBACK_MISS_REPORT_SQL = f"""
{changes_since_tag_sql("silver")},
bounds AS (
    SELECT lookback_minutes, {_tag_commit_time_sql("silver")} - to_minutes(lookback_minutes) AS bound_at
    FROM (SELECT unnest([0, 30, 120, 1440, 10080]) AS lookback_minutes)
),
counts AS (
    SELECT *,
           (SELECT count(*) FROM latest WHERE bound_at IS NULL OR last_updated >= bound_at)
               AS rows_read,
           (SELECT count(*) FROM gained) AS changed_rows,
           (SELECT count(*) FROM gained WHERE coalesce(last_updated, '-infinity') < bound_at)
               AS missed_rows
    FROM bounds
)
SELECT *, rows_read - changed_rows + missed_rows AS reread_rows FROM counts
"""

SILVER_INCREMENTAL_MERGE_SQL = (
    f"{changes_since_tag_sql('silver')} {_merge_batch_sql('upserts')}"
)

SILVER_INCREMENTAL_BY_DATE_SQL = f"""
{changes_since_tag_sql("silver")},
recent AS (
    FROM latest WHERE NOT EXISTS (FROM earlier WHERE {KEY_NOT_NULL})
    OR ({_tagged_version_sql("silver")} < {_LATEST_VERSION} AND last_updated >= {_tag_commit_time_sql("silver")} - INTERVAL 1 DAY)
)
{_merge_batch_sql("recent")}
"""

SILVER_MIRROR_WITH_DELETES_SQL = f"WITH {HISTORY_CTES} FROM {deduplicate_by_key_sql(_snapshot_rows_sql(_LATEST_VERSION))}"

RESTART_AND_RELOAD_SQL = (
    f"SELECT *, 'initial' AS load_type FROM ({SILVER_MIRROR_WITH_DELETES_SQL})"
)

GOLD_INCREMENTAL_REFRESH_SQL = f"""
{changes_since_tag_sql("gold")},
totals AS (
    SELECT material_code, vendor_id, currency, count(*) AS row_count,
           count(*) FILTER (is_eligible) AS eligible_rows,
           count(DISTINCT customer_id) AS customer_count, min(price) AS min_price,
           max(price) AS max_price
    FROM latest GROUP BY ALL
)
SELECT *, EXISTS (FROM (FROM gained UNION ALL FROM lost) changed
                  WHERE {null_safe_equal_sql("changed", "totals", "material_code, vendor_id, currency")})
              AS refreshed
FROM totals
"""

RESUME_AFTER_STOP_SQL = changes_between_sql(
    f"SELECT snapshot_id, v, v - 1 AS v0 FROM versions WHERE v > {_tagged_version_sql('store')}"
)


def _join_customers_sql(relation: str, customer_filter: str) -> str:
    return f"""(
    SELECT held.*, segment, sales_org, account_status
    FROM (SELECT {DATA_COLUMNS_SQL}, count(*) AS copies FROM {relation} GROUP BY ALL) held
    LEFT JOIN (FROM customer_master WHERE {customer_filter} QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY extracted_at DESC, record_id DESC) = 1
    ) USING (customer_id))"""


GOLD_TWO_SOURCE_REFRESH_SQL = f"""
{changes_since_tag_sql("gold")},
first_run AS {_join_customers_sql("earlier", "extracted_at < '2025-06-22'")},
second_run AS {_join_customers_sql("latest", "true")}
SELECT *, false AS refreshed FROM (FROM second_run INTERSECT FROM first_run)
UNION ALL SELECT *, true FROM (FROM second_run EXCEPT FROM first_run)
"""
