"""DuckDB SQL queries that define the expected results of the table maintenance jobs."""

from millrace.plans.changes.sql import HISTORY_CTES, changes_between_sql

_IS_LIVE = (
    "count(*) FILTER (entry_kind = 'ADDED') > count(*) FILTER (entry_kind = 'REMOVED')"
)
_FILE_USAGE_CTES = f"""{HISTORY_CTES}, uses AS (
    SELECT later.v, file_path FROM file_entries JOIN versions own USING (snapshot_id)
    JOIN versions later ON later.v >= own.v GROUP BY 1, 2 HAVING {_IS_LIVE}
)"""


def _retained_versions_sql(keep_last: int) -> str:
    return f"""(FROM versions WHERE len(consumer_tags) > 0
                OR v > (SELECT count(*) FROM versions) - {keep_last})"""


MISSING_DATA_FILES_SQL = f"""
WITH {_FILE_USAGE_CTES}
SELECT file_path, max(v) = (SELECT max(v) FROM versions) AS in_latest
FROM uses JOIN {_retained_versions_sql(2)} USING (v)
WHERE file_path NOT IN (SELECT file_path FROM file_entries WHERE entry_kind = 'LISTED')
GROUP BY file_path
"""

DAILY_MAINTENANCE_SQL = f"""
WITH {_FILE_USAGE_CTES},
listed AS (
    SELECT file_path,
           CASE WHEN file_path IN (SELECT file_path FROM uses JOIN {_retained_versions_sql(2)} USING (v))
                THEN NULL
                WHEN file_path IN (SELECT file_path FROM uses) THEN 'expired'
                WHEN max(modified_at) < '2025-06-30' THEN 'orphan' END AS reason,
           max(size_bytes) AS size_bytes
    FROM file_entries WHERE entry_kind = 'LISTED' GROUP BY file_path
)
FROM listed WHERE reason IS NOT NULL
"""

EXPIRE_OLD_VERSIONS_SQL = changes_between_sql(
    f"SELECT snapshot_id, v, lag(v, 1, 0) OVER (ORDER BY v) AS v0 FROM {_retained_versions_sql(5)}"
)

COMPACTION_CANDIDATES_SQL = f"""
WITH live AS (
    SELECT max(entry_id) FILTER (entry_kind = 'ADDED') AS entry_id
    FROM file_entries SEMI JOIN portfolio_snapshots USING (snapshot_id)
    GROUP BY file_path HAVING {_IS_LIVE}
)
SELECT partition_day, count(*) AS live_files, sum(greatest(size_bytes, 0))::BIGINT AS live_bytes,
       count(*) FILTER (coalesce(size_bytes, 0) < 268435456) AS small_files,
       greatest((live_bytes + 268435455) // 268435456, 1) AS target_files,
       live_files > target_files AS needs_compaction
FROM live JOIN file_entries USING (entry_id) GROUP BY partition_day
"""

STORAGE_RECLAIM_SQL = """
WITH written AS (
    SELECT 1 + (received_at >= '2025-05-15')::INT + (received_at >= '2025-06-01')::INT
             + (received_at >= '2025-06-15')::INT + (received_at >= '2025-06-25')::INT AS load,
           last_updated::DATE AS update_day, count(*) AS n
    FROM portfolio_feed GROUP BY ALL),
held AS (
    FROM written JOIN (VALUES (2), (4), (5)) kept(version) ON load <= version
    QUALIFY load = max(load) OVER (PARTITION BY version, update_day))
SELECT load_no::INT AS load_no, load_no IN (2, 4, 5) AS retained,
       if(retained, (SELECT coalesce(sum(n), 0) FROM held WHERE version = load_no), NULL)::BIGINT
           AS version_rows,
       (SELECT coalesce(sum(n), 0) FROM written WHERE load = load_no)::BIGINT AS rows_written,
       (SELECT coalesce(sum(n), 0) FROM (SELECT DISTINCT load, update_day, n FROM held)
        WHERE load = load_no)::BIGINT AS rows_stored
FROM range(1, 6) loads(load_no)
"""
