"""Recurring warehouse maintenance. A failure on one table is logged and does not stop the rest."""

from functools import partial

from pyspark.sql import functions as F

from millrace.plans.runner import Environment, Job
from millrace.run import JobReport, report
from millrace.sinks.error_log import StepGuard
from millrace.storage.table import Table
from millrace.storage.upkeep import compact, expire_and_vacuum

UNNEEDED_FILES_TABLE = "unneeded_files"
_RETAINED_VERSIONS = 2


def _run_daily_maintenance(env: Environment) -> JobReport:
    """Expire all versions except the last two and any pinned by consumers; list deletable files."""
    tables = env.warehouse.stored_tables()
    deletions_table = env.warehouse.table(UNNEEDED_FILES_TABLE)
    deletions_table.truncate()

    def expire_and_list_files(name: str, table: Table) -> int:
        files_df = expire_and_vacuum(
            table, _RETAINED_VERSIONS, env.warehouse.pinned_versions(name)
        )
        path = F.concat_ws(
            "/", F.lit(table.data.uri()), F.nullif("folder", F.lit("")), "file"
        )
        return deletions_table.append(
            files_df.withColumns({"table_name": F.lit(name), "path": path})
        )

    with StepGuard(env.warehouse.error_log(), "daily_upkeep", fail_fast=False) as guard:
        file_counts = [
            guard.run(name, partial(expire_and_list_files, name, table)) or 0
            for name, table in tables.items()
        ]
    return report(
        UNNEEDED_FILES_TABLE, status=guard.status(), files_listed=sum(file_counts)
    )


def _run_weekly_compaction(env: Environment) -> JobReport:
    """Compact the small files of every table."""
    with StepGuard(
        env.warehouse.error_log(), "weekly_upkeep", fail_fast=False
    ) as guard:
        tables = env.warehouse.stored_tables()
        row_counts = [
            guard.run(name, partial(compact, table)) or 0
            for name, table in tables.items()
        ]
    return report("compaction", status=guard.status(), rows_rewritten=sum(row_counts))


MAINTENANCE_JOBS = {
    "weekly": Job(_run_weekly_compaction),
    "daily": Job(_run_daily_maintenance),
}
