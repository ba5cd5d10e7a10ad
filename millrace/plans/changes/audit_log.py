"""Exactly-once delivery of the versioned table's commits to an audit log.

The append and the checkpoint are separate writes, and a job can fail between them. The log's own
commit therefore also records its last snapshot, which takes precedence over the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.changes.balances import RowBalances, open_incremental_history
from millrace.plans.changes.source import read_portfolio_history
from millrace.run import JobReport, LoadType, report
from millrace.sources.versioned import VersionedSource
from millrace.storage.table import Table
from millrace.storage.warehouse import ConsumerCheckpoint, Warehouse


def append_new_commits(
    source: VersionedSource,
    audit_log: Table,
    checkpoint: ConsumerCheckpoint,
    balances: RowBalances | None = None,
) -> int:
    """Append the changes of each snapshot not yet logged and return the number of rows appended."""
    commit_marker = audit_log.commit().marker
    last_delivered = checkpoint.position() if commit_marker is None else commit_marker
    latest = source.latest()
    if audit_log.exists() and last_delivered == latest:
        return 0
    is_start = F.col("snapshot_id").eqNullSafe(last_delivered)
    with open_incremental_history(source, last_delivered, latest, balances) as history:
        affected_history = history.around_changes(
            last_delivered, latest, source.columns
        )
        changes = affected_history.changes_at(is_start | ~source.up_to(last_delivered))
        return audit_log.append(changes.filter(~is_start), marker=latest)


def sync_audit_log(
    source: VersionedSource,
    audit_log: Table,
    checkpoint: ConsumerCheckpoint,
    balances: RowBalances | None = None,
) -> JobReport:
    """Append new commits to the audit log, then checkpoint its position."""
    appended_count = append_new_commits(source, audit_log, checkpoint, balances)
    position = audit_log.commit().marker
    if position != checkpoint.position():
        checkpoint.save(position)
    load_type = LoadType.INCREMENTAL if appended_count else LoadType.SKIPPED
    return report(audit_log.name, load_type, rows_appended=appended_count)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the commits after the ``store`` tag, simulating a first run that fails to checkpoint."""
    source = read_portfolio_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_state() -> tuple[Table, ConsumerCheckpoint, RowBalances]:
        audit_log = warehouse.table("portfolio_audit")
        return (
            audit_log,
            warehouse.progress(audit_log.name),
            RowBalances.of(warehouse, audit_log.name, source),
        )

    start_snapshot = source.tagged("store")
    audit_log, checkpoint, balances = load_state()
    checkpoint.save(start_snapshot)
    append_new_commits(
        source.as_it_stood(source.next_after(start_snapshot)),
        audit_log,
        checkpoint,
        balances,
    )
    for _ in range(2):
        sync_audit_log(source, *load_state())
    return audit_log.read()
