"""Maintenance based on a versioned table's metadata. Never modifies the table's data files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.times import timestamp_literal
from millrace.operators.joins import join_lookup, filter_unmatched_keys
from millrace.operators.snapshots import (
    compute_file_usage,
    is_retained,
    live_files,
    with_version_numbers,
    with_step_numbers,
)
from millrace.plans import REPORTING_TIME
from millrace.plans.changes.source import read_portfolio_history
from millrace.run import JobReport, report
from millrace.sinks.error_log import StepGuard
from millrace.sources.versioned import VersionedSource
from millrace.storage.table import Table
from millrace.storage.upkeep import (
    ORPHAN_GRACE_PERIOD,
    TARGET_FILE_BYTES,
    target_file_count,
)
from millrace.storage.warehouse import Warehouse

DELETION_LIST_TABLE = "files_to_delete"


def plan_file_deletions(
    entries: DataFrame,
    snapshots: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    keep_last: int = 2,
) -> JobReport:
    """Write the snapshots to retain and the files to delete, marked 'expired' or 'orphan'.

    Snapshot expiration and orphan detection are independent steps: if one fails, the error is
    logged and the other still runs. Only expiration reads consumer tags, and only orphan detection
    reads file modification times.
    """
    deletions_table = warehouse.table(DELETION_LIST_TABLE)
    deletions_table.truncate()

    def get_listed_files(*columns: str) -> DataFrame:
        grouped = entries.filter(F.col("entry_kind") == "LISTED").groupBy("file_path")
        return grouped.agg(
            *(F.max(name).alias(name) for name in ("size_bytes", *columns))
        )

    def mark_for_deletion(files_df: DataFrame, reason: str) -> int:
        return deletions_table.append(
            files_df.select("file_path", F.lit(reason).alias("reason"), "size_bytes")
        )

    def expire_snapshots() -> int:
        should_retain = is_retained(keep_last)
        retained_df = (
            with_version_numbers(snapshots)
            .filter(should_retain)
            .select(snapshots.columns)
        )
        warehouse.table("retained_snapshots").overwrite(retained_df)
        expired_df = compute_file_usage(entries, snapshots, should_retain).filter(
            ~F.col("retained")
        )
        return mark_for_deletion(
            get_listed_files().join(expired_df, "file_path"), "expired"
        )

    def find_orphans() -> int:
        candidates_df = get_listed_files("modified_at").filter(
            F.col("modified_at") < timestamp_literal(now - ORPHAN_GRACE_PERIOD)
        )
        referenced_df = compute_file_usage(entries, snapshots, retained=F.lit(True))
        return mark_for_deletion(
            filter_unmatched_keys(candidates_df, referenced_df, "file_path"), "orphan"
        )

    with StepGuard(warehouse.error_log(), "file_entries", fail_fast=False) as guard:
        expired_count = guard.run("expire_snapshots", expire_snapshots)
        orphan_count = guard.run("find_orphans", find_orphans)
    return report(
        DELETION_LIST_TABLE,
        status=guard.status(),
        expired_files=expired_count or 0,
        orphan_files=orphan_count or 0,
    )


def find_missing_files(
    entries: DataFrame, snapshots: DataFrame, keep_last: int = 2
) -> DataFrame:
    """Return files referenced by a retained snapshot but missing from storage.

    ``in_latest`` indicates whether the latest snapshot references the file.
    """
    referenced_df = compute_file_usage(
        entries, snapshots, is_retained(keep_last)
    ).filter("retained")
    listed_df = (
        entries.filter(F.col("entry_kind") == "LISTED").select("file_path").distinct()
    )
    return referenced_df.join(listed_df, "file_path", "left_anti").select(
        "file_path", "in_latest"
    )


def shorten_history(
    source: VersionedSource,
    changelog_table: Table,
    snapshots_table: Table,
    keep_last: int = 5,
) -> VersionedSource:
    """Write a history of only the last ``keep_last`` and tagged snapshots; return it as a source.

    The rows and tags of each retained snapshot are unchanged.
    """
    should_retain = is_retained(keep_last)
    retained_df = with_step_numbers(source.snapshots, should_retain).filter("chosen")
    ordinals_df = retained_df.withColumn("change_ordinal", F.col("step") - 1)
    changes_df = join_lookup(
        source.changes_at(should_retain), ordinals_df, "snapshot_id", ["change_ordinal"]
    )
    changelog_table.overwrite(
        changes_df.withColumnRenamed("snapshot_id", "commit_snapshot_id")
    )
    snapshots_table.overwrite(retained_df.select(source.snapshots.columns))
    return VersionedSource(
        changelog_table.read(), snapshots_table.read(), balanced=True
    )


def find_partitions_to_compact(
    entries: DataFrame, snapshots: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return each partition's live file stats, target file count and ``needs_compaction`` flag."""
    file_size = F.greatest("size_bytes", F.lit(0))
    return (
        live_files(entries, snapshots)
        .groupBy("partition_day")
        .agg(
            F.count("*").alias("live_files"),
            F.sum(file_size).alias("live_bytes"),
            F.count_if(file_size < target_bytes).alias("small_files"),
            target_file_count(F.sum(file_size), target_bytes).alias("target_files"),
        )
        .withColumn("needs_compaction", F.col("live_files") > F.col("target_files"))
    )


def _read_file_metadata(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("file_entries", "portfolio_snapshots")
    ]


def daily_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old snapshots and return the expired and orphan files to delete."""
    warehouse = Warehouse.scratch(spark)
    plan_file_deletions(
        *_read_file_metadata(spark, data_dir), warehouse, REPORTING_TIME
    )
    return warehouse.table(DELETION_LIST_TABLE).read()


def missing_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing data files that make a retained snapshot unreadable."""
    return find_missing_files(*_read_file_metadata(spark, data_dir))


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all but the last five and any tagged versions; return the resulting changelog."""
    warehouse = Warehouse.scratch(spark)
    tables = warehouse.table("short_changelog"), warehouse.table("short_snapshots")
    retained_history = shorten_history(read_portfolio_history(spark, data_dir), *tables)
    return retained_history.changelog.select(
        F.col("commit_snapshot_id").alias("snapshot_id"),
        "change_type",
        *retained_history.columns
    )


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the partitions that need compaction, using a target file size of 256 MiB."""
    return find_partitions_to_compact(*_read_file_metadata(spark, data_dir))
