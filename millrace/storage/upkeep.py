"""Maintenance for Parquet tables: compaction, version expiry and orphan file cleanup."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import create_small_frame
from millrace.functions.predicates import is_true
from millrace.operators.joins import skew_safe_join
from millrace.storage.listing import (
    delete_owned_files,
    is_created_by_this_process,
    list_data_files,
)
from millrace.storage.scratch import materialize
from millrace.storage.table import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024
ORPHAN_GRACE_PERIOD = timedelta(days=1)
VERSIONS_RETAINED_AFTER_LOAD = 5


def target_file_count(
    size_bytes: Column, target_bytes: int = TARGET_FILE_BYTES
) -> Column:
    """Return the number of target-size files needed for ``size_bytes``, with a minimum of one."""
    size_ratio = size_bytes.cast("decimal(20,0)") / target_bytes
    return F.greatest(F.ceil(size_ratio), F.lit(1)).cast("long")


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions that exceed their target file count and return the number of rows written.

    Each output file has its own task, so large partitions are written in parallel. Readers see the
    old files until all new files are committed.
    """
    partition_hash = F.xxhash64(F.lit(0), *table.partition_by).alias("_partition")
    # Safe to collect: at most one row per partition, which the commit record already lists.
    fragmented_partitions = (
        table.files()
        .groupBy(partition_hash)
        .agg(
            F.count("*").alias("found"),
            target_file_count(F.sum("length"), target_bytes).alias("due"),
        )
        .filter(F.col("found") > F.col("due"))
        .collect()
    )
    if not fragmented_partitions:
        return 0
    target_counts = {row["_partition"]: row["due"] for row in fragmented_partitions}
    # Hash each row's file position instead of its values so that duplicates are spread evenly too.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_place"
    )
    current_df = table.read()
    df = current_df.filter(partition_hash.isin(*target_counts)).select(
        "*", partition_hash, position_hash
    )
    file_index = F.col("_files_so_far") - 1 - F.pmod("_place", "_files")
    output_df = _with_file_ranges(df, target_counts).repartitionById(
        sum(target_counts.values()), file_index.cast("int")
    )
    return table.overwrite_partitions(
        output_df.select(current_df.columns), arranged=True
    )


def _with_file_ranges(df: DataFrame, target_counts: dict[int, int]) -> DataFrame:
    """Add each partition's target file count and the cumulative count across partitions."""
    if len(target_counts) == 1:
        file_count = F.lit(sum(target_counts.values()))
        return df.withColumns({"_files": file_count, "_files_so_far": file_count})
    ranges_df = create_small_frame(
        df.sparkSession,
        zip(
            target_counts,
            target_counts.values(),
            accumulate(target_counts.values()),
            strict=True,
        ),
        "_partition long, _files long, _files_so_far long",
    )
    return skew_safe_join(df, ranges_df, ["_partition"], "inner")


def vacuum_files(
    table: Table,
    delete: bool = False,
    grace_period: timedelta = ORPHAN_GRACE_PERIOD,
    now: datetime | None = None,
) -> DataFrame:
    """Find data files that no readable version references, using only persisted state.

    Returns ``folder``, ``file``, ``size_bytes``, ``reason`` and ``action``. The reason is 'expired'
    if the latest expiry released the file, otherwise 'orphan'. Orphans within the grace period are
    'spared' because a load may still be writing them. With ``delete``, the other files written by
    this process are 'deleted'. The rest are 'reported' for the storage owner to remove.
    """
    cutoff = (now or datetime.now(UTC)) - grace_period
    needed_by_folder = dict.fromkeys(table.folders_of(table.last_expired()), False)
    needed_by_folder |= dict.fromkeys(table.folders_of(table.versions()), True)
    committed_df = create_small_frame(
        table.spark, needed_by_folder.items(), "folder string, needed boolean"
    )
    is_orphan = F.isnull("needed")
    reason = F.when(is_orphan, "orphan").otherwise("expired")
    action = (
        F.when(is_orphan & (F.col("modified_at") >= F.lit(cutoff)), "spared")
        .when(F.lit(delete) & is_created_by_this_process(), "deleted")
        .otherwise("reported")
    )
    unreferenced_df = materialize(
        skew_safe_join(list_data_files(table.data), committed_df, ["folder"])
        .filter(~is_true(F.col("needed")))
        .select(
            "folder",
            "file",
            "size_bytes",
            reason.alias("reason"),
            action.alias("action"),
        )
    )
    to_delete_df = unreferenced_df.filter(F.col("action") == "deleted")
    if delete and not to_delete_df.isEmpty():
        delete_owned_files(table.data, to_delete_df)
    return unreferenced_df


def expire_and_vacuum(
    table: Table,
    keep: int = VERSIONS_RETAINED_AFTER_LOAD,
    pinned: Collection[int] = (),
    delete: bool = False,
) -> DataFrame:
    """Expire all but the latest ``keep`` and pinned versions, then vacuum unreferenced files."""
    table.expire_versions(keep, pinned)
    return vacuum_files(table, delete)
