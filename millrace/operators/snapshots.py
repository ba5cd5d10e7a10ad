"""Operators on a table's snapshot list and data file entries.

The snapshot list has one row per commit and does not grow with the table's row count, so it is
safe to sort in an unpartitioned window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.dedup import prepend_key_hash
from millrace.operators.joins import skew_safe_join

SNAPSHOT_ORDER = ("committed_at", "snapshot_id")


def with_version_numbers(snapshots: DataFrame) -> DataFrame:
    """Add ``version_no``, starting at 1, and ``later_snapshots``, the number of newer snapshots."""
    commit_window = Window.orderBy(*SNAPSHOT_ORDER)
    full_window = commit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_no = F.row_number().over(commit_window)
    return snapshots.withColumns(
        {
            "version_no": version_no,
            "later_snapshots": F.count("*").over(full_window) - version_no,
        }
    )


def is_retained(keep_last: int) -> Column:
    """Return whether a numbered snapshot is among the last ``keep_last`` or has a consumer tag."""
    return (F.col("later_snapshots") < keep_last) | (F.size("consumer_tags") > 0)


def with_step_numbers(snapshots: DataFrame, is_selected: Column) -> DataFrame:
    """Number the selected snapshots as ``step`` 1, 2, ...; unselected ones get the next step."""
    preceding_window = Window.orderBy(*SNAPSHOT_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = with_version_numbers(snapshots).withColumn("chosen", is_selected)
    return flagged.withColumn(
        "step", (F.count_if("chosen").over(preceding_window) + 1).cast("int")
    )


def _file_ref_count_delta() -> Column:
    entry_kind = F.col("entry_kind")
    return (
        F.when(entry_kind == "ADDED", 1).when(entry_kind == "REMOVED", -1).otherwise(0)
    )


def compute_file_usage(
    entries: DataFrame, snapshots: DataFrame, retained: Column
) -> DataFrame:
    """Flag each referenced ``file_path`` as in a ``retained`` snapshot and/or ``in_latest``.

    A file's reference count changes only at its own entries, so no cross join with snapshots is
    needed: an interval in which the file is referenced includes a retained snapshot if and only if
    the file's next entry falls in a later step.
    """
    steps = with_step_numbers(snapshots, retained)
    trailing_step = steps.select(F.count_if("chosen") + 1).scalar()
    commits = steps.select("snapshot_id", "version_no", "step")
    file_window = Window.partitionBy(prepend_key_hash(["file_path"])).orderBy(
        "version_no"
    )
    return (
        skew_safe_join(entries, commits, ["snapshot_id"], "inner")
        .groupBy("file_path", "version_no", "step")
        .agg(F.sum(_file_ref_count_delta()).alias("net"))
        .withColumns(
            {
                "uses": F.sum("net").over(file_window),
                "next": F.lead("step").over(file_window),
            }
        )
        .filter(F.col("uses") > 0)
        .withColumn("retained", F.coalesce("next", trailing_step) > F.col("step"))
        .groupBy("file_path")
        .agg(
            F.bool_or("retained").alias("retained"),
            F.bool_or(F.isnull("next")).alias("in_latest"),
        )
    )


def live_files(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot's files, with ``partition_day`` and ``size_bytes`` as last added."""
    added_entry_id = F.when(F.col("entry_kind") == "ADDED", F.col("entry_id"))
    return (
        skew_safe_join(
            entries, snapshots.select("snapshot_id"), ["snapshot_id"], "left_semi"
        )
        .groupBy("file_path")
        .agg(
            F.sum(_file_ref_count_delta()).alias("uses"),
            F.max_by("partition_day", added_entry_id).alias("partition_day"),
            F.max_by("size_bytes", added_entry_id).alias("size_bytes"),
        )
        .filter(F.col("uses") > 0)
        .drop("uses")
    )
