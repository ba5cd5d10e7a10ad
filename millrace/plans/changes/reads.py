"""Time travel reads and snapshot diffs for the versioned portfolio table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import empty_frame
from millrace.functions.times import timestamp_literal
from millrace.operators.changes import (
    DELTA_COLUMN,
    deltas_to_changes,
    get_net_inserts,
    repeat_rows,
    filter_incremental_rows,
)
from millrace.plans.changes.source import AUDIT_COLUMNS, read_portfolio_history
from millrace.plans.portfolio.current import KEY
from millrace.sources.versioned import VersionedSource
from millrace.storage.scratch import materialize


def read_as_of(
    source: VersionedSource, timestamps: Sequence[datetime | str]
) -> DataFrame:
    """Read the table as of each timestamp in a single pass over the changelog."""
    snapshot_ids = {
        f"_copies_{index}": source.at(ts) for index, ts in enumerate(timestamps)
    }
    version_structs = [
        F.struct(
            timestamp_literal(ts).alias("as_of"),
            F.lit(snapshot_id).cast("long").alias("snapshot_id"),
            F.col(count_column).alias("_copies"),
        )
        for ts, (count_column, snapshot_id) in zip(
            timestamps, snapshot_ids.items(), strict=True
        )
    ]
    counts_df = source.copies(**snapshot_ids).select(
        F.inline(F.array(*version_structs)), *source.columns
    )
    return repeat_rows(counts_df, "_copies")


def find_deleted_keys(
    source: VersionedSource, start_id: int | None, end_id: int | None
) -> DataFrame:
    """Return keys present in the start snapshot but absent from the end snapshot.

    Each key includes the number of rows removed and their latest ``last_updated``.
    """
    return (
        source.around_changes(start_id, end_id, KEY)
        .copies(_old=start_id, _new=end_id)
        .groupBy(*KEY)
        .agg(
            F.sum("_old").alias("rows_removed"),
            F.max(F.when(F.col("_old") > 0, F.col("last_updated"))).alias(
                "last_updated"
            ),
            F.sum("_new").alias("rows_left"),
        )
        .filter((F.col("rows_removed") > 0) & (F.col("rows_left") == 0))
        .drop("rows_left")
    )


def latest_version_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table as of its latest commit."""
    source = read_portfolio_history(spark, data_dir)
    latest_id = source.latest()
    return source.read(latest_id).select(
        F.lit(latest_id).cast("long").alias("snapshot_id"), "*"
    )


def version_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table as of 1, 15 and 25 June 2025."""
    return read_as_of(
        read_portfolio_history(spark, data_dir),
        ["2025-06-01", "2025-06-15", "2025-06-25"],
    )


def net_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the gold consumer's unprocessed commits to net inserts and deletes."""
    source = read_portfolio_history(spark, data_dir)
    return deltas_to_changes(source.deltas(source.tagged("gold"), source.latest()))


def effective_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows inserted or updated since the gold tag, ignoring audit-only changes."""
    source = read_portfolio_history(spark, data_dir)
    deltas_df = materialize(source.deltas(source.tagged("gold"), source.latest()))
    return repeat_rows(get_net_inserts(deltas_df, AUDIT_COLUMNS), DELTA_COLUMN)


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys deleted since the silver tag, which an upsert-only load would miss."""
    source = read_portfolio_history(spark, data_dir)
    return find_deleted_keys(source, source.tagged("silver"), source.latest())


def changes_since_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed rows updated since the commit tagged export, with a two-hour lookback."""
    source = read_portfolio_history(spark, data_dir)
    processed_id = source.tagged("export")
    feed_df = read_dataset(spark, data_dir, "portfolio_feed")
    recent_df = filter_incremental_rows(
        feed_df, "last_updated", source.committed_at(processed_id), lookback="2 hours"
    )
    is_up_to_date = processed_id is not None and processed_id == source.latest()
    return empty_frame(spark, feed_df.schema) if is_up_to_date else recent_df
