"""Reports on table history and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import aggregate_to_rows
from millrace.functions.predicates import is_true
from millrace.operators.changes import incremental_lower_bound, find_carryover_rows
from millrace.operators.snapshots import with_version_numbers, with_step_numbers
from millrace.plans.changes.source import AUDIT_COLUMNS, read_portfolio_history
from millrace.sources.versioned import VersionedSource


def compute_consumer_backlog(
    source: VersionedSource, ignored_columns: Sequence[str]
) -> DataFrame:
    """Return each consumer's snapshot, commit lag, and pending net and effective change counts."""
    is_step_boundary = (F.size("consumer_tags") > 0) | (F.col("later_snapshots") == 0)
    position = F.struct(
        "step", "snapshot_id", F.col("later_snapshots").alias("commits_behind")
    )
    consumers_df = (
        with_step_numbers(source.snapshots, is_step_boundary)
        .withColumn("consumer", F.explode(F.array_compact("consumer_tags")))
        .groupBy("consumer")
        .agg(F.max(position).alias("position"))
        .select("consumer", "position.*")
        .withColumn("has_changed", F.col("commits_behind") > 0)
    )
    pending_df = _count_changes_after_each_step(
        source, is_step_boundary, ignored_columns
    )
    return consumers_df.join(pending_df, "step", "left").drop("step").fillna(0)


def _count_changes_after_each_step(
    source: VersionedSource, is_step_boundary: Column, ignored_columns: Sequence[str]
) -> DataFrame:
    """Count the changes between each step and the latest snapshot, for all consumers in one pass.

    A row is exploded only to the steps at which its count differs from the latest snapshot.
    """
    row_window = source.per_row()
    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delta = F.col("delta")
    content_columns = [name for name in source.columns if name not in ignored_columns]
    return (
        source.timeline(is_step_boundary)
        .withColumns(
            {
                "delta": F.last("held").over(unbounded_window) - F.col("held_before"),
                "held_since": F.lag("step", default=1).over(row_window),
            }
        )
        .filter((delta != 0) & (F.col("held_since") < F.col("step")))
        .withColumn("step", F.explode(F.sequence("held_since", F.col("step") - 1)))
        .groupBy("step", *content_columns)
        .agg(
            F.sum(F.greatest(delta, F.lit(0))).alias("gained"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("lost"),
        )
        .groupBy("step")
        .agg(
            F.sum("gained").alias("net_inserts"),
            F.sum("lost").alias("net_deletes"),
            F.sum(F.when(F.col("lost") == 0, F.col("gained"))).alias("real_upserts"),
        )
    )


def compute_commit_churn(source: VersionedSource) -> DataFrame:
    """Count inserted, deleted and carryover rows per snapshot, and the resulting table size."""
    commit_stats_df = (
        source.timeline(F.lit(True))
        .groupBy("snapshot_id")
        .agg(
            F.sum("inserts").alias("inserts"),
            F.sum("deletes").alias("deletes"),
            F.sum(F.least("inserts", "deletes")).alias("carried_over"),
            F.sum(F.col("held") - F.col("held_before")).alias("growth"),
        )
    )
    return (
        with_version_numbers(source.snapshots)
        .select("snapshot_id", "version_no")
        .join(commit_stats_df, "snapshot_id", "left")
        .fillna(0)
        .withColumn("rows_after", F.sum("growth").over(Window.orderBy("version_no")))
        .drop("growth")
    )


def build_validity_intervals(source: VersionedSource) -> DataFrame:
    """Return one validity interval per distinct row and run of consecutive snapshots containing it.

    The end of the interval is null for current rows.
    """
    is_present = F.col("held") > 0
    # After the filter, each row's events alternate between insert and delete.
    next_delete = F.lead(F.struct("snapshot_id", "committed_at")).over(source.per_row())
    return (
        source.timeline(F.lit(True))
        .filter(is_present != (F.col("held_before") > 0))
        .withColumn("departure", next_delete)
        .filter(is_present)
        .select(
            *source.columns,
            F.col("snapshot_id").alias("from_snapshot_id"),
            F.col("committed_at").alias("valid_from"),
            F.col("departure.snapshot_id").alias("to_snapshot_id"),
            F.col("departure.committed_at").alias("valid_to"),
        )
    )


def compare_lookbacks(
    source: VersionedSource,
    processed_id: int | None,
    date_column: str,
    lookback_minutes: Sequence[int],
) -> DataFrame:
    """Count the rows a date-based load would read, miss and reread per lookback, in one pass."""
    net_inserts = F.greatest(F.col("_new") - F.col("_old"), F.lit(0))

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    def build_metrics(lookback: int) -> Column:
        lower_bound = incremental_lower_bound(
            source.committed_at(processed_id), f"{lookback} minutes"
        )
        is_read = lower_bound.isNull() | is_true(F.col(date_column) >= lower_bound)
        return F.struct(
            F.lit(lookback).alias("lookback_minutes"),
            lower_bound.alias("bound_at"),
            sum_or_zero(F.when(is_read, F.col("_new"))).alias("rows_read"),
            sum_or_zero(net_inserts).alias("changed_rows"),
            sum_or_zero(F.when(~is_read, net_inserts)).alias("missed_rows"),
            sum_or_zero(F.when(is_read, F.col("_new") - net_inserts)).alias(
                "reread_rows"
            ),
        )

    return aggregate_to_rows(
        source.copies(_old=processed_id, _new=source.latest()),
        list(map(build_metrics, lookback_minutes)),
    )


def unchanged_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows rewritten with no change outside the audit columns, which wastes writes."""
    return find_carryover_rows(
        read_dataset(spark, data_dir, "portfolio_changelog"), AUDIT_COLUMNS
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each consumer has pending changes, and how many."""
    return compute_consumer_backlog(
        read_portfolio_history(spark, data_dir), AUDIT_COLUMNS
    )


def commit_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows written by each commit and the resulting table size."""
    return compute_commit_churn(read_portfolio_history(spark, data_dir))


def row_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the changelog into an SCD Type 2 history table with validity intervals."""
    return build_validity_intervals(read_portfolio_history(spark, data_dir))


def lookback_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookbacks from zero to one week to help tune the silver consumer."""
    source = read_portfolio_history(spark, data_dir)
    lookback_minutes = (0, 30, 120, 1440, 10080)
    return compare_lookbacks(
        source, source.tagged("silver"), "last_updated", lookback_minutes
    )
