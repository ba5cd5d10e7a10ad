"""Streaming aggregations.

State is one small row per group regardless of input volume, so no watermark is needed and late
rows are always counted. Each micro-batch upserts its changed groups into a target table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import interval_literal
from millrace.operators.changes import change_weight
from millrace.quality.checks import is_valid
from millrace.quality.contract import DataContract, portfolio_contract
from millrace.storage.keyed_table import KeyedTable
from millrace.storage.warehouse import Warehouse
from millrace.streaming.runner import StreamLoad, replay

TOTALS_KEY = ("vendor_id", "currency")
WINDOW_KEY = ("window_start", "vendor_id")
# Deliveries are due at 02:00 and 14:00.
_DELIVERY_WINDOWS = {"windowDuration": "12 hours", "startTime": "2 hours"}


def _build_merge_load(
    target: KeyedTable, aggregated_df: DataFrame, removed: str | None = None
) -> StreamLoad:
    return StreamLoad(
        aggregated_df,
        lambda batch_df, _: target.merge(batch_df, removed),
        small_state=True,
    )


def build_live_totals_load(changelog: DataFrame, target: KeyedTable) -> StreamLoad:
    """Net inserts against deletes per vendor and currency, deleting groups with zero live rows."""
    weight = change_weight()
    totals_df = (
        changelog.filter(weight.isNotNull())
        .groupBy(*TOTALS_KEY)
        .agg(
            F.sum(weight).alias("live_rows"),
            F.sum(F.when(F.col("is_eligible"), weight).otherwise(0)).alias(
                "eligible_rows"
            ),
            F.sum(weight * F.zeroifnull("price"))
            .cast("decimal(20,2)")
            .alias("price_total"),
            F.max("change_ordinal").alias("last_ordinal"),
        )
        .withColumn("cancelled", F.col("live_rows") == 0)
    )
    return _build_merge_load(target, totals_df, removed="cancelled")


def build_quality_windows_load(
    feed: DataFrame, contract: DataContract, target: KeyedTable
) -> StreamLoad:
    """Count missing prices and invalid currencies per vendor and event-time delivery window."""
    window = F.window("last_updated", **_DELIVERY_WINDOWS)
    row_count = F.col("row_count")
    completeness = (row_count - F.col("missing_prices")) / row_count
    alert = (completeness < contract.service_levels["completeness"]) | (
        F.col("bad_currencies") > 0
    )
    metrics_df = (
        feed.groupBy(window["start"].alias("window_start"), "vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("price")).alias("missing_prices"),
            F.count_if(~is_valid(contract, "currency")).alias("bad_currencies"),
        )
        .withColumn("alert", alert)
    )
    return _build_merge_load(target, metrics_df)


def build_vendor_activity_load(
    feed: DataFrame, max_silence: str, target: KeyedTable
) -> StreamLoad:
    """Track each vendor's first arrival, last arrival and row count per ``max_silence`` window.

    No gap within a tumbling window can exceed ``max_silence``, so these aggregates are enough to
    derive sessions. Session windows would sort all of a vendor's rows in one task and drop late rows.
    """
    window = F.window("received_at", max_silence)
    activity_df = (
        feed.filter(F.isnotnull("vendor_id"))
        .groupBy(window["start"].alias("window_start"), "vendor_id")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("row_count"),
        )
    )
    return _build_merge_load(target, activity_df)


def sessionize_activity(activity_df: DataFrame, max_silence: str) -> DataFrame:
    """Merge each vendor's activity windows into sessions, split at gaps over ``max_silence``."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("window_start")
    is_new_session = F.col("first_at") > F.lag("last_at").over(
        vendor_window
    ) + interval_literal(max_silence)
    return (
        activity_df.withColumn("resumes", is_new_session)
        .withColumn("spell_no", F.count_if("resumes").over(vendor_window))
        .groupBy("vendor_id", "spell_no")
        .agg(
            F.min("first_at").alias("spell_start"),
            F.max("last_at").alias("spell_end"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("spell_no")
    )


def _scratch_table(spark: SparkSession, name: str, keys: Sequence[str]) -> KeyedTable:
    return Warehouse.scratch(spark).keyed_table(name, keys)


def stream_changelog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changelog and return the live totals per vendor and currency."""
    target = _scratch_table(spark, "vendor_totals", TOTALS_KEY)
    replay(
        spark,
        data_dir,
        "portfolio_changelog",
        partial(build_live_totals_load, target=target),
    )
    return target.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return data quality metrics and alerts per vendor and window."""
    target = _scratch_table(spark, "quality_windows", WINDOW_KEY)
    build_load = partial(
        build_quality_windows_load, contract=portfolio_contract(), target=target
    )
    replay(spark, data_dir, "portfolio_feed", build_load)
    return target.read()


def stream_delivery_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return vendor delivery sessions, with the freshness SLA as the max gap."""
    max_silence = f"{portfolio_contract().service_levels['max_age_hours']} hours"
    activity_table = _scratch_table(spark, "vendor_activity", WINDOW_KEY)
    build_load = partial(
        build_vendor_activity_load, max_silence=max_silence, target=activity_table
    )
    replay(spark, data_dir, "portfolio_feed", build_load)
    return sessionize_activity(activity_table.read(), max_silence)
