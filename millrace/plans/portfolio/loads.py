"""Load strategies for the feed: append, partition overwrite, upsert and schema evolution."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import union_all
from millrace.functions.predicates import all_not_null
from millrace.functions.times import utc_to_local
from millrace.operators.clean import LOCAL_TIMEZONE, with_audit_columns
from millrace.operators.dedup import latest_per_key
from millrace.operators.merge import label_merge_outcome
from millrace.plans.portfolio.current import (
    DATA_COLUMNS,
    KEY,
    UPDATE_ORDER,
    split_into_deliveries,
    with_update_day,
)
from millrace.run import JobReport, LoadType, RunContext, Status, report
from millrace.sinks.error_log import ErrorLog, StepGuard
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.storage.keyed_table import KeyedTable
from millrace.storage.schema import evolve_schema
from millrace.storage.table import Table
from millrace.storage.upkeep import expire_and_vacuum
from millrace.storage.warehouse import Warehouse

AUDIT_CLOCK = datetime(2025, 7, 1, microsecond=750_000)


def append_delivery(delivery: DataFrame, target: Table) -> JobReport:
    """Append a delivery unchanged. The job fails if the extracted and loaded row counts differ."""
    rows_extracted = delivery.count()
    rows_loaded = target.append(delivery)
    status = Status.OK if rows_extracted == rows_loaded else Status.FAILED
    counts = {"rows_extracted": rows_extracted, "rows_loaded": rows_loaded}
    return report(target.name, LoadType.INCREMENTAL, status, **counts)


def append_if_compatible(
    name: str,
    delivery: DataFrame,
    target: Table,
    required_columns: Collection[str],
    error_log: ErrorLog,
) -> JobReport:
    """Append a delivery if its schema is compatible, adding any new columns to the target.

    A delivery that changes a column's type or lacks a required column is rejected. The
    incompatible columns are logged and the target is left unchanged.
    """
    with StepGuard(error_log, name, fail_fast=False) as guard:
        target_schema = target.read().schema
        guard.run(
            "compare_schemas",
            lambda: evolve_schema(target_schema, delivery.schema, required_columns),
        )
    if guard.failures:
        return report(target.name, LoadType.SKIPPED, Status.FAILED)
    return report(
        target.name, LoadType.INCREMENTAL, rows_loaded=target.append(delivery)
    )


def overwrite_delivery_partitions(
    delivery: DataFrame,
    target: Table,
    vacuum: bool = True,
    pinned_versions: Collection[int] = (),
) -> JobReport:
    """Overwrite a delivery's day partitions. If ``vacuum``, then delete old, unpinned versions."""
    load_type = LoadType.INCREMENTAL if target.exists() else LoadType.INITIAL
    rows_loaded = target.overwrite_partitions(with_update_day(delivery))
    if vacuum:
        expire_and_vacuum(target, pinned=pinned_versions, delete=True)
    return report(target.name, load_type, rows_loaded=rows_loaded)


def merge_delivery(delivery: DataFrame, target: KeyedTable, errors: Table) -> JobReport:
    """Upsert a delivery's latest update per key and record the outcome in ``merge_result``.

    Rows from the initial load are labelled 'kept' until a later delivery marks them 'updated'.
    """
    valid_df, rows_rejected = quarantine_invalid_rows(
        delivery, all_not_null(KEY), errors, "null in the key"
    )
    batch = latest_per_key(
        valid_df.select("update_id", *DATA_COLUMNS), KEY, UPDATE_ORDER
    )
    if target.exists():
        load_type = LoadType.INCREMENTAL
        batch = label_merge_outcome(batch, target.read(), KEY, "merge_result")
    else:
        load_type = LoadType.INITIAL
        batch = batch.withColumn("merge_result", F.lit("kept"))
    return report(
        target.name,
        load_type,
        rows_merged=target.merge(batch),
        rows_rejected=rows_rejected,
    )


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed as three deliveries, reconciling row counts with the table after each."""
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    target = Warehouse.scratch(spark).table("portfolio_deliveries")
    reconciliations = []
    for delivery_no, delivery in enumerate(
        split_into_deliveries(feed, "2025-06-01", "2025-06-15"), start=1
    ):
        counts = append_delivery(delivery, target).counts
        reconciliations.append(
            target.read().agg(
                F.lit(delivery_no).alias("delivery_no"),
                *(
                    F.lit(count).cast("long").alias(name)
                    for name, count in counts.items()
                ),
                F.count("*").alias("table_rows"),
                F.count_distinct("update_id").alias("table_updates"),
            )
        )
    return union_all(reconciliations)


def overwrite_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries into a day-partitioned table using dynamic partition overwrite."""
    target = Warehouse.scratch(spark).table(
        "portfolio_by_day", partition_by=["update_day"]
    )
    for delivery in split_into_deliveries(
        read_dataset(spark, data_dir, "portfolio_feed"), "2025-06-15"
    ):
        overwrite_delivery_partitions(delivery, target)
    return target.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the updates received before 15 June 2025, upsert the rest and return the table."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.keyed_table("portfolio_current", KEY)
    for delivery in split_into_deliveries(
        read_dataset(spark, data_dir, "portfolio_feed"), "2025-06-15"
    ):
        merge_delivery(delivery, target, warehouse.table("portfolio_errors"))
    return target.read()


def local_audit_times(
    spark: SparkSession, data_dir: str, clock: datetime = AUDIT_CLOCK
) -> DataFrame:
    """Convert each update's timestamps to local time and add the run's audit columns."""
    received_local, updated_local = (
        utc_to_local(F.col(name), LOCAL_TIMEZONE)
        for name in ("received_at", "last_updated")
    )
    local_df = read_dataset(spark, data_dir, "portfolio_feed").select(
        "update_id",
        received_local.alias("received_local"),
        updated_local.alias("updated_local"),
        received_local.cast("date").alias("local_day"),
    )
    audited_df = with_audit_columns(local_df, RunContext(clock=clock))
    return audited_df.select(*local_df.columns, "ingestion_ts", "job_run_id")
