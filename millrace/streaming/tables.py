"""Streaming upserts and deduplicated appends.

Late rows must never be dropped, so Spark's state store would have to retain every key indefinitely.
These loads are stateless instead and deduplicate against the target table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import all_not_null
from millrace.functions.times import interval_literal
from millrace.keyvalue.loader import IS_DELETE_COLUMN, StoreLoader
from millrace.keyvalue.store import ITEM_KEY
from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import join_lookup, filter_unmatched_keys
from millrace.plans.coverage import cleaning as coverage
from millrace.plans.portfolio.current import DATA_COLUMNS, KEY, UPDATE_ORDER
from millrace.plans.store.loads import create_local_store_loader
from millrace.quality.contract import portfolio_contract
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.storage.keyed_table import KeyedTable
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.runner import StreamLoad, replay

_REQUEST_ORDER = ("load_no", IS_DELETE_COLUMN, "request_id")


def _merge_latest_records(batch_df: DataFrame, target: KeyedTable) -> None:
    target.merge(latest_per_key(batch_df, target.keys, target.newest_by))


def first_report_table(warehouse: Warehouse) -> KeyedTable:
    """Return the silver coverage table, which keeps the lowest report ID per key, even if late."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return warehouse.keyed_table(
        "coverage_stream", coverage.KEY, newest_by=["~report_id"]
    )


def build_coverage_upsert_load(reports: DataFrame, target: KeyedTable) -> StreamLoad:
    """Normalize coverage reports, add quality flags and upsert them into the silver table."""
    cleaned_df = coverage.with_normal_fund(reports).select(
        "report_id", *coverage.FIELDS, coverage.year_month(), *coverage.quality_flags()
    )
    return StreamLoad(
        cleaned_df, lambda batch_df, _: _merge_latest_records(batch_df, target)
    )


def latest_update_table(warehouse: Warehouse) -> KeyedTable:
    """Return the current portfolio table, where a late update never overwrites a newer one."""
    return warehouse.keyed_table("portfolio_stream", KEY, UPDATE_ORDER)


def build_portfolio_upsert_load(
    feed: DataFrame, materials: DataFrame, target: KeyedTable, errors: Table
) -> StreamLoad:
    """Enrich updates with their material category and upsert them into the current portfolio."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, _ = quarantine_invalid_rows(
            batch_df, all_not_null(KEY), errors, "null in the key", batch_id
        )
        updates_df = valid_df.select("update_id", *DATA_COLUMNS)
        _merge_latest_records(
            join_lookup(updates_df, materials, "material_code", ["category"]), target
        )

    return StreamLoad(feed, write_batch)


def timeliness(max_delay_hours: int) -> Column:
    """Classify an update as 'undated', 'ahead' (dated after its arrival), 'late' or 'on_time'."""
    updated_at = F.col("last_updated")
    received_at = F.col("received_at")
    return (
        F.when(updated_at.isNull(), "undated")
        .when(updated_at > received_at, "ahead")
        .when(
            updated_at < received_at - interval_literal(f"{max_delay_hours} hours"),
            "late",
        )
        .otherwise("on_time")
    )


def build_dedup_append_load(df: DataFrame, id_column: str, target: Table) -> StreamLoad:
    """Append rows whose ID is not yet in the target. Rows sharing an ID are treated as duplicates.

    Only the target's ID column is read, filtered to the batch's ID range. When IDs increase over
    time, this skips most of a large target.
    """
    id_col = F.col(id_column)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        new_df = batch_df.dropDuplicates([id_column])
        if target.exists():
            min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
            existing_ids_df = (
                target.read().select(id_col).filter(id_col.between(min_id, max_id))
            )
            new_df = filter_unmatched_keys(new_df, existing_ids_df, id_column)
        target.append(new_df)

    return StreamLoad(df, write_batch)


def build_update_history_load(feed: DataFrame, target: Table) -> StreamLoad:
    """Append each update once, labeled with its timeliness under the portfolio contract."""
    timeliness_col = timeliness(portfolio_contract().service_levels["max_age_hours"])
    return build_dedup_append_load(
        feed.withColumn("timeliness", timeliness_col), "update_id", target
    )


def request_state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that holds the ordering columns of each item's latest request.

    Deletes are retained as tombstones so that they supersede older puts that arrive late.
    """
    return warehouse.keyed_table("store_ledger", ITEM_KEY, _REQUEST_ORDER)


def build_store_sync_load(
    requests: DataFrame, loader: StoreLoader, ledger: KeyedTable
) -> StreamLoad:
    """Send streamed requests to a key-value store, skipping those that are already superseded."""
    request_kind = F.col("request_kind")
    mutations_df = requests.filter(request_kind.isin("put", "delete")).withColumn(
        IS_DELETE_COLUMN, request_kind == "delete"
    )
    join_keys = [*ITEM_KEY, *_REQUEST_ORDER]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with loader.screened(batch_df, batch_id) as (valid_df, _):
            _merge_latest_records(valid_df.select(join_keys), ledger)
            # A retried batch matches its own requests in the ledger, so they are sent again.
            latest_df = latest_per_key(valid_df, ITEM_KEY, _REQUEST_ORDER)
            loader.send(latest_df.join(ledger.read(), join_keys, "left_semi"))

    return StreamLoad(mutations_df, write_batch)


def stream_coverage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the coverage reports into the monthly silver table and return it."""
    target = first_report_table(Warehouse.scratch(spark))
    replay(
        spark,
        data_dir,
        "coverage_reports",
        partial(build_coverage_upsert_load, target=target),
    )
    return target.read()


def stream_portfolio_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the current portfolio table and return it."""
    warehouse = Warehouse.scratch(spark)
    target = latest_update_table(warehouse)
    errors = warehouse.table("portfolio_errors")
    materials = read_dataset(spark, data_dir, "material_catalog")
    build_load = partial(
        build_portfolio_upsert_load, materials=materials, target=target, errors=errors
    )
    replay(spark, data_dir, "portfolio_feed", build_load)
    return target.read()


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a deduplicated, append-only table and return it."""
    target = Warehouse.scratch(spark).table("portfolio_updates")
    replay(
        spark,
        data_dir,
        "portfolio_feed",
        partial(build_update_history_load, target=target),
    )
    return target.read()


def stream_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into a key-value store and return its final contents."""
    requests = read_dataset(spark, data_dir, "store_requests")
    warehouse = Warehouse.scratch(spark)
    loader = create_local_store_loader(warehouse, requests)
    ledger = request_state_table(warehouse)
    replay(
        spark,
        data_dir,
        "store_requests",
        partial(build_store_sync_load, loader=loader, ledger=ledger),
    )
    return loader.read()
