"""Incremental merges between Spark catalog tables, which any catalog client can query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import all_not_null
from millrace.operators.dedup import latest_per_key
from millrace.plans.incremental import Consumer
from millrace.plans.portfolio.current import (
    DATA_COLUMNS,
    KEY,
    UPDATE_ORDER,
    split_into_deliveries,
    with_update_day,
)
from millrace.run import JobReport, LoadType, report
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.storage.catalog_table import CatalogTable
from millrace.storage.table import MissingTableError, Table
from millrace.storage.warehouse import Warehouse

DELIVERY_NO = "delivery_no"


def portfolio_by_day(
    warehouse: Warehouse, name: str, **table_options: object
) -> Consumer:
    """Return a consumer for the portfolio catalog table, partitioned by ``update_day``."""
    table = CatalogTable(warehouse.spark, name, ["update_day"], **table_options)
    return Consumer(
        warehouse.catalog_target(table, KEY, UPDATE_ORDER), warehouse.progress(name)
    )


def merge_new_deliveries(
    source: CatalogTable, consumer: Consumer, errors: Table
) -> JobReport:
    """Merge new deliveries from the source, using the increasing ``delivery_no`` as a watermark.

    The watermark tracks deliveries rather than dates, so a late-arriving row can still insert its
    key but never overwrites a newer row. An empty target gets a full load of all deliveries.
    """
    if not source.exists():
        raise MissingTableError(f"table {source.name} does not exist")
    target = consumer.target
    watermark = consumer.progress.position()
    is_new = F.lit(True) if watermark is None else F.col(DELIVERY_NO) > watermark
    new_rows = source.read().filter(is_new)
    new_watermark = new_rows.agg(F.max(DELIVERY_NO)).first()[0]
    is_full_load = target.is_empty()
    valid_df = (source.read() if is_full_load else new_rows).filter(all_not_null(KEY))
    if (
        watermark is not None
        and new_watermark is None
        and (not is_full_load or valid_df.isEmpty())
    ):
        return report(target.name, LoadType.SKIPPED)
    _, rows_rejected = quarantine_invalid_rows(
        new_rows, all_not_null(KEY), errors, "null in the key", new_watermark
    )
    updates = valid_df.select("update_id", *DATA_COLUMNS, DELIVERY_NO)
    batch = with_update_day(latest_per_key(updates, KEY, UPDATE_ORDER))
    rows_merged = target.overwrite(batch) if is_full_load else target.merge(batch)
    consumer.progress.save(watermark if new_watermark is None else new_watermark)
    load_type = LoadType.INITIAL if is_full_load else LoadType.INCREMENTAL
    return report(
        target.name, load_type, rows_merged=rows_merged, rows_rejected=rows_rejected
    )


def catalog_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a catalog table in two batches, merge each and read the target by name."""
    warehouse = Warehouse.scratch(spark)
    root = warehouse.root
    suffix = warehouse.root.name.replace("-", "_")
    source = CatalogTable(spark, f"feed_{suffix}", [DELIVERY_NO], (root / "feed").uri())
    consumer = portfolio_by_day(
        warehouse,
        f"portfolio_{suffix}",
        location=(root / "portfolio").uri(),
        write_partitions=10,
    )
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    errors = warehouse.table("errors")
    for delivery_no, delivery in enumerate(
        split_into_deliveries(feed, "2025-06-30"), start=1
    ):
        source.append(delivery.withColumn(DELIVERY_NO, F.lit(delivery_no)))
        merge_new_deliveries(source, consumer, errors)
    merge_new_deliveries(source, consumer, errors)
    return spark.table(consumer.target.name)
