"""Jobs that serve the portfolio from a key-value store, one item per customer or per offer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.json_text import to_lossless_json
from millrace.functions.predicates import all_non_empty
from millrace.keyvalue.items import PAYLOAD_COLUMN, is_within_size_limit, pack_items
from millrace.keyvalue.loader import IS_DELETE_COLUMN, StoreLoader
from millrace.keyvalue.store import ITEM_KEY
from millrace.operators.dedup import prepend_key_hash
from millrace.plans.changes.balances import RowBalances, open_incremental_history
from millrace.plans.changes.source import (
    AUDIT_COLUMNS,
    ROW_ORDER,
    read_portfolio_history,
)
from millrace.plans.portfolio.current import KEY, TERM_COLUMNS, get_current_rows
from millrace.plans.store.loads import create_local_store_loader
from millrace.run import JobReport, LoadType, report
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.sources.versioned import VersionedSource
from millrace.storage.table import Table
from millrace.storage.warehouse import ConsumerCheckpoint, Warehouse

DOCUMENT_ATTRIBUTES = (*ITEM_KEY, PAYLOAD_COLUMN)


def customer_documents(feed: DataFrame) -> DataFrame:
    """Aggregate each customer's eligible products into a sorted array.

    The feed is first deduplicated to the latest row per key, so the array size is bounded by the
    number of material and vendor pairs, regardless of how many updates a customer has.
    """
    eligible_df = get_current_rows(feed, "is_eligible", "price", "currency").filter(
        F.col("is_eligible") & (F.col("customer_id") != "")
    )
    product = F.struct("material_code", "vendor_id", "price", "currency")
    return eligible_df.groupBy(F.col("customer_id").alias("pk")).agg(
        F.lit("PORTFOLIO").alias("sk"),
        F.count("*").alias("product_count"),
        F.sort_array(F.collect_list(product)).alias("products"),
    )


def serve_customer_documents(
    feed: DataFrame, loader: StoreLoader, documents_table: Table
) -> JobReport:
    """Write all documents to a table, load those within the size limit and quarantine the rest."""
    serialized_df = customer_documents(feed).withColumn(
        PAYLOAD_COLUMN, to_lossless_json(F.col("products"))
    )
    packed_df = pack_items(serialized_df, loader.attributes)
    documents_table.overwrite(
        packed_df.withColumn("stored", is_within_size_limit(loader.max_item_bytes))
    )
    documents_df = documents_table.read()
    within_limit = F.col("stored")
    sizes_df = documents_df.select(*ITEM_KEY, "item_bytes", within_limit)
    _, oversized_count = quarantine_invalid_rows(
        sizes_df, within_limit, loader.rejects, "oversized item"
    )
    counts = loader.send(
        documents_df.filter(within_limit).withColumn(IS_DELETE_COLUMN, F.lit(False))
    )
    return report(
        documents_table.name, written=counts["written"], oversized=oversized_count
    )


def build_store_requests(
    source: VersionedSource, old_snapshot: int | None, new_snapshot: int | None
) -> DataFrame:
    """Return a put or delete request for each key whose item changed between two snapshots."""

    def get_snapshot_item(count_col: str) -> Column:
        return F.max(F.when(F.col(count_col) > 0, F.struct(*ROW_ORDER)))

    before, after = F.col("before"), F.col("after")
    return (
        source.around_changes(old_snapshot, new_snapshot, KEY)
        .copies(_old=old_snapshot, _new=new_snapshot)
        .filter(all_non_empty(KEY))
        .groupBy(prepend_key_hash(KEY))
        .agg(
            get_snapshot_item("_old").alias("before"),
            get_snapshot_item("_new").alias("after"),
        )
        .filter(
            ~before.dropFields(*AUDIT_COLUMNS).eqNullSafe(
                after.dropFields(*AUDIT_COLUMNS)
            )
        )
        .select(
            F.when(after.isNull(), "delete").otherwise("put").alias("request_kind"),
            *KEY,
            *(after[name].alias(name) for name in (*TERM_COLUMNS, *AUDIT_COLUMNS)),
        )
    )


def sync_store(
    source: VersionedSource,
    loader: StoreLoader,
    checkpoint: ConsumerCheckpoint,
    outbox: Table,
    balances: RowBalances | None = None,
) -> JobReport:
    """Sync changes since the checkpointed snapshot to the store, staging requests in ``outbox``.

    The partition key is the customer ID; the sort key is a JSON array of material and vendor.
    """
    for snapshot in checkpoint.stops_until(source.latest()):
        with checkpoint.loading(snapshot) as last_synced:
            with open_incremental_history(
                source, last_synced, snapshot, balances
            ) as history:
                outbox.overwrite(build_store_requests(history, last_synced, snapshot))
            job_report = _send_outbox(outbox, loader, first_run=last_synced is None)
    return job_report


def _send_outbox(outbox: Table, loader: StoreLoader, first_run: bool) -> JobReport:
    if outbox.is_empty():
        return report("store_load", LoadType.SKIPPED)
    items = outbox.read().select(
        "request_kind",
        F.col("customer_id").alias("pk"),
        to_lossless_json(F.array("material_code", "vendor_id")).alias("sk"),
        to_lossless_json(F.struct(*ROW_ORDER)).alias(PAYLOAD_COLUMN),
    )
    is_put = F.col("request_kind") == "put"
    return loader.load(items.filter(is_put), items.filter(~is_put), first_run)


def store_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's eligible products as one compressed item; return all documents."""
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    warehouse = Warehouse.scratch(spark)
    documents_table = warehouse.table("customer_documents")
    serve_customer_documents(
        feed,
        create_local_store_loader(warehouse, feed, DOCUMENT_ATTRIBUTES),
        documents_table,
    )
    return documents_table.read().drop(PAYLOAD_COLUMN, "item_bytes")


def changes_to_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store from its tagged snapshot, sync it to the latest and return the requests sent."""
    source = read_portfolio_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loader = create_local_store_loader(warehouse, source.changelog, DOCUMENT_ATTRIBUTES)
    outbox = warehouse.table("store_outbox")
    balances = RowBalances.of(warehouse, "store", source)
    for source_version in (source.as_it_stood(source.tagged("store")), source):
        sync_store(
            source_version, loader, warehouse.progress("store"), outbox, balances
        )
    return outbox.read()
