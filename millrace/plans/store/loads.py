"""Jobs that apply numbered loads of put and delete requests to a key-value store."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.keyvalue.folder_store import folder_store_for
from millrace.keyvalue.items import PAYLOAD_COLUMN, is_within_size_limit, pack_items
from millrace.keyvalue.loader import StoreLoader
from millrace.keyvalue.store import ITEM_KEY, KeyValueStore
from millrace.plans.portfolio.current import DATA_COLUMNS
from millrace.run import JobReport, LoadType, report
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.storage.table import Table
from millrace.storage.warehouse import ConsumerCheckpoint, Warehouse

ITEM_ATTRIBUTES = (
    *ITEM_KEY,
    "gsi1_pk",
    "gsi1_sk",
    "gsi2_pk",
    "gsi2_sk",
    PAYLOAD_COLUMN,
)


def create_local_store_loader(
    warehouse: Warehouse,
    source_df: DataFrame,
    attributes: tuple[str, ...] = ITEM_ATTRIBUTES,
) -> StoreLoader:
    """Create a loader for a new file-based store in the warehouse, sized for ``source_df``."""
    store = folder_store_for(source_df, warehouse.root / "store")
    return StoreLoader(store, attributes, warehouse.table("store_rejects"))


def apply_load(loader: StoreLoader, requests: DataFrame, first_run: bool) -> JobReport:
    """Apply the put requests in order, then the deletes. Deletes are skipped on a first run."""
    request_kind = F.col("request_kind")
    puts = requests.filter(request_kind == "put")
    deletes = requests.filter(request_kind == "delete")
    return loader.load(puts, deletes, first_run, put_order=["load_no", "request_id"])


def apply_new_loads(
    requests: DataFrame, loader: StoreLoader, checkpoint: ConsumerCheckpoint
) -> JobReport:
    """Apply the loads newer than the checkpoint in order, saving the checkpoint after each."""
    load_no_col = F.col("load_no")
    last_load_no = checkpoint.position()
    pending_df = (
        requests
        if last_load_no is None
        else requests.filter(load_no_col > last_load_no)
    )
    totals = Counter()
    for load_no in pending_df.agg(F.sort_array(F.collect_set(load_no_col))).first()[0]:
        first_run = checkpoint.position() is None
        totals.update(
            apply_load(
                loader, pending_df.filter(load_no_col == load_no), first_run
            ).counts
        )
        checkpoint.save(load_no)
    load_type = LoadType.INITIAL if last_load_no is None else LoadType.INCREMENTAL
    return report("store_loads", load_type if totals else LoadType.SKIPPED, **totals)


def write_put_sizes(
    requests: DataFrame, sizes_table: Table, rejects_table: Table
) -> None:
    """Write each distinct put with its compressed payload and size; quarantine oversized items."""
    puts = requests.filter(F.col("request_kind") == "put").select(
        "request_id", *ITEM_ATTRIBUTES
    )
    sized_df = puts.distinct().withColumn(
        "payload_bytes", F.octet_length(PAYLOAD_COLUMN).cast("long")
    )
    sizes_table.overwrite(
        pack_items(sized_df, ITEM_ATTRIBUTES).select(
            "request_id",
            *ITEM_KEY,
            "payload_bytes",
            F.col(PAYLOAD_COLUMN).alias("payload_gzip"),
            "item_bytes",
            is_within_size_limit().alias("accepted"),
        )
    )
    quarantine_invalid_rows(
        sizes_table.read().drop("payload_gzip"),
        F.col("accepted"),
        rejects_table,
        "oversized item",
    )


def store_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads to an empty store in order and return the resulting items."""
    requests = read_dataset(spark, data_dir, "store_requests")
    warehouse = Warehouse.scratch(spark)
    loader = create_local_store_loader(warehouse, requests)
    apply_new_loads(requests, loader, warehouse.progress("store"))
    return loader.read()


def store_restart_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earlier loads, truncate the store, apply the last load and return the items."""
    requests = read_dataset(spark, data_dir, "store_requests")
    loader = create_local_store_loader(Warehouse.scratch(spark), requests)
    in_last_load = F.col("load_no") == requests.agg(F.max("load_no")).first()[0]
    apply_load(loader, requests.filter(~in_last_load), first_run=True)
    loader.truncate()
    apply_load(loader, requests.filter(in_last_load), first_run=True)
    return loader.read()


def store_item_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each put's payload and flag whether the item is within the store's size limit."""
    warehouse = Warehouse.scratch(spark)
    sizes_table = warehouse.table("store_items")
    write_put_sizes(
        read_dataset(spark, data_dir, "store_requests"),
        sizes_table,
        warehouse.table("store_rejects"),
    )
    return sizes_table.read()


def put_update_history(
    feed: DataFrame, store: KeyValueStore, rejects_table: Table
) -> StoreLoader:
    """Write each update as an item with typed attributes and return the loader for reading them.

    An update is oversized if its string values alone exceed the store's item size limit.
    """
    updates = feed.select("update_id", *DATA_COLUMNS)
    string_cols = [name for name, dtype in updates.dtypes if dtype == "string"]
    string_bytes = sum(
        F.zeroifnull(F.octet_length(name).cast("long")) for name in string_cols
    )
    loader = StoreLoader(store, updates.schema, rejects_table, item_size=string_bytes)
    loader.load(updates, updates.limit(0), first_run=True, put_order=["update_id"])
    return loader


def store_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all updates into a store keyed by customer ID and update ID, and return its items."""
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    warehouse = Warehouse.scratch(spark)
    store = folder_store_for(
        feed, warehouse.root / "store", ["customer_id", "update_id"]
    )
    return put_update_history(feed, store, warehouse.table("store_rejects")).read()
