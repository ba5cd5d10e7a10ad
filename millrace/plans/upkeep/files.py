"""Data file maintenance for partitioned tables, with control totals to verify no rows were lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import create_small_frame
from millrace.operators.joins import join_one_to_one
from millrace.plans.portfolio.current import split_into_deliveries, with_update_day
from millrace.storage.table import Table
from millrace.storage.upkeep import (
    TARGET_FILE_BYTES,
    compact,
    expire_and_vacuum,
    vacuum_files,
)
from millrace.storage.warehouse import PINNED_VERSIONS_DIR, Warehouse

_LOAD_STARTS = ("2025-05-15", "2025-06-01", "2025-06-15", "2025-06-25")


def compact_and_measure(
    table: Table, *control_totals: Column, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table; return each partition's control totals and file counts before and after."""

    def count_files(alias: str) -> DataFrame:
        return table.files().groupBy(table.partition_by).agg(F.count("*").alias(alias))

    counts_before_df = count_files("files_before")
    compact(table, target_bytes)
    metrics_df = table.read().groupBy(table.partition_by).agg(*control_totals)
    for counts_df in (counts_before_df, count_files("files_after")):
        metrics_df = join_one_to_one(metrics_df, counts_df, table.partition_by)
    return metrics_df


def remove_orphans_and_measure(table: Table, *control_totals: Column) -> DataFrame:
    """Vacuum orphan files; return deleted and spared counts and control totals per partition."""
    orphans_df = vacuum_files(table, delete=True)
    table_df = table.read()
    partition_cols = [
        F.regexp_extract("folder", f"(?:^|/){field.name}=([^/]*)", 1)
        .try_cast(field.dataType)
        .alias(field.name)
        for field in table_df.select(table.partition_by).schema
    ]
    action_counts = {
        f"{action}_files": F.count_if(F.col("action") == action)
        for action in ("deleted", "spared")
    }
    orphan_counts_df = orphans_df.groupBy(partition_cols).agg(
        *(count.alias(name) for name, count in action_counts.items())
    )
    metrics_df = table_df.groupBy(table.partition_by).agg(*control_totals)
    return (
        join_one_to_one(metrics_df, orphan_counts_df, table.partition_by)
        .fillna(0, list(action_counts))
        .select(*orphan_counts_df.columns, *metrics_df.columns[len(partition_cols) :])
    )


def storage_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a day-partitioned table in five loads, then expire versions and vacuum.

    The last two versions and a consumer's pinned version are retained. Returns one row per load
    with its retention status, row counts and bytes freed.
    """
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("portfolio_by_day", partition_by=["update_day"])
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    rows_written, load_no_by_folder = {}, {}
    for load_no, delivery_df in enumerate(
        split_into_deliveries(feed, *_LOAD_STARTS), start=1
    ):
        load_df = delivery_df.withColumn("load_no", F.lit(load_no))
        rows_written[load_no] = table.overwrite_partitions(with_update_day(load_df))
        load_no_by_folder = (
            dict.fromkeys(table.commit().folders, load_no) | load_no_by_folder
        )
    warehouse.progress("lagging_consumer").save(
        {"version": 2, PINNED_VERSIONS_DIR: {table.name: 2}}
    )
    vacuum_df = expire_and_vacuum(
        table, 2, warehouse.pinned_versions(table.name), delete=True
    )

    version_rows = {
        version: table.read(version).count() for version in table.versions()
    }
    loads_df = create_small_frame(
        spark,
        [
            (n, n in version_rows, version_rows.get(n), count)
            for n, count in rows_written.items()
        ],
        "load_no int, retained boolean, version_rows long, rows_written long",
    )
    stored_df = spark.read.schema("load_no int").parquet(
        table.data.path, recursiveFileLookup=True
    )
    stored_counts_df = stored_df.groupBy("load_no").agg(
        F.count("*").alias("rows_stored")
    )
    bytes_freed_df = (
        vacuum_df.filter(F.col("action") == "deleted")
        .join(
            create_small_frame(
                spark, load_no_by_folder.items(), "folder string, load_no int"
            ),
            "folder",
        )
        .groupBy("load_no")
        .agg(F.sum("size_bytes").alias("bytes_freed"))
    )
    metrics_df = loads_df.join(stored_counts_df, "load_no", "left").join(
        bytes_freed_df, "load_no", "left"
    )
    return metrics_df.fillna(0, ["rows_stored", "bytes_freed"])
