"""Portfolio publishing jobs: contract validation, file exports and retention tiering."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import union_all
from millrace.functions.predicates import all_of
from millrace.operators.dedup import latest_per_key
from millrace.plans import REPORTING_TIME
from millrace.plans.portfolio.current import (
    UPDATE_ORDER,
    with_received_day,
    with_update_day,
)
from millrace.quality.contract import DataContract, portfolio_contract
from millrace.quality.timeliness import retention_tier
from millrace.run import JobReport, report
from millrace.sinks.files import write_files
from millrace.sinks.rejects import broken_rules
from millrace.sources.files import read_files
from millrace.storage.scratch import observe_row_count, new_scratch_folder
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse

# Gzip files are not splittable (one task reads each), so split large days into several files.
_TEXT_FILE_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "zlib.compress.level": "BEST_SPEED",
}


def get_publishing_contract() -> DataContract:
    """Return the portfolio contract, allowing the longer customer IDs issued after CUST-99999."""
    return portfolio_contract().with_rule("customer_id", "pattern", "CUST-[0-9]{5,10}")


def publish_portfolio(
    feed: DataFrame,
    contract: DataContract,
    published_table: Table,
    quarantine_table: Table,
) -> JobReport:
    """Publish the latest valid update per key and quarantine rows that violate the contract."""
    contract.check_schema(feed)
    rules = contract.row_conditions()
    is_invalid = all_of(rules.values()).eqNullSafe(False)
    observed_df, observation = observe_row_count(feed)
    rows_rejected = quarantine_table.overwrite(
        observed_df.filter(is_invalid).withColumn("broken_rules", broken_rules(rules))
    )
    valid_df = feed.filter(~is_invalid).select("update_id", *contract.fields)
    rows_written = published_table.overwrite(
        with_update_day(latest_per_key(valid_df, contract.key, UPDATE_ORDER))
    )
    rows_read = observation.get["rows"]
    return report(
        published_table.name,
        rows_read=rows_read,
        rows_rejected=rows_rejected,
        rows_superseded=rows_read - rows_rejected - rows_written,
        rows_published=rows_written,
    )


def export_by_day(
    feed: DataFrame, path: str, text_compression: str = "gzip"
) -> DataFrame:
    """Export the feed to ``path`` in each format and return control totals read from the files.

    Only the Parquet export shuffles rows by day; CSV and JSON are written from its output.
    Plain CSV and JSON are many times the size of the Parquet files, so they are compressed unless
    ``text_compression`` is 'none'.
    """
    dated_df = with_received_day(feed)
    partition_cols = ["received_day"]

    def write_and_read_back(
        df: DataFrame, file_format: str, **options: object
    ) -> DataFrame:
        write_files(df, f"{path}/{file_format}", file_format, partition_cols, **options)
        return read_files(
            feed.sparkSession, f"{path}/{file_format}", file_format, dated_df.schema
        )

    parquet_df = write_and_read_back(
        dated_df.hint("rebalance", *partition_cols), "parquet"
    )
    exports = {"parquet": parquet_df} | {
        name: write_and_read_back(
            parquet_df, name, compression=text_compression, **_TEXT_FILE_OPTIONS
        )
        for name in ("csv", "json")
    }
    reason = F.col("eligibility_reason")
    return (
        union_all(
            df.withColumn("file_format", F.lit(name)) for name, df in exports.items()
        )
        .groupBy("file_format", "received_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(reason.isNull()).alias("null_reasons"),
            F.count_if(reason == "").alias("empty_reasons"),
            F.coalesce(F.sum(F.length(reason)), F.lit(0)).alias("reason_chars"),
            F.sum("price").alias("price_total"),
            F.max("last_updated").alias("newest_update"),
            F.max("received_at").alias("last_received"),
        )
    )


def apply_retention(
    feed: DataFrame,
    contract: DataContract,
    as_of: datetime,
    tables: Mapping[str, Table],
) -> DataFrame:
    """Write the 'active' and 'archive' tables; return row and customer counts per tier and day."""
    service_levels = contract.service_levels
    tier = retention_tier(
        F.col("last_updated"),
        as_of,
        service_levels["archive_after_months"],
        service_levels["purge_after_months"],
    )
    dated_df = with_update_day(feed)
    tier_dfs = {"purged": dated_df.filter(tier == "purged")}
    for name, table in tables.items():
        table.overwrite(dated_df.filter(tier == name))
        tier_dfs[name] = table.read()
    return (
        union_all(df.withColumn("tier", F.lit(name)) for name, df in tier_dfs.items())
        .groupBy("tier", "update_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def portfolio_validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the portfolio, partitioned by day, and return the published rows."""
    warehouse = Warehouse.scratch(spark)
    published_table = warehouse.table(
        "portfolio_published", partition_by=["update_day"]
    )
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    publish_portfolio(
        feed,
        get_publishing_contract(),
        published_table,
        warehouse.table("portfolio_quarantine"),
    )
    return published_table.read()


def daily_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed by day as Parquet, CSV and JSON, and return each export's control totals."""
    return export_by_day(
        read_dataset(spark, data_dir, "portfolio_feed"), new_scratch_folder(spark).path
    )


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one year of rows active, archive the second, purge the rest and return tier counts."""
    warehouse = Warehouse.scratch(spark)
    tables = {
        tier: warehouse.table(f"portfolio_{tier}", partition_by=["update_day"])
        for tier in ("active", "archive")
    }
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    return apply_retention(feed, portfolio_contract(), REPORTING_TIME, tables)
