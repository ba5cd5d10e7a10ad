"""Data contract validation reports for the portfolio feed and the customer extracts."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.json_text import to_lossless_json
from millrace.operators.dedup import top_n_per_group
from millrace.plans import REPORTING_TIME
from millrace.plans.portfolio.current import KEY, TERM_COLUMNS
from millrace.quality.audit import audit_contract
from millrace.quality.checks import (
    count_rule_violations,
    evaluate_checks,
    find_orphan_keys,
)
from millrace.quality.contract import (
    DataContract,
    customer_contract,
    portfolio_contract,
)
from millrace.run import JobReport, Status, report
from millrace.sinks.error_log import MAX_CONTEXT_ROWS
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse


def write_quality_report(
    df: DataFrame, contract: DataContract, as_of: datetime, target: Table
) -> JobReport:
    """Write the result of each check. The job fails if any check with severity 'error' fails."""
    check_count = target.overwrite(evaluate_checks(df, contract, as_of))
    failed_count = (
        target.read().filter((F.col("severity") == "error") & ~F.col("passed")).count()
    )
    status = Status.FAILED if failed_count else Status.OK
    return report(
        target.name, status=status, checks=check_count, failed_error_checks=failed_count
    )


def write_audit(
    df: DataFrame,
    contract: DataContract,
    read: Callable[[str], DataFrame],
    target: Table,
) -> JobReport:
    """Write the violation count for each contract check. The job fails if any check fails."""
    check_count = target.overwrite(audit_contract(df, contract, read))
    failed_count = target.read().filter(~F.col("passed")).count()
    status = Status.FAILED if failed_count else Status.OK
    return report(
        target.name, status=status, checks=check_count, failed_checks=failed_count
    )


def find_duplicate_keys(
    feed: DataFrame, key_columns: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with counts of distinct updates and ``compare_columns`` variants.

    Rows that share an ``update_id`` are exact duplicates. Pre-aggregating them leaves a single
    distinct count, which Spark computes without an Expand step.
    """
    update_counts = feed.groupBy(
        "update_id", "received_at", *key_columns, *compare_columns
    ).count()
    return (
        update_counts.groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_updates"),
            F.count_distinct(F.struct(*compare_columns)).alias("variants"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("row_count") > 1)
    )


def sample_invalid_rows(
    feed: DataFrame, is_invalid: Column, limit: int = MAX_CONTEXT_ROWS
) -> DataFrame:
    """Return each vendor's first ``limit`` invalid updates as JSON, with its total invalid count."""
    samples = top_n_per_group(
        feed.filter(is_invalid).distinct(), ["vendor_id"], ["update_id"], limit
    )
    return (
        samples.select(
            "vendor_id", "group_rows", F.posexplode("leaders").alias("index", "row")
        )
        .select("vendor_id", "group_rows", "index", "row.*")
        .select(
            "update_id",
            "vendor_id",
            (F.col("index") + 1).alias("sample_no"),
            F.col("group_rows").alias("offending_rows"),
            to_lossless_json(F.struct(*feed.columns)).alias("row_json"),
        )
    )


def portfolio_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contract checks on the full feed and return the written report."""
    target = Warehouse.scratch(spark).table("portfolio_quality")
    feed = read_dataset(spark, data_dir, "portfolio_feed")
    write_quality_report(feed, portfolio_contract(), REPORTING_TIME, target)
    return target.read()


def customer_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the customer extracts against their data contract and return the report."""
    read = partial(read_dataset, spark, data_dir)
    target = Warehouse.scratch(spark).table("audit")
    write_audit(read("customer_master"), customer_contract(), read, target)
    return target.read()


def field_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each of the contract's field rules."""
    return count_rule_violations(
        read_dataset(spark, data_dir, "portfolio_feed"), portfolio_contract()
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing repeated rows from rows with conflicting terms."""
    return find_duplicate_keys(
        read_dataset(spark, data_dir, "portfolio_feed"), KEY, TERM_COLUMNS
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, material and vendor codes that are missing from their parent datasets."""
    parent_keys = {
        column: read_dataset(spark, data_dir, foreign_key.parent).select(
            F.col(parent_column).alias(column)
        )
        for foreign_key in portfolio_contract().foreign_keys
        for column, parent_column in zip(
            foreign_key.columns, foreign_key.parent_columns, strict=True
        )
    }
    return find_orphan_keys(
        read_dataset(spark, data_dir, "portfolio_feed"),
        parent_keys,
        F.count("*").alias("row_count"),
        F.min("received_at").alias("first_received"),
    )


def error_context_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten rows per vendor with a missing or invalid price, for an error report."""
    has_invalid_price = F.isnull("price") | (
        F.col("is_eligible") & (F.col("price") <= 0)
    )
    return sample_invalid_rows(
        read_dataset(spark, data_dir, "portfolio_feed"), has_invalid_price
    )
