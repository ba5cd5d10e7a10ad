"""Clean, filter and validate customer records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.operators.clean import parse_columns, remove_column_whitespace
from millrace.operators.filters import filter_by_lists
from millrace.run import JobReport, report
from millrace.sinks.error_log import StepGuard
from millrace.storage.warehouse import Warehouse

TEXT_COLUMN_CASTS = {
    "birth_date": "date",
    "payment_days": "int",
    "credit_limit": "decimal(12,2)",
}
ALLOW_LISTS = {"source_system": ["ERP", "MOBILE", "WEBSHOP"], "segment": []}
DENY_LISTS = {"account_status": ["INACTIVE", "DELETED"], "country_code": []}
SEARCH_PHRASES = {"notes": ["urgent", "crítico", "100%", "owner's"], "full_name": []}


def require_filled_columns(df: DataFrame, guard: StepGuard) -> JobReport:
    """Run a not-null check on each column as its own step, counting all nulls in a single pass."""
    null_counts = df.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in df.columns)
    ).first()

    def check_not_null(name: str) -> None:
        if null_counts[name]:
            raise ValueError(f"column {name} is null in {null_counts[name]} rows")

    for name in df.columns:
        guard.run(
            f"require_{name}",
            partial(check_not_null, name),
            context=df.filter(F.isnull(name)),
        )
    return report(
        "require_filled_columns",
        status=guard.status(),
        failed_steps=len(guard.failures),
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all whitespace from every string column and convert empty strings to null."""
    return remove_column_whitespace(read_dataset(spark, data_dir, "customer_master"))


def cast_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string columns to their date and numeric types, counting failed casts per row."""
    records = read_dataset(spark, data_dir, "customer_master")
    return parse_columns(
        records.select("record_id", "customer_id", *TEXT_COLUMN_CASTS),
        TEXT_COLUMN_CASTS,
        failures="failed_casts",
    )


def filter_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records from allowed source systems, excluding inactive and deleted accounts."""
    records = read_dataset(spark, data_dir, "customer_master")
    return filter_by_lists(records, allow=ALLOW_LISTS, deny=DENY_LISTS).select(
        "record_id", "customer_id", *ALLOW_LISTS, *DENY_LISTS
    )


def filter_contains_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose notes contain any of the search phrases."""
    records = read_dataset(spark, data_dir, "customer_master")
    return filter_by_lists(records, contain=SEARCH_PHRASES).select(
        "record_id", "customer_id", "full_name", "notes"
    )


def failed_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every column without failing fast, and return the log of failed steps."""
    error_log = Warehouse.scratch(spark).error_log()
    with StepGuard(error_log, "customer_master", fail_fast=False) as guard:
        require_filled_columns(read_dataset(spark, data_dir, "customer_master"), guard)
    return error_log.read().select(
        "step", "source", F.col("row").alias("row_data"), "dt", "error"
    )
