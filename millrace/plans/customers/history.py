"""Detect changes between consecutive customer records and between full extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import has_new_value
from millrace.functions.times import timestamp_literal
from millrace.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELTA_COLUMN,
    delta_to_change_type,
    compute_deltas,
)
from millrace.operators.running import previous_row, with_running_aggregates
from millrace.plans.customers.current import RECORD_ORDER, get_current_customers

# Flag name -> (tracked column, flag value when that column is null or unchanged).
_CHANGE_FLAGS = {
    "status_changed": ("account_status", False),
    "segment_changed": ("segment", False),
    "limit_changed": ("credit_limit", None),
}
_EXTRACT_COLUMNS = (
    "country_code",
    "sales_org",
    "segment",
    "account_status",
    "credit_limit",
)


def flag_changed_attributes(records: DataFrame) -> DataFrame:
    """Return the customer's previous record ID and the change flags for each distinct record."""
    tracked_columns = [name for name, _ in _CHANGE_FLAGS.values()]
    keyed_records = records.filter(F.isnotnull("customer_id")).select(
        "customer_id", *RECORD_ORDER, *tracked_columns
    )
    with_previous = with_running_aggregates(
        keyed_records,
        ["customer_id"],
        RECORD_ORDER,
        previous=previous_row("record_id", *tracked_columns),
    )
    return with_previous.select(
        "record_id",
        "customer_id",
        F.col("previous.record_id").alias("previous_record_id"),
        *(
            has_new_value(F.col(name), F.col(f"previous.{name}"), fallback).alias(flag)
            for flag, (name, fallback) in _CHANGE_FLAGS.items()
        ),
    )


def build_full_extract(records: DataFrame) -> DataFrame:
    """Return a snapshot of each customer's latest state, excluding deleted customers."""
    customers = get_current_customers(records, *_EXTRACT_COLUMNS)
    return customers.filter(~F.col("account_status").eqNullSafe("DELETED"))


def changed_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which attributes of each record differ from the customer's previous record."""
    return flag_changed_attributes(read_dataset(spark, data_dir, "customer_master"))


def full_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes between the extract as of 1 June 2025 and the current one."""
    records = read_dataset(spark, data_dir, "customer_master")
    old_extract = build_full_extract(
        records.filter(F.col("extracted_at") < timestamp_literal("2025-06-01"))
    )
    # An extract has one row per customer, so each delta represents exactly one row.
    deltas = compute_deltas(old_extract, build_full_extract(records))
    return deltas.select(
        delta_to_change_type(DELTA_COLUMN).alias(CHANGE_TYPE_COLUMN),
        *old_extract.columns,
    )
