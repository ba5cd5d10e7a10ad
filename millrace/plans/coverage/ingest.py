"""Ingest coverage data from live or recorded API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.operators.clean import parse_columns, with_audit_columns
from millrace.operators.dedup import earliest_per_key
from millrace.plans.coverage.cleaning import (
    COUNTS,
    FIELDS,
    KEY,
    MONTH,
    quality_flags,
    with_normal_fund,
    year_month,
)
from millrace.run import JobReport, RunContext, Status, report
from millrace.session import limit_python_batch_size
from millrace.sources.pages import ApiPulls, count_field_types
from millrace.storage.scratch import materialize_temporarily
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse


def clean_records(records: DataFrame, run: RunContext) -> DataFrame:
    """Cast, normalize, deduplicate and flag raw records, keeping the first received per key."""
    typed = parse_columns(records, dict.fromkeys((*MONTH, *COUNTS), "int"), padding=" ")
    order_by = ["response_id", "record_no"]
    deduplicated = earliest_per_key(
        with_normal_fund(typed).select(*FIELDS, *order_by), KEY, order_by
    )
    return with_audit_columns(deduplicated, run).select(
        *FIELDS, year_month(), "ingestion_ts", "job_run_id", *quality_flags()
    )


def land_records(pulls: ApiPulls, target: Table, failed_pulls: Table) -> JobReport:
    """Overwrite the raw table with all records from complete pulls, keeping fields as strings."""
    return _load_pull_records(
        pulls.records(FIELDS).drop("response_id"), pulls, target, failed_pulls
    )


def refresh_clean_table(
    pulls: ApiPulls, target: Table, failed_pulls: Table, run: RunContext
) -> JobReport:
    """Overwrite the clean table with one flagged row per fund and month from complete pulls."""
    return _load_pull_records(
        clean_records(pulls.records(FIELDS), run), pulls, target, failed_pulls
    )


def _load_pull_records(
    records: DataFrame, pulls: ApiPulls, target: Table, failed_pulls: Table
) -> JobReport:
    """Log failed pulls and overwrite the target.

    If every pull failed, an existing target is left unchanged so that an outage cannot empty it.
    """
    is_failed = F.col("outcome") == "failed"
    with materialize_temporarily(pulls.audit()) as audit:
        failure_count = failed_pulls.append(audit.filter(is_failed))
        rows_extracted = audit.filter(~is_failed).agg(F.sum("record_count")).first()[0]
    all_pulls_failed = failure_count > 0 and rows_extracted is None
    with limit_python_batch_size(records.sparkSession):
        rows_loaded = (
            0 if all_pulls_failed and target.exists() else target.overwrite(records)
        )
    return report(
        target.name,
        status=Status.FAILED if all_pulls_failed else Status.OK,
        rows_extracted=rows_extracted or 0,
        rows_loaded=rows_loaded,
        failed_pulls=failure_count,
        pulls_cut_at_page_limit=pulls.cut_short(),
    )


def coverage_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean monthly coverage table from recorded API responses and return it."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("coverage_clean")
    pulls = ApiPulls(read_dataset(spark, data_dir, "coverage_pages"))
    refresh_clean_table(pulls, target, warehouse.table("failed_pulls"), RunContext())
    return target.read()


def coverage_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw API records with their pull, page and position, and return the table."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("coverage_raw")
    pulls = ApiPulls(read_dataset(spark, data_dir, "coverage_pages"))
    land_records(pulls, target, warehouse.table("failed_pulls"))
    return target.read()


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, record count, attempt count and retry wait time of each pull."""
    return ApiPulls(read_dataset(spark, data_dir, "coverage_pages")).audit()


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in API records: new fields, missing fields and varying JSON types."""
    return count_field_types(read_dataset(spark, data_dir, "coverage_pages"), FIELDS)
