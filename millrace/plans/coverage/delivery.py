"""Publish coverage reports to the catalog, export them to a database and quarantine bad rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.times import timestamp_literal
from millrace.operators.joins import null_safe_semi_join
from millrace.plans.coverage.cleaning import (
    COUNTS,
    FIELDS,
    first_reports,
    report_checks,
)
from millrace.run import JobReport, LoadType, report
from millrace.sinks.database import replace_database_table
from millrace.sinks.error_log import ErrorLog
from millrace.sources.database import Database, read_database_table
from millrace.storage.catalog_table import CatalogTable
from millrace.storage.scratch import (
    materialize,
    materialize_temporarily,
    temporary_folder,
)
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse

EXPORT_TABLE_SETTING = "spark.millrace.coverageExportTable"


def load_valid_reports(
    reports: DataFrame, target: Table, error_log: ErrorLog
) -> JobReport:
    """Overwrite the target with distinct reports that fail no check, and quarantine the rest."""
    with materialize_temporarily(reports.distinct()) as distinct_reports:
        valid_reports = error_log.quarantine(
            distinct_reports, "coverage_reports", report_checks()
        )
        return report(target.name, rows_loaded=target.overwrite(valid_reports))


def publish_year_partitions(
    reports: DataFrame, new_reports: DataFrame, target: Table | CatalogTable
) -> JobReport:
    """Rebuild only the year partitions present in ``new_reports``, using all ``reports``."""
    affected_reports = null_safe_semi_join(reports, new_reports, ["report_year"])
    rows_loaded = target.overwrite_partitions(first_reports(affected_reports, *COUNTS))
    return report(target.name, LoadType.INCREMENTAL, rows_loaded=rows_loaded)


def coverage_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean rows to a year-partitioned catalog table, then load those received from 2025."""
    reports = read_dataset(spark, data_dir, "coverage_reports")
    before_cutoff = F.col("received_at") < timestamp_literal("2025-01-01")
    with temporary_folder(spark) as folder:
        table_name = f"coverage_{folder.name.replace('-', '_')}"
        table = CatalogTable(spark, table_name, ["report_year"], folder.uri())
        try:
            publish_year_partitions(
                reports.filter(before_cutoff), reports.filter(before_cutoff), table
            )
            publish_year_partitions(reports, reports.filter(~before_cutoff), table)
            return materialize(table.read().select(*FIELDS, "report_id"))
        finally:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})


def error_quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid reports and return the error log, one entry per report and failed check."""
    warehouse = Warehouse.scratch(spark)
    error_log = warehouse.error_log()
    reports = read_dataset(spark, data_dir, "coverage_reports")
    load_valid_reports(reports, warehouse.table("coverage_sound"), error_log)
    entries = error_log.read().withColumn(
        "logged", F.from_json("row", "report_id bigint, fund string")
    )
    return entries.withColumnRenamed("row", "row_data").select(
        "logged.report_id", "step", "source", "logged.fund", "row_data", "dt", "error"
    )


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean monthly rows to the configured database and read the table back.

    The export runs twice: the first run may create the table and the second replaces its rows.
    """
    database = Database.from_settings(spark)
    table_name = spark.conf.get(EXPORT_TABLE_SETTING, "coverage_monthly")
    with materialize_temporarily(
        first_reports(read_dataset(spark, data_dir, "coverage_reports"), *COUNTS)
    ) as clean_df:
        for _ in range(2):
            replace_database_table(clean_df, database, table_name)
    return materialize(read_database_table(spark, database, table_name, "report_id"))
