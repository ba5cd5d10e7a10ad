"""The bronze, silver and gold coverage layers as three dependent jobs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.frames import union_all
from millrace.functions.predicates import all_not_null
from millrace.functions.times import timestamp_literal
from millrace.operators.dedup import earliest_per_key
from millrace.plans.coverage.cleaning import KEY, MONTH, with_normal_fund
from millrace.plans.incremental import Consumer, refresh_summary_from_table
from millrace.plans.runner import Environment, Job, run_jobs
from millrace.run import JobReport, report
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse


def _get_bronze_table(warehouse: Warehouse) -> Table:
    return warehouse.table("coverage_bronze")


def _get_silver_consumer(warehouse: Warehouse) -> Consumer:
    return Consumer.named(warehouse, "coverage_silver", KEY)


def load_bronze(env: Environment) -> JobReport:
    """Overwrite the bronze table with the distinct reports."""
    target = _get_bronze_table(env.warehouse)
    reports = env.read("coverage_reports").distinct()
    return report(target.name, rows_loaded=target.overwrite(reports, with_digest=True))


def merge_silver(env: Environment) -> JobReport:
    """Merge the first bronze report per key into silver, skipping rows with a null key column."""

    def deduplicate_reports(reports: DataFrame) -> DataFrame:
        return earliest_per_key(reports.filter(all_not_null(KEY)), KEY, ["report_id"])

    silver = env.prepared(_get_silver_consumer(env.warehouse))
    return refresh_summary_from_table(
        _get_bronze_table(env.warehouse), silver, deduplicate_reports, with_normal_fund
    )


def merge_gold(env: Environment) -> JobReport:
    """Sum the covered population in silver by month and merge the totals into gold."""

    def aggregate_by_month(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*MONTH).agg(
            F.sum("total_covered").alias("total_covered")
        )

    gold = env.consumer("coverage_gold", MONTH)
    return refresh_summary_from_table(
        _get_silver_consumer(env.warehouse).target, gold, aggregate_by_month
    )


LAYER_JOBS = {
    "bronze": Job(load_bronze),
    "silver": Job(merge_silver, needs=["bronze"]),
    "gold": Job(merge_gold, needs=["silver"]),
}


def layered_run_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers on reports received before 2025, then twice on all, and return job metrics."""
    warehouse = Warehouse.scratch(spark)
    full_env = Environment("scratch", partial(read_dataset, spark, data_dir), warehouse)
    before_cutoff = F.col("received_at") < timestamp_literal("2025-01-01")
    initial_env = replace(
        full_env, read=lambda name: full_env.read(name).filter(before_cutoff)
    )
    return union_all(
        warehouse.read(f"coverage_{result.job}").agg(
            F.lit(run_no).alias("run_no"),
            F.lit(result.job).alias("job_name"),
            F.lit(result.load_type.value).alias("load_type"),
            F.count("*").alias("target_rows"),
            F.lit(result.status.value).alias("job_status"),
            F.lit(result.elapsed_ms).cast("long").alias("elapsed_ms"),
        )
        for run_no, env in enumerate((initial_env, full_env, full_env), start=1)
        for result in run_jobs(LAYER_JOBS, env, list(LAYER_JOBS))
    )
