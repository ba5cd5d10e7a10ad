"""Analytics on the funds' monthly coverage figures.

Windows partitioned by fund have one row per month. A month contains every fund, so per-month
calculations use aggregations or the operators designed for large groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import all_not_null, is_true
from millrace.functions.text import normalize_text
from millrace.functions.times import month_index
from millrace.operators.dedup import prepend_key_hash
from millrace.operators.running import with_descending_rank
from millrace.plans.coverage.cleaning import (
    COUNTS,
    KEY,
    MONTH,
    datable_reports,
    first_reports,
    report_checks,
    with_normal_fund,
)
from millrace.storage.scratch import materialize
from millrace.storage.warehouse import Warehouse


def _month_index() -> Column:
    return month_index(*map(F.col, MONTH))


def score_fund_quality(reports_df: DataFrame) -> DataFrame:
    """Count each fund's distinct reports, name spellings and failures per data quality check."""
    checks = report_checks()
    violations = {
        "bad_month": ~checks["valid_month"],
        "negative_count": ~checks["non_negative"],
        "wrong_total": ~checks["total_consistent"],
        "missing_key": ~checks["key_present"],
        "with_nulls": ~all_not_null(["report_month", *COUNTS]),
    }
    spelling_counts_df = (
        reports_df.select(
            "report_id",
            "fund",
            *(condition.alias(name) for name, condition in violations.items()),
        )
        .distinct()
        .groupBy(F.col("fund").alias("spelling"))
        .agg(
            F.count("*").alias("reports"),
            *(F.count_if(name).alias(name) for name in violations),
        )
    )
    return spelling_counts_df.groupBy(normalize_text("spelling").alias("fund")).agg(
        F.sum("reports").alias("reports"),
        F.count("spelling").alias("spellings"),
        *(F.sum(name).alias(name) for name in violations),
    )


def aggregate_monthly_totals(reports_df: DataFrame) -> DataFrame:
    """Aggregate monthly totals across funds whose first report that month has no negative count."""
    valid_df = first_reports(reports_df, *COUNTS).filter(
        ~is_true(~report_checks()["non_negative"])
    )
    sum_columns = ("companies", "total_affiliates", "dependants", "total_covered")
    largest_first = F.struct(F.isnull("total_covered"), -F.col("total_covered"), "fund")
    return valid_df.groupBy(*MONTH).agg(
        F.count("*").alias("funds"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.try_divide(F.sum("dependants"), F.sum("total_affiliates")).alias(
            "dependants_per_affiliate"
        ),
        F.min_by("fund", largest_first).alias("largest_fund"),
    )


def compute_fund_growth(reports_df: DataFrame) -> DataFrame:
    """Compute each fund's month-over-month change, year-over-year growth and monthly rank."""
    fund_window = Window.partitionBy(prepend_key_hash(["fund"])).orderBy("month_no")
    total = F.col("total_covered").cast("bigint")

    def lag_total(months: int) -> Column:
        return F.max(total).over(fund_window.rangeBetween(-months, -months))

    prior_year_total = F.col("year_before")
    deduplicated_df = materialize(
        first_reports(reports_df, "total_covered").drop("report_id")
    )
    return (
        with_descending_rank(deduplicated_df, MONTH, "total_covered", "month_rank")
        .withColumn("month_no", _month_index())
        .withColumns(
            {"monthly_change": total - lag_total(1), "year_before": lag_total(12)}
        )
        .withColumn(
            "yearly_growth",
            F.when(prior_year_total > 0, (total - prior_year_total) / prior_year_total),
        )
        .select(
            "fund",
            *MONTH,
            "total_covered",
            "monthly_change",
            "yearly_growth",
            "month_rank",
        )
    )


def find_reporting_gaps(reports_df: DataFrame) -> DataFrame:
    """Return each gap in a fund's monthly reports, with the reported months on either side."""
    fund_window = Window.partitionBy(prepend_key_hash(["fund"])).orderBy("month_no")
    return (
        datable_reports(reports_df)
        .select(*KEY)
        .distinct()
        .withColumn("month_no", _month_index())
        .withColumn("next", F.lead(F.struct(*MONTH, "month_no")).over(fund_window))
        .select(
            "fund",
            F.col("report_year").alias("after_year"),
            F.col("report_month").alias("after_month"),
            F.col("next.report_year").alias("before_year"),
            F.col("next.report_month").alias("before_month"),
            (F.col("next.month_no") - F.col("month_no") - 1).alias("months_missing"),
        )
        .filter(F.col("months_missing") > 0)
    )


def find_restated_keys(reports_df: DataFrame) -> DataFrame:
    """Return the keys reported with conflicting counts, along with their first and last totals."""
    variants_df = (
        with_normal_fund(reports_df.filter(all_not_null(KEY)))
        .groupBy(*KEY, *COUNTS)
        .agg(
            F.count_distinct("report_id").alias("reports"),
            F.min("report_id").alias("first_id"),
            F.max("report_id").alias("last_id"),
        )
    )
    return (
        variants_df.groupBy(*KEY)
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("variants"),
            F.min_by("total_covered", "first_id").alias("first_total"),
            F.max_by("total_covered", "last_id").alias("last_total"),
        )
        .filter(F.col("variants") > 1)
        .withColumn(
            "difference", F.col("last_total").cast("bigint") - F.col("first_total")
        )
    )


def forecast_by_fund(
    reports_df: DataFrame,
    first_month: tuple[int, int],
    target_month: tuple[int, int],
    min_months: int,
) -> DataFrame:
    """Forecast ``target_month`` per fund by linear regression on its earlier consistent totals."""
    first_index, target_index = (
        month_index(*map(F.lit, month)) for month in (first_month, target_month)
    )
    training_df = first_reports(
        reports_df.filter(
            (_month_index() >= first_index) & (_month_index() < target_index)
        ),
        "total_affiliates",
        "dependants",
        "total_covered",
    ).filter((F.col("total_covered") >= 0) & report_checks()["total_consistent"])
    # Measure months relative to the target so that the regression intercept is the forecast.
    month_offset = _month_index() - target_index
    return (
        training_df.groupBy("fund")
        .agg(
            F.count("*").alias("months_used"),
            F.regr_slope("total_covered", month_offset).alias("monthly_slope"),
            F.regr_intercept("total_covered", month_offset).alias("forecast"),
        )
        .filter(F.col("months_used") >= min_months)
    )


def fund_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fund by how many of its reports fail each quality check."""
    return score_fund_quality(read_dataset(spark, data_dir, "coverage_reports"))


def coverage_monthly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table of monthly totals across all funds and return it."""
    target = Warehouse.scratch(spark).table("coverage_monthly")
    target.overwrite(
        aggregate_monthly_totals(read_dataset(spark, data_dir, "coverage_reports"))
    )
    return target.read()


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's covered population with its monthly change, yearly growth and rank."""
    return compute_fund_growth(read_dataset(spark, data_dir, "coverage_reports"))


def coverage_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive months in which a fund did not report."""
    return find_reporting_gaps(read_dataset(spark, data_dir, "coverage_reports"))


def coverage_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restatements that are hidden by deduplicating to the first report per key."""
    return find_restated_keys(read_dataset(spark, data_dir, "coverage_reports"))


def coverage_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast June 2025 for each fund with at least 12 valid months, to check its next report."""
    reports_df = read_dataset(spark, data_dir, "coverage_reports")
    return forecast_by_fund(
        reports_df, first_month=(2020, 1), target_month=(2025, 6), min_months=12
    )
