"""Evaluate a table against its data contract. All checks support partial aggregation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import aggregate_to_rows, union_all
from millrace.functions.predicates import all_of, is_true
from millrace.functions.times import hours_between, timestamp_literal
from millrace.operators.joins import filter_unmatched_keys
from millrace.quality.contract import Check, DataContract

# These checks compute a ratio, so their threshold is a minimum. For all others it is a maximum.
_RATIO_CHECK_KINDS = ("completeness", "validity", "uniqueness")


def is_valid(contract: DataContract, name: str) -> Column:
    """Return whether a column value satisfies all of its field rules, or null if it is null."""
    value = F.col(name)
    return F.when(
        value.isNotNull(), all_of(contract.fields[name].conditions(value).values())
    )


def passes_validity_check(check: Check, contract: DataContract) -> Column:
    """Return whether a value passes a validity check, or null if it is null."""
    (name,) = check.columns
    return F.col(name).isin(*check.values) if check.values else is_valid(contract, name)


def count_rule_violations(rows: DataFrame, contract: DataContract) -> DataFrame:
    """Return one row per field rule with its violation count, computed in a single pass."""
    results = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit(kind).alias("rule_name"),
            F.count_if(~condition).alias("violations"),
        )
        for (name, kind), condition in contract.field_conditions().items()
    ]
    return aggregate_to_rows(rows, results).withColumn(
        "passed", F.col("violations") == 0
    )


def evaluate_checks(
    rows: DataFrame, contract: DataContract, as_of: datetime
) -> DataFrame:
    """Return one row per check with ``observed``, ``threshold``, ``severity`` and ``passed``.

    A check with no data to measure has a null ``observed`` value and fails. Each check is a scalar
    subquery, and Catalyst merges those without grouping or filters into a single scan.
    """
    metrics = [
        _compute_check_metric(rows, check, contract, as_of)
        for check in contract.checks.values()
    ]
    single_row_df = rows.sparkSession.range(0, 1, numPartitions=1)
    results = map(_check_result, contract.checks, contract.checks.values(), metrics)
    return single_row_df.select(F.array(*results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def _compute_check_metric(
    rows: DataFrame, check: Check, contract: DataContract, as_of: datetime
) -> Column:
    if check.kind == "sql":
        metric_df = run_check_sql(rows, check.sql)
    elif check.kind == "uniqueness":
        key_counts_df = rows.groupBy(*check.columns).count()
        metric_df = key_counts_df.agg(F.try_divide(F.count("*"), F.sum("count")))
    else:
        metric_df = rows.agg(_column_metric(check, contract, as_of))
    # Take the maximum in case a custom query returns multiple rows. Apply it to every check,
    # because Catalyst only merges subqueries with the same plan shape.
    return metric_df.toDF("n").agg(F.max("n")).scalar()


def _column_metric(check: Check, contract: DataContract, as_of: datetime) -> Column:
    (name,) = check.columns
    if check.kind == "completeness":
        return F.try_divide(F.count(name), F.count("*"))
    if check.kind == "validity":
        return F.try_divide(
            F.count_if(passes_validity_check(check, contract)), F.count(name)
        )
    return hours_between(F.max(name), timestamp_literal(as_of))


def run_check_sql(rows: DataFrame, sql: str) -> DataFrame:
    """Run a custom check query that reads the input as ``dataset`` and returns a single number."""
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    query = (
        f"WITH dataset AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{escaped_sql}\n)"
    )
    return rows.sparkSession.sql(query, rows=rows).toDF("n")


def _check_result(name: str, check: Check, metric: Column) -> Column:
    observed = metric.cast("double")
    passed = (
        observed >= check.threshold
        if check.kind in _RATIO_CHECK_KINDS
        else observed <= check.threshold
    )
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.lit(float(check.threshold)).alias("threshold"),
        F.lit(check.severity).alias("severity"),
        is_true(passed).alias("passed"),
    )


def find_orphan_keys(
    rows: DataFrame, parent_dfs: Mapping[str, DataFrame], *agg_exprs: Column
) -> DataFrame:
    """Return each column's non-null values that are missing from the same column of its parent.

    Rows are grouped by value and aggregated with ``agg_exprs`` before the join, so hot keys
    cannot cause join skew.
    """

    def find_column_orphans(name: str) -> DataFrame:
        keys_df = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(*agg_exprs)
        return filter_unmatched_keys(
            keys_df, parent_dfs[name].select(name).distinct(), name
        ).select(
            F.lit(name).alias("field_name"),
            F.col(name).cast("string").alias("missing_value"),
            *keys_df.columns[1:],
        )

    return union_all(map(find_column_orphans, parent_dfs))
