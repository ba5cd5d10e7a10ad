"""Report violation counts for the field rules, key constraints and checks of a data contract."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import aggregate_to_rows, require_columns, union_all
from millrace.functions.predicates import all_not_null
from millrace.operators.joins import filter_unmatched_keys
from millrace.quality.checks import passes_validity_check, run_check_sql
from millrace.quality.contract import DataContract, ForeignKey

DATASET_LEVEL_FIELD = "dataset"


def audit_contract(
    df: DataFrame, contract: DataContract, read_parent: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check with ``field_name``, ``check_type``, ``violations`` and ``passed``.

    All column-level checks share a single scan. Each key constraint scans only its own columns and
    aggregates to distinct keys first. A missing contract field raises before any data is read.
    """
    require_columns(df, contract.fields, f"the contract {contract.name}")
    result_exprs = [
        _audit_result(name, kind, F.count_if(~condition))
        for (name, kind), condition in contract.field_conditions().items()
    ]
    result_dfs = [
        _check_foreign_key(df, key, read_parent(key.parent))
        for key in contract.foreign_keys
    ]
    if contract.key:
        result_dfs.append(
            _check_duplicate_keys(df, contract.key, "primary_key", share=1)
        )
    for check in contract.checks.values():
        if check.kind == "sql":
            result = _audit_result(
                DATASET_LEVEL_FIELD, "custom", F.max("n"), F.lit(check.threshold)
            )
            result_dfs.append(aggregate_to_rows(run_check_sql(df, check.sql), [result]))
        elif check.kind == "uniqueness":
            result_dfs.append(
                _check_duplicate_keys(df, check.columns, check.kind, check.threshold)
            )
        elif check.kind in ("completeness", "validity"):
            (name,) = check.columns
            is_completeness = check.kind == "completeness"
            condition = (
                F.isnotnull(name)
                if is_completeness
                else passes_validity_check(check, contract)
            )
            max_violations = _allowed_violations(F.count(condition), check.threshold)
            result_exprs.append(
                _audit_result(name, check.kind, F.count_if(~condition), max_violations)
            )
        else:
            raise ValueError(
                f"a {check.kind} check counts no rows; use evaluate_checks for it"
            )
    return union_all(
        result_dfs + ([aggregate_to_rows(df, result_exprs)] if result_exprs else [])
    )


def _check_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], kind: str, share: float
) -> DataFrame:
    total = F.sum("rows")
    key_counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("rows"))
    result = _audit_result(
        DATASET_LEVEL_FIELD,
        kind,
        total - F.count("*"),
        _allowed_violations(total, share),
    )
    return aggregate_to_rows(key_counts_df, [result])


def _check_foreign_key(
    df: DataFrame, key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    require_columns(parent_df, key.parent_columns, f"the foreign key to {key.parent}")
    join_key = F.struct(*key.columns).alias("value")
    parent_keys_df = (
        parent_df.select(*key.parent_columns)
        .toDF(*key.columns)
        .select(join_key)
        .distinct()
    )
    key_counts_df = df.filter(all_not_null(key.columns)).groupBy(join_key).count()
    result = _audit_result(", ".join(key.columns), "foreign_key", F.sum("count"))
    return aggregate_to_rows(
        filter_unmatched_keys(key_counts_df, parent_keys_df, "value"), [result]
    )


def _allowed_violations(total: Column, share: float) -> Column:
    """Return the maximum number of violations allowed when ``share`` of the rows must pass.

    Uses decimal arithmetic so that a violation rate of exactly 1% meets a threshold of 0.99.
    """
    return F.zeroifnull(total) * (1 - Decimal(str(share)))


def _audit_result(
    name: str, kind: str, count: Column, max_violations: Column | int = 0
) -> Column:
    violations = F.zeroifnull(count).cast("long")
    return F.struct(
        F.lit(name).alias("field_name"),
        F.lit(kind).alias("check_type"),
        violations.alias("violations"),
        (violations <= max_violations).alias("passed"),
    )
