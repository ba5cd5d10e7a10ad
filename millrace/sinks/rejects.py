"""Quarantine rows that fail validation during a load."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.predicates import is_true
from millrace.storage.table import Table


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the rule names a row violates. A null result is not a violation."""
    # Avoid array_compact, which would disable whole-stage codegen for the entire projection.
    rule_names = (
        F.when(~condition, name).otherwise("") for name, condition in rules.items()
    )
    return F.array_remove(F.array(*rule_names), "")


def quarantine_invalid_rows(
    df: DataFrame, is_valid: Column, errors: Table, reason: str, batch: Any = None
) -> tuple[DataFrame, int]:
    """Append invalid rows to an error table and return the valid rows and the rejected row count.

    The append is skipped if ``batch`` matches the last appended batch, so retries are idempotent.
    """
    rejected_count = 0
    if batch is None or errors.commit().marker != batch:
        invalid_df = df.filter(~is_true(is_valid)).withColumn(
            "reject_reason", F.lit(reason)
        )
        rejected_count = errors.append(invalid_df, marker=batch)
    return df.filter(is_valid), rejected_count
