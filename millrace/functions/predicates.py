"""Row predicates and data quality flags. All follow SQL three-valued logic unless noted."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def passes_allowlist(value: Column, values: Sequence) -> Column:
    """Check that the value is in the allowlist. All rows pass if it is empty; else nulls fail."""
    return value.isin(list(values)) if values else F.lit(True)


def passes_denylist(value: Column, values: Sequence) -> Column:
    """Check that the value is not in the denylist. All rows pass if it is empty; else nulls fail."""
    return ~value.isin(list(values)) if values else F.lit(True)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any literal substring. All rows pass if the list is empty."""
    return (
        any_of(text.contains(substring) for substring in substrings)
        if substrings
        else F.lit(True)
    )


def has_new_value(
    current: Column, previous: Column, fallback: bool | None = False
) -> Column:
    """Return true if ``current`` is non-null and ``previous`` is null or differs, else ``fallback``."""
    return F.when(current.isNotNull() & ~current.eqNullSafe(previous), True).otherwise(
        fallback
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null. Never returns null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def all_non_empty(columns: Iterable[str]) -> Column:
    """Check that none of the string columns is null or empty. Never returns null."""
    return is_true(all_of(F.col(name) != "" for name in columns))


def all_non_negative(columns: Iterable[str]) -> Column:
    """Return false if any column is negative, else null if any is null, else true."""
    return all_of(F.col(name) >= 0 for name in columns)


def sums_to(total_col: str, part_cols: Iterable[str]) -> Column:
    """Check that the total equals the sum of its integer parts, cast to bigint to avoid overflow."""
    return F.col(total_col) == reduce(
        operator.add, (F.col(name).cast("bigint") for name in part_cols)
    )
