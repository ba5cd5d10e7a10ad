"""Config-driven filters. Each compiles to a single predicate that is pushed down to the scan."""

import operator
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import require_columns
from millrace.functions.predicates import (
    all_of,
    passes_allowlist,
    contains_any,
    passes_denylist,
)
from millrace.functions.times import timestamp_literal

ValueLists = Mapping[str, Sequence]

_LIST_OPERATORS = {"isin": passes_allowlist, "notin": passes_denylist}
_NULL_OPERATORS = {"isnull": F.isnull, "isnotnull": F.isnotnull}
_COMPARISON_OPERATORS = {
    "eq": operator.eq,
    "noteq": operator.ne,
    "lt": operator.lt,
    "lte": operator.le,
    "gt": operator.gt,
    "gte": operator.ge,
}
_OPERATORS = {*_LIST_OPERATORS, *_NULL_OPERATORS, *_COMPARISON_OPERATORS}
_VERSION_PATTERN = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+")


def filter_by_lists(
    df: DataFrame,
    allow: ValueLists | None = None,
    deny: ValueLists | None = None,
    contain: ValueLists | None = None,
) -> DataFrame:
    """Keep rows that pass every allowlist, denylist and substring list. Empty lists are ignored."""
    conditions = []
    for predicate, value_lists in (
        (passes_allowlist, allow),
        (passes_denylist, deny),
        (contains_any, contain),
    ):
        require_columns(df, value_lists or {}, "the filter")
        for column, values in (value_lists or {}).items():
            conditions.append(predicate(F.col(column), _to_literals(values)))
    return df.filter(all_of(conditions))


def apply_filter_spec(df: DataFrame, spec: Mapping) -> DataFrame:
    """Keep rows that meet every condition in ``spec``, which is validated before data is read.

    Null checks take a list of column names or a mapping of column name to boolean. For example::

        {"version": "1.0.0",
         "filters": {"isin": {"currency": ["USD"]}, "gt": {"price": 0}, "isnull": ["note"]}}
    """
    if not _VERSION_PATTERN.fullmatch(str(spec.get("version"))):
        raise ValueError("a filter specification needs a version of the form 1.0.0")
    filters = spec.get("filters")
    if not isinstance(filters, Mapping):
        raise ValueError("a filter specification needs a mapping under 'filters'")
    if unknown := sorted(set(filters) - _OPERATORS):
        raise ValueError(
            f"unknown filter operators {unknown}; use {sorted(_OPERATORS)}"
        )
    conditions = []
    for op_name, operands in filters.items():
        require_columns(df, operands, f"the {op_name} filter")
        conditions.extend(_build_conditions(op_name, operands))
    return df.filter(all_of(conditions))


def _build_conditions(op_name: str, operands: Mapping | Sequence[str]) -> list[Column]:
    if op_name in _NULL_OPERATORS:
        expected = (
            operands if isinstance(operands, Mapping) else dict.fromkeys(operands, True)
        )
        if not all(isinstance(value, bool) for value in expected.values()):
            raise ValueError(
                f"the {op_name} filter takes column names, or true or false for each"
            )
        predicate = _NULL_OPERATORS[op_name]
        return [
            predicate(column) if value else ~predicate(column)
            for column, value in expected.items()
        ]
    if not isinstance(operands, Mapping):
        raise ValueError(f"the {op_name} filter needs a value for each column")
    if op_name in _LIST_OPERATORS:
        predicate, convert = _LIST_OPERATORS[op_name], _to_literals
    else:
        predicate, convert = _COMPARISON_OPERATORS[op_name], _to_literal
    return [
        predicate(F.col(column), convert(value)) for column, value in operands.items()
    ]


def _to_literals(values: object) -> list[Column]:
    if not isinstance(values, list | tuple):
        raise ValueError(f"expected a list of values, not {values!r}")
    return [_to_literal(value) for value in values]


def _to_literal(value: object) -> Column:
    if isinstance(value, list | tuple | Mapping):
        raise ValueError(f"expected a single value, not {value!r}")
    if isinstance(value, datetime) and value.tzinfo is None:
        return timestamp_literal(value)
    # A float would make Spark cast a decimal column to double, which blocks pushdown.
    return F.lit(Decimal(str(value)) if isinstance(value, float) else value)
