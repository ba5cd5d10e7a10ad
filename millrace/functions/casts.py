"""Strict casts from strings. Malformed or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import ASCII_WHITESPACE, is_full_match

_INTEGER_PATTERN = "[+-]?[0-9]+"

# Accepted formats per type. A plain Spark cast would also accept '1e3' or '2024-1'.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_text(
    text: Column | str, data_type: str, padding: str = ASCII_WHITESPACE
) -> Column:
    """Trim ``padding`` from both ends and parse as int, bigint, decimal(p,s) or date."""
    base_type = data_type.partition("(")[0]
    if base_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"cannot parse text as {data_type!r}; use one of {sorted(_TYPE_PATTERNS)}"
        )
    trimmed = F.btrim(text, F.lit(padding))
    return F.when(
        is_full_match(trimmed, _TYPE_PATTERNS[base_type]), trimmed.try_cast(data_type)
    )
