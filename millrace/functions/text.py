"""Text cleaning helpers. Only ASCII whitespace counts as whitespace; non-breaking spaces do not."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
_WHITESPACE_PATTERN = r"\s+"


def remove_whitespace(text: Column | str) -> Column:
    """Remove leading, trailing and internal whitespace. Returns null if the result is empty."""
    return F.nullif(F.regexp_replace(text, _WHITESPACE_PATTERN, ""), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Collapse whitespace to single spaces, trim and uppercase. A blank value becomes ''."""
    return F.upper(F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Match the entire value. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
