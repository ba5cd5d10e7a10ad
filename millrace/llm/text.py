"""Column expressions for document text. Whitespace and case handling are ASCII-only."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so Python workers can decode it."""
    return F.make_valid_utf8(text_or_empty(col_name))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is equivalent only for ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(whitespace))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Array functions would recompute it per element."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
