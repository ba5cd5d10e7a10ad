"""JSON serialization and validation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# By default, Spark drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": MICROSECOND_FORMAT,
    "timestampFormat": f"{MICROSECOND_FORMAT}XXX",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct or array to JSON so that every value, including nulls, round-trips."""
    return F.to_json(value, LOSSLESS_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    Spark's parser stops after the first value and ignores trailing characters, so the text is
    parsed as a field of a wrapper object that must close correctly.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    parsed = F.from_json(
        wrapped,
        "value struct<>, closed boolean, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    return parsed.eqNullSafe(
        F.struct(F.struct(), F.lit(True), F.lit(None).cast("string"))
    )
