"""Read Parquet, CSV and JSON files losslessly with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.json_text import MICROSECOND_FORMAT

# Quotes are doubled as in RFC 4180, an empty field is null and a quoted empty field is ''.
# An explicit line separator stops the parser from normalizing carriage returns inside values.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIME_FORMATS = {
    "timestampNTZFormat": MICROSECOND_FORMAT,
    "timestampFormat": f"{MICROSECOND_FORMAT}XXX",
}

_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # Spark reads '' as null unless nullValue is set, so use Unicode noncharacters as a sentinel.
        "nullValue": "\uffff\uffff",
    },
}


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read a file or folder, failing on malformed records or CSV headers that mismatch the schema.

    CSV values may span multiple lines, so files are not splittable and each is read by one task.
    Pass ``multiLine=False`` for large files without multiline values.
    """
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; use {sorted(_READ_OPTIONS)}"
        )
    return spark.read.load(
        path, file_format, schema, **{**_READ_OPTIONS[file_format], **options}
    )
