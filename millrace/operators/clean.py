"""Table-level cleaning. Each operator is a single projection that never shuffles or drops rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import require_columns
from millrace.functions.casts import parse_text
from millrace.functions.text import ASCII_WHITESPACE, remove_whitespace
from millrace.functions.times import timestamp_literal, utc_to_local
from millrace.run import RunContext

LOCAL_TIMEZONE = "America/Bogota"


def remove_column_whitespace(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Remove all whitespace from the given string columns, or from all of them by default.

    Values left empty become null. Non-string columns are unchanged, even if listed.
    """
    selected_columns = columns or df.columns
    require_columns(df, selected_columns, "stripping white space")
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name in selected_columns
    ]
    return df.withColumns({name: remove_whitespace(name) for name in string_columns})


def parse_columns(
    df: DataFrame,
    types: Mapping[str, str],
    failures: str | None = None,
    padding: str = ASCII_WHITESPACE,
) -> DataFrame:
    """Cast string columns to the given types, returning null for values that fail to parse.

    If ``failures`` is set, add a column of that name with the number of parse failures per row.
    """
    parsed = {
        name: parse_text(name, data_type, padding) for name, data_type in types.items()
    }
    if failures:
        failure_flags = [
            (F.col(name).isNotNull() & parsed_value.isNull()).cast("int")
            for name, parsed_value in parsed.items()
        ]
        parsed[failures] = sum(failure_flags, F.lit(0))
    return df.withColumns(parsed)


def with_audit_columns(
    df: DataFrame,
    run: RunContext,
    time_column: str = "ingestion_ts",
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Add ``job_run_id`` and the run timestamp, converted to local time, to every row."""
    return df.withColumns(
        {
            "job_run_id": F.lit(run.run_id),
            time_column: utc_to_local(timestamp_literal(run.clock), timezone),
        }
    )
