"""CSV error log for rows that fail validation and job steps that raise exceptions."""

import logging
import traceback
from collections.abc import Callable, Mapping
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import empty_frame, create_small_frame
from millrace.functions.json_text import to_lossless_json
from millrace.functions.predicates import all_of
from millrace.functions.times import timestamp_literal
from millrace.run import Status, utc_now
from millrace.sinks.files import write_files
from millrace.sinks.rejects import broken_rules
from millrace.sources.files import read_files
from millrace.storage.folder import Folder

logger = logging.getLogger(__name__)
Result = TypeVar("Result")

LOG_SCHEMA = "source string, step string, row string, dt timestamp_ntz, error string"
UNKNOWN = "UNKNOWN"
MAX_CONTEXT_ROWS = 10
_CSV_QUOTE_OPTIONS = {"quote": "'", "escape": "'"}


class ErrorLog:
    """An append-only folder of CSV files with a header, quoted and escaped with ``'``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self) -> DataFrame:
        """Return all log entries, or an empty DataFrame if the log does not exist yet."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty_frame(spark, StructType.fromDDL(LOG_SCHEMA))
        return read_files(
            spark, self.folder.path, "csv", LOG_SCHEMA, **_CSV_QUOTE_OPTIONS
        )

    def append(self, entries_df: DataFrame) -> int:
        """Append entries that match the log schema, escaping line breaks in error messages."""
        escaped_error = F.replace("error", F.lit("\n"), F.lit("\\n"))
        escaped_error = F.replace(escaped_error, F.lit("\r"), F.lit("\\r"))
        output_df = entries_df.select(
            "source", "step", "row", "dt", escaped_error.alias("error")
        )
        return write_files(
            output_df,
            self.folder.path,
            "csv",
            mode="append",
            emptyValue="''",
            **_CSV_QUOTE_OPTIONS,
        )

    def quarantine(
        self, df: DataFrame, source: str, checks: Mapping[str, Column]
    ) -> DataFrame:
        """Log each invalid row as JSON, once per failed check, and return the remaining rows.

        A check that evaluates to null does not count as a failure.
        """
        is_invalid = all_of(checks.values()).eqNullSafe(False)
        failures_df = df.filter(is_invalid).select(
            F.lit(source).alias("source"),
            F.explode(broken_rules(checks)).alias("step"),
            to_lossless_json(F.struct(*df.columns)).alias("row"),
            timestamp_literal(utc_now()).alias("dt"),
        )
        self.append(
            failures_df.withColumn(
                "error", F.concat(F.lit("the row fails the check "), "step")
            )
        )
        return df.filter(~is_invalid)


class StepGuard:
    """Context manager that runs job steps and logs their exceptions in a single write on exit.

    With ``fail_fast``, an exception is logged and re-raised. Otherwise the failed step returns
    ``None`` and the job continues.
    """

    def __init__(
        self, log: ErrorLog, source: str | None = None, fail_fast: bool = True
    ):
        self.log = log
        self.source = source or UNKNOWN
        self.fail_fast = fail_fast
        self.failures: list[tuple] = []

    def __enter__(self) -> "StepGuard":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self.failures:
            self.log.append(
                create_small_frame(
                    self.log.folder.spark, self.failures, LOG_SCHEMA
                ).coalesce(1)
            )

    def status(self) -> Status:
        """Return ``FAILED`` if any step has raised an exception, otherwise ``OK``."""
        return Status.FAILED if self.failures else Status.OK

    def run(
        self,
        step: str | None,
        action: Callable[[], Result],
        context: DataFrame | None = None,
    ) -> Result | None:
        """Run one step. If it fails, up to ten rows of ``context`` are logged with the error."""
        try:
            return action()
        except Exception as error:
            failed_at = utc_now()
            message = f"{error}\n{traceback.format_exc()}"
            logger.warning("step %s on %s failed: %s", step, self.source, error)
            entry = (
                self.source,
                step or UNKNOWN,
                _sample_json(context),
                failed_at,
                message,
            )
            self.failures.append(entry)
            if self.fail_fast:
                raise
            return None


def _sample_json(context: DataFrame | None) -> str:
    if context is None:
        return "{}"
    try:
        sample = context.select(to_lossless_json(F.struct("*"))).take(MAX_CONTEXT_ROWS)
    except (PySparkException, Py4JError):
        # The data itself may be corrupt, and a sampling failure must not mask the original error.
        return "{}"
    return f"[{','.join(row_json for (row_json,) in sample)}]"
