"""Readers for the versioned portfolio table and rules shared by its consumers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.datasets import read_dataset
from millrace.plans.portfolio.current import TERM_COLUMNS
from millrace.sources.versioned import VersionedSource

# An update that touches only these columns is not an effective change.
AUDIT_COLUMNS = ("last_updated",)
# When a snapshot has duplicate keys, deduplication keeps the greatest row in this order.
ROW_ORDER = ("last_updated", *TERM_COLUMNS)


def open_history(
    read_table: Callable[[str], DataFrame], balanced: bool = False
) -> VersionedSource:
    """Open the table history using ``read_table``. Raises if an input table is missing."""
    return VersionedSource(
        read_table("portfolio_changelog"), read_table("portfolio_snapshots"), balanced
    )


def read_portfolio_history(spark: SparkSession, data_dir: str) -> VersionedSource:
    """Open the table history from the input tables in ``data_dir``."""
    return open_history(partial(read_dataset, spark, data_dir))
