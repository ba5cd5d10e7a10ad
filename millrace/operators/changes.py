"""Change data capture operators for diffing datasets.

Duplicate rows are represented as one row with a count for as long as possible. A *delta* DataFrame
has the data columns plus ``_delta``, the net change in the count of each distinct row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from millrace.frames import columns_except, require_columns
from millrace.functions.times import (
    interval_literal,
    timestamp_literal,
    truncate_to_seconds,
)
from millrace.operators.joins import to_comparable, null_safe_anti_join
from millrace.operators.skew import get_shuffle_partitions, get_max_rows_per_key

CHANGE_TYPE_COLUMN = "change_type"
CHANGELOG_METADATA_COLUMNS = (
    "commit_snapshot_id",
    "change_ordinal",
    CHANGE_TYPE_COLUMN,
)
INSERT, DELETE = "INSERT", "DELETE"
DELTA_COLUMN = "_delta"


def get_data_columns(changelog: DataFrame) -> list[str]:
    """Return the data columns of a changelog, checking that all metadata columns are present."""
    require_columns(changelog, CHANGELOG_METADATA_COLUMNS, "a changelog")
    return columns_except(changelog, *CHANGELOG_METADATA_COLUMNS)


def change_weight() -> Column:
    """Return 1 for an insert, -1 for a delete and null for any other change type."""
    return F.when(F.col(CHANGE_TYPE_COLUMN) == INSERT, 1).when(
        F.col(CHANGE_TYPE_COLUMN) == DELETE, -1
    )


def delta_to_change_type(delta_column: str) -> Column:
    """Return INSERT for a positive delta and DELETE otherwise."""
    return F.when(F.col(delta_column) > 0, INSERT).otherwise(DELETE)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Most rows are exploded without a shuffle. A row whose count exceeds the per-task limit is
    first split into chunks that are repartitioned across the cluster.
    """
    spark = df.sparkSession
    chunk_size = get_max_rows_per_key(spark)
    count = F.col(count_column)
    chunk_offsets = F.sequence(
        F.lit(0).cast("long"), count - 1, F.lit(chunk_size).cast("long")
    )
    chunks = (
        df.filter(count > chunk_size)
        .withColumn("_lot_start", F.explode(chunk_offsets))
        .repartition(get_shuffle_partitions(spark))
        .withColumn(
            count_column, F.least(count - F.col("_lot_start"), F.lit(chunk_size))
        )
        .drop("_lot_start")
    )
    bounded = df.filter(count.between(1, chunk_size)).unionByName(chunks)
    return bounded.withColumn(
        count_column, F.explode(F.sequence(F.lit(1), count))
    ).drop(count_column)


def compute_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the delta DataFrame from ``old`` to ``new`` in a single shuffle.

    Comparison is null-safe, and columns missing from ``old`` are treated as null.
    """

    def with_weight(df: DataFrame, weight: int) -> DataFrame:
        comparable_columns = [to_comparable(df, name) for name in new.columns]
        return df.select(*comparable_columns, F.lit(weight).alias(DELTA_COLUMN))

    map_columns = [
        field.name for field in new.schema if isinstance(field.dataType, MapType)
    ]
    return (
        with_weight(new, 1)
        .unionByName(
            with_weight(old.unionByName(new.limit(0), allowMissingColumns=True), -1)
        )
        .groupBy(new.columns)
        .agg(F.sum(DELTA_COLUMN).alias(DELTA_COLUMN))
        .filter(F.col(DELTA_COLUMN) != 0)
        .withColumns({name: F.map_from_entries(name) for name in map_columns})
    )


def deltas_to_changes(deltas: DataFrame) -> DataFrame:
    """Expand deltas into one INSERT per added row and one DELETE per removed row."""
    changes = deltas.select(
        delta_to_change_type(DELTA_COLUMN).alias(CHANGE_TYPE_COLUMN), "*"
    )
    return repeat_rows(
        changes.withColumn(DELTA_COLUMN, F.abs(DELTA_COLUMN)), DELTA_COLUMN
    )


def get_net_inserts(deltas: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return positive deltas with no matching negative delta, comparing all but ``ignore`` columns.

    The input is scanned for both inserts and deletes, so materialize it first if it is expensive.
    """
    require_columns(deltas, ignore, "ignoring columns")
    inserts = deltas.filter(F.col(DELTA_COLUMN) > 0)
    deletes = deltas.filter(F.col(DELTA_COLUMN) < 0)
    return null_safe_anti_join(
        inserts, deletes, columns_except(deltas, DELTA_COLUMN, *ignore)
    )


def get_upserts(changelog: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return the new or modified rows from a changelog already reduced to net changes.

    The metadata columns may have a leading underscore, as in the change views of table formats.
    """
    changelog = changelog.withColumnsRenamed(
        {f"_{name}": name for name in CHANGELOG_METADATA_COLUMNS}
    )
    deltas = changelog.select(
        *get_data_columns(changelog), change_weight().alias(DELTA_COLUMN)
    )
    return get_net_inserts(deltas, ignore).drop(DELTA_COLUMN)


def find_carryover_rows(changelog: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Find rows deleted and reinserted in one commit, with their rewrite count and last ordinal."""
    compare_columns = [
        name for name in get_data_columns(changelog) if name not in ignore
    ]
    is_insert = F.col(CHANGE_TYPE_COLUMN) == INSERT
    is_delete = F.col(CHANGE_TYPE_COLUMN) == DELETE
    return (
        changelog.groupBy(*compare_columns, "commit_snapshot_id")
        .agg(
            (F.bool_or(is_insert) & F.bool_or(is_delete)).alias("_rewritten"),
            F.max(F.when(is_insert, F.col("change_ordinal"))).alias("_ordinal"),
        )
        .filter("_rewritten")
        .groupBy(compare_columns)
        .agg(F.count("*").alias("rewrites"), F.max("_ordinal").alias("last_ordinal"))
    )


def incremental_lower_bound(
    processed_at: datetime | None, lookback: str | None = None
) -> Column:
    """Return the last processed commit time, truncated to seconds, minus the lookback interval."""
    bound = truncate_to_seconds(timestamp_literal(processed_at))
    return bound if lookback is None else bound - interval_literal(lookback)


def filter_incremental_rows(
    df: DataFrame,
    date_column: str,
    processed_at: datetime | None,
    lookback: str | None = None,
) -> DataFrame:
    """Keep rows dated at or after ``incremental_lower_bound``, or all rows on the initial load."""
    require_columns(df, [date_column], "reading by date")
    bound = incremental_lower_bound(processed_at, lookback)
    return df if processed_at is None else df.filter(F.col(date_column) >= bound)
