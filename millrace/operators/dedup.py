"""Deduplication and top-N by key. Map-side reduction keeps the shuffle small for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import columns_except

SortOrder = Sequence[Column | str]


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the grouping keys, which leaves the groups unchanged.

    Spark sorts on the first eight bytes of the first column before it compares whole rows. IDs
    such as ``CUST-00017`` share a prefix, so a leading hash makes those sorts much faster.
    """
    return [F.xxhash64(*keys), *keys]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the last row per key by ``order_by``, with nulls first. Null keys group together."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key by ``order_by``, with nulls first. Null keys group together."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    if not order_by:
        raise ValueError("an order is needed to choose the same row on every run")
    selected_row = agg_func(F.struct(*columns_except(df, *keys)), F.struct(*order_by))
    deduplicated = df.groupBy(prepend_key_hash(keys)).agg(
        selected_row.alias("_survivor")
    )
    return deduplicated.select(*keys, "_survivor.*").select(df.columns)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate keys. Use when there is no ordering to deduplicate by."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"keys must be unique, but {duplicate.asDict()} is not")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows in ascending order, along with its row count.

    The rows are in the ``leaders`` array and the count is in ``group_rows``. Spark applies the
    limit within each task before the shuffle. Counting in the same window would prevent that, so
    the counts come from a separate aggregation.
    """
    keyed = df.select(
        F.xxhash64(*keys).alias("_hash"),
        F.struct(*keys).alias("_group"),
        F.struct(*order_by, *columns_except(df, *keys, *order_by)).alias("_row"),
    )
    group_keys = ["_hash", "_group"]
    top_rows = (
        keyed.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(group_keys).orderBy("_row")),
        )
        .filter(F.col("_place") <= limit)
        .groupBy(group_keys)
        .agg(F.sort_array(F.collect_list("_row")).alias("leaders"))
    )
    group_counts = keyed.groupBy(group_keys).agg(F.count("*").alias("group_rows"))
    return top_rows.join(group_counts, group_keys).select(
        "_group.*", "leaders", "group_rows"
    )
