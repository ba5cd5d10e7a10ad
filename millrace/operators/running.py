"""Skew-safe running aggregates over the preceding or following rows of each key.

A window sends all rows of a key to one task. Here that happens only for keys that are not hot. Rows
of hot keys are range-partitioned; each partition is aggregated independently and then combined
with the totals of the preceding or following partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import skew_safe_join
from millrace.operators.skew import build_hot_key_predicate, get_shuffle_partitions
from millrace.storage.scratch import materialize

_PARTITION_ID = "_part"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that ignores nulls. ``combine`` merges its local and cross-partition results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate over the preceding or following rows, excluding the current row."""
        # Unbounded following frames take quadratic time, so reverse the sort order to look ahead.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def total(self, order_by: Sequence[str]) -> Column:
        """Aggregate a whole group without assuming that its rows are sorted."""
        if self.aggregate is _last_non_null:
            return F.max_by(self.value, F.struct(*order_by))
        return self.aggregate(self.value)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the given columns of the previous row as a struct, or null for a key's first row."""
    return RunningAggregate(F.struct(*columns), _last_non_null, F.coalesce)


def min_following(column: str) -> RunningAggregate:
    """Return the minimum over the following rows, or null if there are none."""
    return RunningAggregate(F.col(column), F.min, F.least, looks_ahead=True)


def sum_following(column: str) -> RunningAggregate:
    """Return the sum over the following rows, or null if there are none."""
    return RunningAggregate(
        F.col(column), F.sum, lambda a, b: F.coalesce(a + b, a, b), looks_ahead=True
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates to the distinct rows. ``order_by`` must be unique within each key."""
    is_hot = build_hot_key_predicate(df, keys)
    non_hot_df = df if is_hot is None else df.filter(~is_hot)
    # Deduplication and all windows share a single shuffle.
    partitioned = (
        non_hot_df.withColumn(_PARTITION_ID, F.xxhash64(*keys))
        .repartition(_PARTITION_ID)
        .distinct()
    )
    result = _aggregate_within_partitions(partitioned, keys, order_by, aggregates).drop(
        _PARTITION_ID
    )
    if is_hot is None:
        return result
    return result.unionByName(
        _aggregate_across_partitions(df.filter(is_hot), keys, order_by, aggregates)
    )


def _aggregate_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.over(agg.value, [_PARTITION_ID, *keys], order_by)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_partitioned = df.distinct().repartitionByRange(
        num_partitions, *keys, *order_by
    )
    # Range bounds come from sampling, so materialize the partitions before reading them twice.
    partitioned = materialize(
        range_partitioned.withColumn(_PARTITION_ID, F.spark_partition_id())
    )
    # Each boundary splits at most one key, so there are at most (partitions + hot keys) totals.
    cross_partition_aggs = (
        partitioned.groupBy(_PARTITION_ID, *keys)
        .agg(*(agg.total(order_by).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.over(F.col(name), keys, [_PARTITION_ID])
                for name, agg in aggregates.items()
            }
        )
        .select(_PARTITION_ID, *keys, F.struct(*aggregates).alias("_far"))
    )
    local_aggs = _aggregate_within_partitions(partitioned, keys, order_by, aggregates)
    joined = skew_safe_join(
        local_aggs,
        materialize(cross_partition_aggs),
        [_PARTITION_ID, *keys],
        nulls_match=True,
    )
    return joined.withColumns(
        {
            name: agg.combine(F.col(name), F.col("_far")[name])
            for name, agg in aggregates.items()
        }
    ).drop(_PARTITION_ID, "_far")


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value: str, rank_column: str
) -> DataFrame:
    """Rank rows per group by descending ``value``, with gaps after ties. Nulls get a null rank."""
    value_counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_ties"))
    )
    ranks = with_running_aggregates(
        value_counts, keys, [value], _greater=sum_following("_ties")
    ).select(
        *keys,
        value,
        (F.coalesce("_greater", F.lit(0)) + 1).cast("int").alias(rank_column)
    )
    return skew_safe_join(df, ranks, [*keys, value], nulls_match=True)
