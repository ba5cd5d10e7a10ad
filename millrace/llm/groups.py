"""Attach group-level aggregates to every row, using salting to handle heavily skewed groups."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import get_shuffle_partitions

_SALT_COLUMN = "_group_salt"


class TwoPhaseAggregate(NamedTuple):
    """A partial aggregate and the function that combines its results."""

    part: Column
    combine: Callable[[str], Column]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    aggregates: Mapping[str, TwoPhaseAggregate],
    having: Column | None = None,
) -> DataFrame:
    """Add ``aggregates`` to the rows of groups that satisfy ``having``. Keys must not be null.

    Each group is salted by a hash of ``salt_columns``, with at most one salt value per shuffle
    partition. Only one partial aggregate row per salt is shuffled by the group key, and the totals
    are joined back on the salted key. ``df`` is scanned twice, so it should be materialized.
    """
    salt = F.pmod(
        F.xxhash64(*salt_columns), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn(_SALT_COLUMN, salt.cast("int"))
    partials = salted_df.groupBy(*keys, _SALT_COLUMN).agg(
        *(a.part.alias(name) for name, a in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: a.combine(name).over(window) for name, a in aggregates.items()}
    )
    if having is not None:
        totals = totals.filter(having)
    return salted_df.join(totals, [*keys, _SALT_COLUMN]).select(
        *df.columns, *aggregates
    )
