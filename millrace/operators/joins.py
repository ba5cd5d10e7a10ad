"""Equi-joins that handle key skew on the left side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from millrace.frames import columns_except, can_broadcast
from millrace.operators.skew import build_hot_key_predicate, get_shuffle_partitions

_STRUCT_KEY_COLUMNS = ["_join_hash", "_join_key"]
_SALT_COLUMN = "_join_salt"
# Salts are hash-partitioned, so with only one per task some tasks would get several and some none.
_SALTS_PER_TASK = 4


def to_comparable(df: DataFrame, name: str) -> Column:
    """Return a column in a form Spark can compare, converting a map to its sorted entries."""
    if isinstance(df.schema[name].dataType, MapType):
        return F.array_sort(F.map_entries(name)).alias(name)
    return F.col(name)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti join on identically named key columns.

    The right side is broadcast if it is small enough. Otherwise the left side's hot keys, which may
    include null, are salted across all tasks and the matching right rows are replicated per salt.

    Detecting hot keys scans ``left``. If that is expensive, pass ``counts``: a cheaper DataFrame
    with the key columns and ``count``, an upper bound on the left rows that each row represents.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split on its left side")
    right_columns = columns_except(right, *keys) if how in ("inner", "left") else []
    output_columns = left.columns + right_columns
    use_broadcast = can_broadcast(right)
    join_keys = _STRUCT_KEY_COLUMNS if nulls_match else list(keys)
    if nulls_match:
        left = _with_struct_key(left, keys)
        right = _with_struct_key(right, keys).drop(*keys)
    # Hot keys are identified by hash, which differs between types such as int and bigint.
    if left.select(join_keys).dtypes != right.select(join_keys).dtypes:
        raise ValueError(
            f"the key columns {list(keys)} need the same types on both sides"
        )
    if use_broadcast:
        right = F.broadcast(right)
    else:
        count_source, weight = (
            (left, None) if counts is None else (counts, F.col("count"))
        )
        if nulls_match:
            count_source = _with_struct_key(count_source, keys)
        if (
            is_hot := build_hot_key_predicate(count_source, join_keys, weight)
        ) is not None:
            left, right = _salt_hot_keys(left, right, is_hot)
            join_keys = [*join_keys, _SALT_COLUMN]
    return left.join(right, join_keys, how).select(output_columns)


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of two DataFrames with unique keys, which need no hot key detection."""
    keyed_right = _with_struct_key(right, keys).drop(*keys)
    return (
        _with_struct_key(left, keys)
        .join(keyed_right, _STRUCT_KEY_COLUMNS, how)
        .drop(*_STRUCT_KEY_COLUMNS)
    )


def filter_unmatched_keys(
    deduplicated: DataFrame, reference: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``deduplicated`` (one per key) whose key is missing from ``reference``.

    The optimizer may push an anti join below the aggregation, where keys are still skewed, and
    then not broadcast it after all. An outer join is not pushed down.
    """
    joined = deduplicated.join(
        reference.select(key, F.lit(True).alias("_known")), key, "left"
    )
    return joined.filter(F.isnull("_known")).select(deduplicated.columns)


def _with_struct_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a struct join key, whose fields compare null-safely, and its hash to speed up sorting."""
    struct_key = F.struct(*(to_comparable(df, key) for key in keys))
    return df.withColumns(
        dict(
            zip(_STRUCT_KEY_COLUMNS, (F.xxhash64(struct_key), struct_key), strict=True)
        )
    )


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    # Salts are assigned round-robin, which also spreads out identical rows. Sorting first, as
    # repartition does, keeps the assignment deterministic when a task is retried.
    # Spark cannot hash maps at any nesting depth, so columns containing them are hashed as JSON.
    row_hash = F.xxhash64(
        *(
            F.to_json(name) if "map<" in data_type else name
            for name, data_type in left.dtypes
        )
    )
    round_robin_salt = (F.monotonically_increasing_id() % num_salts).cast("int")
    salted_left = left.sortWithinPartitions(F.when(is_hot, row_hash)).withColumn(
        _SALT_COLUMN, F.when(is_hot, round_robin_salt).otherwise(0)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return salted_left, right.withColumn(_SALT_COLUMN, F.explode(all_salts))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: Mapping[str, str] | Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add columns from a lookup table with one row per ``key``. Null or unmatched keys get nulls.

    ``columns`` lists the columns to add, or maps each to its output name. For ``counts``
    see ``skew_safe_join``.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    projected = lookup.select(
        key, *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    return skew_safe_join(df, projected, [key], counts=counts)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a match in ``right``, treating null keys as equal."""
    return skew_safe_join(
        left, _select_distinct_keys(right, keys), keys, "left_semi", nulls_match=True
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, treating null keys as equal."""
    return skew_safe_join(
        left, _select_distinct_keys(right, keys), keys, "left_anti", nulls_match=True
    )


def _select_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select([to_comparable(df, name) for name in keys]).distinct()
