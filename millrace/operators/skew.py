"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_ROWS_PER_KEY_SETTING = "spark.millrace.maxRowsPerKeyInTask"
DEFAULT_MAX_ROWS_PER_KEY = 50_000
# A hot key must have at least this fraction of the average row count per task.
_HOT_KEY_TASK_FRACTION = 0.5


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task may process."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY_SETTING, str(DEFAULT_MAX_ROWS_PER_KEY)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Add a ``count`` of 1, for use as ``counts`` in a join whose left side derives from ``df``."""
    return df.withColumn("count", F.lit(1))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> Column | None:
    """Return a predicate matching the rows of hot keys, or ``None`` if no key is hot.

    A key is hot if it has more than ``get_max_rows_per_key`` rows and at least half the average row
    count per task, so there are at most two hot keys per task. Only hashes of the key columns are
    read and counted, with each row counting ``weight`` times. Callers only use the predicate to
    decide how rows are partitioned, so a hash collision cannot affect results.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    max_hot_keys = math.ceil(get_shuffle_partitions(spark) / _HOT_KEY_TASK_FRACTION)
    totals = Observation()
    top_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("rows"))
        .observe(totals, F.sum("rows").alias("rows"))
        .filter(F.col("rows") > get_max_rows_per_key(spark))
        .orderBy(F.desc("rows"))
        .take(max_hot_keys)
    )
    hot_hashes = [
        key.key_hash
        for key in top_keys
        if key.rows * max_hot_keys >= totals.get["rows"]
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
