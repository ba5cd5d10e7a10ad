"""Single-pass profiling with mergeable sketches. Only sketches are shuffled, regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import aggregate_to_rows

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1 percent of the total row count.
_MAX_TRACKED_VALUES = 4096
MIN_HEAVY_HITTER_SHARE = 0.004


def _key_hash(key_cols: Sequence[str]) -> Column:
    # Spark's hash skips nulls, so without null flags (null, 'a') would collide with ('a', null).
    return F.xxhash64(*key_cols, *map(F.isnull, key_cols))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count`` and a ``distinct_estimate`` per column."""

    def profile_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return aggregate_to_rows(df, [profile_column(name) for name in columns])


def estimate_key_growth(
    df: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return each day's ``row_count`` and daily, rolling 7-day and cumulative distinct key estimates.

    Rows are aggregated into one HLL sketch per day, so the windows only merge small sketches.
    """
    date_window = Window.orderBy(F.unix_date(date_col))

    def estimate_distinct_keys(range_start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(range_start, 0))
        )

    return (
        df.groupBy(date_col)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(_key_hash(key_cols), _HLL_BITS).alias("sketch"),
        )
        .select(
            date_col,
            "row_count",
            F.hll_sketch_estimate("sketch").alias("day_keys"),
            estimate_distinct_keys(-6).alias("week_keys"),
            estimate_distinct_keys(Window.unboundedPreceding).alias("total_keys"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's non-null values that account for at least ``share`` of all rows.

    Values down to 75% of that share are also returned, to allow for the sketch's estimation error.
    """
    if share < MIN_HEAVY_HITTER_SHARE:
        raise ValueError(
            f"shares under {MIN_HEAVY_HITTER_SHARE} are within the sketch's error"
        )
    cutoff = 0.75 * share
    k = F.lit(int(1 / cutoff) + 1)
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.call_function(
                "approx_top_k",
                F.col(name).cast("string"),
                k,
                F.lit(_MAX_TRACKED_VALUES),
            ).alias("top"),
            F.count("*").alias("total_rows"),
        )
        for name in columns
    ]
    return (
        aggregate_to_rows(df, top_k_exprs)
        .select(
            "field_name",
            F.inline("top").alias("field_value", "row_estimate"),
            "total_rows",
        )
        .filter(
            F.isnotnull("field_value")
            & (F.col("row_estimate") >= cutoff * F.col("total_rows"))
        )
    )
