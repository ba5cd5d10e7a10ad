"""Low-cost approximate profiling of the feed, for defining its contract and sizing its loads."""

from pyspark.sql import DataFrame, SparkSession

from millrace.datasets import read_dataset
from millrace.plans.portfolio.current import DATA_COLUMNS, KEY, with_received_day
from millrace.quality.profile import (
    find_heavy_hitters,
    estimate_key_growth,
    profile_columns,
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each data column."""
    return profile_columns(
        read_dataset(spark, data_dir, "portfolio_feed"), DATA_COLUMNS
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys received per day, per trailing week and in total."""
    feed = with_received_day(read_dataset(spark, data_dir, "portfolio_feed"))
    return estimate_key_growth(feed, KEY, "received_day")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: values in at least 1% of rows, enough to skew a merge or a data store."""
    return find_heavy_hitters(
        read_dataset(spark, data_dir, "portfolio_feed"), KEY, share=0.01
    )
