"""Portfolio column definitions and selection of the latest update per key."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.predicates import all_not_null
from millrace.functions.times import timestamp_literal
from millrace.operators.dedup import latest_per_key

KEY = ("customer_id", "material_code", "vendor_id")
TERM_COLUMNS = (
    "is_eligible",
    "eligibility_reason",
    "price",
    "currency",
    "discount_percentage",
    "tax_rate",
)
DATA_COLUMNS = (*KEY, *TERM_COLUMNS, "last_updated")
UPDATE_ORDER = ("last_updated", "update_id")


def get_current_rows(feed: DataFrame, *terms: str) -> DataFrame:
    """Return the latest update per non-null key, with its timestamp, ID and ``terms`` columns."""
    valid_df = feed.filter(all_not_null(KEY)).select(*KEY, *UPDATE_ORDER, *terms)
    return latest_per_key(valid_df, KEY, UPDATE_ORDER)


def with_received_day(feed: DataFrame) -> DataFrame:
    """Add ``received_day``, the date on which the update arrived."""
    return feed.withColumn("received_day", F.col("received_at").cast("date"))


def with_update_day(feed: DataFrame) -> DataFrame:
    """Add ``update_day``, the date on which the row changed in the source system."""
    return feed.withColumn("update_day", F.col("last_updated").cast("date"))


def split_into_deliveries(feed: DataFrame, *cutoffs: str) -> list[DataFrame]:
    """Split the feed on ``received_at`` at ascending cutoffs. Each row is in exactly one batch."""
    cutoff_conditions = [
        F.col("received_at") < timestamp_literal(cutoff) for cutoff in cutoffs
    ]
    intervals = pairwise([F.lit(False), *cutoff_conditions, F.lit(True)])
    return [
        feed.filter(~before_start & before_end)
        for before_start, before_end in intervals
    ]
