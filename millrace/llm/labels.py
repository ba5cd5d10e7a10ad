"""Helpers for classifier labels: DataFrames with a ``doc_id`` and a binary (0 or 1) ``label``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate for the evaluation holdout: one fifth of the ids, plus null ids."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per id, dropping null ids and invalid labels. Conflicts resolve to 1."""
    label = F.col("label").cast("int")
    valid_df = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))
