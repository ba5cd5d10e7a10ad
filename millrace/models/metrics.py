"""Metrics for evaluating models on held-out data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PROBABILITY_BINS = 10_000


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Compute the ROC AUC, or return ``None`` unless both classes are present.

    Probabilities are aggregated into narrow bins, so only the bins need to be sorted.
    """
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    bins_df = df.groupBy(
        F.floor(F.col(probability_col) * _PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(F.col(label_col)).cast("double").alias("yes"),
        F.count_if(~F.col(label_col)).cast("double").alias("no"),
    )
    auc = F.try_divide(
        F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
    )
    return bins_df.withColumn("outranked", negatives_below).agg(auc).first()[0]


def median_log_error(predicted: Column, actual: Column) -> Column:
    """Return the median of ``|ln(predicted / actual)|`` over rows where ``actual`` is positive."""
    error = F.abs(F.log(predicted) - F.log(actual))
    return F.percentile_approx(F.when(actual > 0, error), 0.5)
