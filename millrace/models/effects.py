"""Additive models over categorical factors, fitted by boosting.

A row's score is an intercept plus one effect per factor, where a factor is a group of columns.
Factors are fitted sequentially, each with a single aggregation over the residuals of the previous
ones. Effects are stored as tables rather than a coefficient vector, which supports high-cardinality
factors such as customer ID. Unseen levels contribute zero, and null is treated as its own level.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import columns_except
from millrace.operators.joins import skew_safe_join
from millrace.operators.skew import with_unit_weight
from millrace.storage.folder import Folder

SCORE_COLUMN = "score"
_EFFECT_COLUMN = "_effect"
_METADATA_FILE = "model.json"
_MEDIAN_ACCURACY = 1000

Correction = Callable[[Column], Column]
"""Maps the current score column to an aggregate expression for a group's score adjustment."""


def log_odds_to_probability(score: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-score))


def log_odds_correction(label: Column, penalty: float = 2.0) -> Correction:
    """Return a Newton step on the logistic loss. ``penalty`` shrinks small groups' effects toward zero."""

    def newton_step(score: Column) -> Column:
        probability = log_odds_to_probability(score)
        return F.sum(label.cast("int") - probability) / (
            F.sum(probability * (1 - probability)) + penalty
        )

    return newton_step


def median_correction(target: Column) -> Correction:
    """Return a correction based on the median residual, which is robust to outliers."""
    return lambda score: F.percentile_approx(target - score, 0.5, _MEDIAN_ACCURACY)


@dataclass(frozen=True)
class EffectModel:
    """An additive model: an intercept plus one table per factor that maps its levels to effects."""

    intercept: float
    effects: Sequence[DataFrame] = ()

    @classmethod
    def load(cls, folder: Folder) -> "EffectModel":
        """Load a model saved by ``train_effects``."""
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        effects = [
            _read_effects(folder, index, StructType.fromJson(schema))
            for index, schema in enumerate(metadata["effects"])
        ]
        return cls(metadata["intercept"], effects)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. ``df`` must contain all factor columns and should be materialized."""
        scored_df = df.withColumn(SCORE_COLUMN, F.lit(self.intercept))
        for effects_df in self.effects:
            scored_df = _add_effects(scored_df, effects_df, df)
        return scored_df


def train_effects(
    df: DataFrame,
    factors: Sequence[Sequence[str]],
    correction: Correction,
    folder: Folder,
) -> None:
    """Fit the factors in order, which should be coarse to fine, and save the model to a new folder.

    ``df`` is scanned once per factor, so it should be cached or materialized.
    """
    intercept = df.agg(correction(F.lit(0.0))).first()[0] or 0.0
    scored_df = EffectModel(intercept).score(df)
    effects = []
    for index, factor_cols in enumerate(factors):
        if effects:
            scored_df = _add_effects(scored_df, effects[-1], df)
        fitted_df = scored_df.groupBy(*factor_cols).agg(
            correction(F.col(SCORE_COLUMN)).alias(_EFFECT_COLUMN)
        )
        fitted_df.write.parquet((folder / f"effects_{index}").path)
        effects.append(_read_effects(folder, index, fitted_df.schema))
    schemas = [effects_df.schema.jsonValue() for effects_df in effects]
    folder.publish_text(
        _METADATA_FILE, json.dumps({"intercept": intercept, "effects": schemas})
    )


def _read_effects(folder: Folder, index: int, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet((folder / f"effects_{index}").path)


def _add_effects(
    scored_df: DataFrame, effects_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    join_keys = columns_except(effects_df, _EFFECT_COLUMN)
    joined_df = skew_safe_join(
        scored_df,
        effects_df,
        join_keys,
        nulls_match=True,
        counts=with_unit_weight(source_df),
    )
    return joined_df.withColumn(
        SCORE_COLUMN, F.col(SCORE_COLUMN) + F.coalesce(_EFFECT_COLUMN, F.lit(0.0))
    ).drop(_EFFECT_COLUMN)
