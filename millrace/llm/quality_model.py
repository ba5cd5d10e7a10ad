"""A quality classifier using kernel ridge regression on document statistics, with calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel. The normal
equations in that feature space are sums over rows, so each partition computes partial sums and
training scales to any number of labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import iter_utf8_bytes
from millrace.llm.labels import deduplicate_labels
from millrace.llm.profile import TextProfile
from millrace.llm.text import valid_utf8_text
from millrace.storage.scratch import materialize, materialize_temporarily

# The ``TextProfile`` attributes used as kernel inputs, each transformed by log(1 + value).
STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "digits_per_word",
    "sentence_ends_per_word",
    "capital_share",
    "stutter_share",
    "top_word_share",
    "distinct_word_share",
    "dup_line_share",
)
_ROWS_PER_STEP = 2048
_BINS_PER_UNIT = 500
# Prevent noise in a near-constant statistic, or a single outlier, from dominating the distance.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features: a cosine and a sine per frequency, plus an intercept term."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.mean) / self.deviation
        angles = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])

    def in_steps(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, feature matrix) pairs for a statistics column in bounded chunks."""
        matrix = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.mean))
        )
        for start in range(0, max(len(matrix), 1), _ROWS_PER_STEP):
            row_slice = slice(start, start + _ROWS_PER_STEP)
            yield row_slice, self(matrix[row_slice])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the output of ``document_statistics``."""

        @F.arrow_udf("double")
        def quality_scores(batch: pa.Array) -> pa.Array:
            ridge_scores = np.concatenate(
                [z @ self.weights for _, z in self.features.in_steps(batch)]
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return quality_scores(statistics)


@dataclass(frozen=True)
class QualityTrainer:
    """Trains a ``QualityModel``. ``bandwidth`` is the kernel width in standard deviations."""

    frequencies: int = 128
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0

    def score_documents(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Fit on ``labels`` and return ``doc_id`` and a ``score`` from 0 to 1 for each input row.

        Texts are read once and never shuffled. Scores depend only on the text: identical texts get
        the same score, and a null text is scored as an empty string. Rows with a null id are
        scored but cannot be labelled, and each duplicate row counts as a separate training example.
        """
        doc_statistics = materialize(
            docs.select("doc_id", document_statistics(valid_utf8_text()))
        )
        model = self.fit(doc_statistics.join(deduplicate_labels(labels), "doc_id"))
        return doc_statistics.select(
            "doc_id", model.score(F.col("statistics")).alias("score")
        )

    def fit(self, examples: DataFrame) -> QualityModel:
        """Fit on (``statistics``, ``label``) rows. With no examples, every document scores 0.5.

        The calibration curve is fitted to leave-one-out scores, which have a closed form for ridge
        regression. Every example is therefore used for both training and calibration without
        leaking its label into its own score.
        """
        with materialize_temporarily(
            examples.select("statistics", F.col("label").cast("double"))
        ) as train_df:
            features = self._draw_features(train_df)
            gram, moments = _compute_normal_equations(train_df, features)
            # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that forked the JVM.
            inverse = np.linalg.pinv(
                gram + self.ridge * np.eye(features.width), hermitian=True
            )
            weights = inverse @ moments
            bins = _compute_leave_one_out_bins(train_df, features, inverse, weights)
        return QualityModel(
            features, weights, *fit_isotonic_curve(bins or [(0.0, 0.5, 1)])
        )

    def _draw_features(self, train_df: DataFrame) -> FourierFeatures:
        columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        mean, stddev = train_df.agg(
            F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
            F.array(
                *(F.greatest(F.stddev_pop(c), F.lit(_MIN_STDDEV)) for c in columns)
            ),
        ).first()
        shape = (len(STATISTICS), self.frequencies)
        frequencies = np.random.default_rng(self.seed).normal(
            0, 1 / self.bandwidth, shape
        )
        return FourierFeatures(np.array(mean), np.array(stddev), frequencies)


def document_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` of a non-null text as an array column named ``statistics``."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        profiles = map(TextProfile, iter_utf8_bytes(texts))
        values = np.log1p(
            [getattr(profile, name) for profile in profiles for name in STATISTICS]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values
        )

    return compute_statistics(text).alias("statistics")


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return the curve's knots and probabilities.

    ``bins`` holds (score sum, label sum, count) tuples sorted by score.
    """
    blocks: list[np.ndarray] = []
    for block in np.array(bins, dtype=float):
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, label_sums, counts = np.transpose(blocks)
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y, reducing partial sums by matrix row so only one matrix is collected."""
    schema = "place long, sums array<double>"
    totals_df = (
        train_df.mapInArrow(partial(_compute_partition_sums, features=features), schema)
        .groupBy("place")
        .applyInArrow(_sum_rows, schema)
    )
    equations = np.zeros((features.width, features.width + 1))
    for row_index, sums in totals_df.collect():
        equations[row_index] = sums
    return equations[:, :-1], equations[:, -1]


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((features.width, features.width + 1))
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_slice, z in features.in_steps(batch["statistics"]):
            sums += z.T @ np.column_stack([z, labels[row_slice]])
    if sums.any():
        yield pa.record_batch({"place": np.arange(features.width), "sums": list(sums)})


def _sum_rows(partial_sums: pa.Table) -> pa.Table:
    values = partial_sums["sums"].combine_chunks().flatten().to_numpy()
    total = values.reshape(partial_sums.num_rows, -1).sum(axis=0)
    return pa.table({"place": partial_sums["place"][:1], "sums": [total]})


def _compute_leave_one_out_bins(
    train_df: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    @F.arrow_udf("double")
    def leave_one_out_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        scores = []
        for row_slice, z in features.in_steps(statistics):
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            scores.append(
                (z @ weights - leverage * labels.to_numpy()[row_slice]) / (1 - leverage)
            )
        return pa.array(np.clip(np.concatenate(scores), -1.0, 2.0))

    bins = (
        train_df.select(
            leave_one_out_scores("statistics", "label").alias("score"), "label"
        )
        .groupBy(F.floor(F.col("score") * _BINS_PER_UNIT))
        .agg(F.sum("score"), F.sum("label"), F.count("*"))
    )
    return [row[1:] for row in sorted(bins.collect())]
