"""Tests for the kernel quality classifier, including that it never trains on held-out labels."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.frames import create_small_frame
from millrace.llm.quality_model import (
    STATISTICS,
    FourierFeatures,
    QualityTrainer,
    fit_isotonic_curve,
)
from millrace.llm.queries import quality_scores
from millrace.llm.tables import read_training_labels
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import row_multiset


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 5000))
    )(points)
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2**2))
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).max() < 0.05


def test_distributed_fit_matches_local_least_squares(spark):
    statistics = np.random.default_rng(1).normal(size=(300, len(STATISTICS)))
    labels = (np.abs(statistics[:, 0]) < 0.7).astype(int)
    rows = zip(statistics.tolist(), labels.tolist(), strict=True)
    train_df = create_small_frame(
        spark, rows, "statistics array<double>, label int"
    ).repartition(5)
    model = QualityTrainer(frequencies=16, ridge=0.25).fit(train_df)
    design_matrix = np.vstack([model.features(statistics), 0.5 * np.eye(33)])
    expected = np.linalg.lstsq(design_matrix, np.append(labels, np.zeros(33)))[0]
    assert model.weights == pytest.approx(expected, abs=1e-8)


@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_calibration_matches_isotonic_regression_min_max_formula(labels):
    knots, levels = fit_isotonic_curve(
        [(i, label, 1) for i, label in enumerate(labels)]
    )
    for knot, level in zip(knots.astype(int), levels, strict=True):
        ends = range(knot + 1, len(labels) + 1)
        expected = max(
            min(np.mean(labels[start:end]) for end in ends) for start in range(knot + 1)
        )
        assert level == pytest.approx(expected)


def test_scores_every_document_and_reads_only_training_labels(spark, corpus_dir):
    scores = quality_scores(spark, corpus_dir).collect()
    doc_ids = [doc_id for (doc_id,) in table_rows(corpus_dir, "documents", "doc_id")]
    assert row_multiset([row[:2] for row in scores]) == row_multiset(
        [(doc_id, is_held_out(doc_id)) for doc_id in doc_ids]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    labels = table_rows(corpus_dir, "labels", "doc_id", "quality")
    training_labels = [label for label in labels if not is_held_out(label[0])]
    assert row_multiset(
        read_training_labels(spark, corpus_dir, "quality")
    ) == row_multiset(training_labels)


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, sample_dir):
    label_by_id = dict(table_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_rows = quality_scores(spark, sample_dir).filter("held_out").collect()
    labeled_rows = [row for row in held_out_rows if row.doc_id in label_by_id]
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in labeled_rows])
        >= 0.97
    )
    assert (
        np.mean([(row.score - label_by_id[row.doc_id]) ** 2 for row in labeled_rows])
        <= 0.02
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (None, 0), (2, None)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, "x"),
        (2, None),
    ]
    scores_df = QualityTrainer().score_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        create_small_frame(spark, labels, "doc_id long, label int"),
    )
    assert row_multiset(scores_df) == row_multiset(
        [(doc_id, score) for doc_id, _ in rows]
    )
