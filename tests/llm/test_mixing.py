"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from millrace.frames import create_small_frame
from millrace.llm.mixing import SourceMixer
from millrace.llm.queries import source_mix
from millrace.session import override_settings
from tests.llm.corpora import table_rows, with_conflicting_columns, split_words
from tests.support import LARGE_SCALE_SETTINGS, row_multiset, physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixing_targets(sizes, weights):
    """Compute per-source targets by iteratively capping them and redistributing the excess."""
    targets, uncapped = {}, set(sizes)
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            s: Fraction(remaining * weights[s], sum(map(weights.get, uncapped)))
            for s in uncapped
        }
        over_cap = {source for source in uncapped if shares[source] > 3 * sizes[source]}
        if not over_cap:
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def test_targets_match_reference_and_are_met_within_tolerance(spark, corpus_dir):
    documents = table_rows(corpus_dir, "documents", "doc_id", "text", "source")
    sizes_by_source = defaultdict(list)
    for _, text, source in documents:
        sizes_by_source[source].append(len(split_words(text)))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes_by_source.items()}
    sorted_sources = sorted(
        sizes_by_source, key=lambda source: (source is None, source)
    )
    targets = reference_mixing_targets(
        totals, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )

    mix_df = source_mix(spark, corpus_dir)
    assert "Python" not in physical_plan(mix_df)
    rows, sampled_words = mix_df.collect(), Counter()
    expected = [
        (doc_id, len(split_words(text)), totals[source])
        for doc_id, text, source in documents
    ]
    assert row_multiset([row[:3] for row in rows]) == row_multiset(expected)
    for row in rows:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert abs(row.copies * row.source_size - row.target) <= row.source_size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[s] - targets[s]) <= 0.6 * max(sizes_by_source[s])
        for s in sizes_by_source
    )


@pytest.fixture(scope="module")
def many_docs(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            "w " * int(rng.lognormvariate(3, 1)),
            "hot" if i % 4 else "rare",
            float(i % 3 == 0),
        )
        for i in range(6000)
    ]
    return create_small_frame(spark, rows, f"{DOCS_SCHEMA}, liked double")


def test_sampling_rate_follows_document_preference(spark, many_docs):
    weights_df = create_small_frame(
        spark, [("hot", 3.0), ("rare", 5.0)], WEIGHTS_SCHEMA
    )
    plan_df = SourceMixer(preference="liked").plan(many_docs, weights_df)
    hot_rows = plan_df.filter("source = 'hot' and size > 0").collect()
    assert sum(row.size * row.copies for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=0.005
    )
    fraction = hot_rows[0].target / hot_rows[0].source_size
    for preference in (0, 1):
        mean_copies = np.mean(
            [row.copies for row in hot_rows if (row.doc_id % 3 == 0) == preference]
        )
        expected = fraction + fraction * (1 - fraction) * (preference - 1 / 3)
        assert mean_copies == pytest.approx(expected, abs=0.03)


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_docs):
    weights_df = create_small_frame(
        spark, [("hot", 1.0), ("rare", 1.0)], WEIGHTS_SCHEMA
    )
    baseline = row_multiset(SourceMixer().plan(many_docs, weights_df))
    with override_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert (
            row_multiset(SourceMixer().plan(many_docs.repartition(5), weights_df))
            == baseline
        )
    assert row_multiset(SourceMixer(seed=1).plan(many_docs, weights_df)) != baseline


def test_mix_upsamples_whole_rows_up_to_cap(spark):
    small_source_rows = [
        (None, "a b", None),
        (1, "c", None),
        (1, "c", None),
        (2, None, None),
    ]
    rows = [*small_source_rows, (3, "w " * 100, "unweighted"), (4, "w " * 100, "zero")]
    docs_df = with_conflicting_columns(create_small_frame(spark, rows, DOCS_SCHEMA))
    mixed_df = SourceMixer().mix(
        docs_df, create_small_frame(spark, [(None, 0.1), ("zero", 0.0)], WEIGHTS_SCHEMA)
    )
    assert mixed_df.columns == docs_df.columns
    assert row_multiset(mixed_df.select("doc_id", "text", "source")) == row_multiset(
        small_source_rows * 3
    )
