"""Tests for exact deduplication using polynomial fingerprints."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.exact_dedup import ExactDeduplicator, PolynomialHash
from millrace.llm.queries import exact_copies
from millrace.llm.sql import EXACT_COPIES_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, row_multiset, run_sql


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, EXACT_COPIES_SQL)
    assert_same_rows(exact_copies(spark, corpus_dir).toArrow(), expected)


@given(st.lists(st.binary(max_size=40), max_size=6))
def test_shifted_chunk_terms_sum_to_hash_of_full_input(chunks):
    hasher, data, total = PolynomialHash(base=2**60 + 12345), b"", 0
    for chunk in chunks:
        total += hasher.term(chunk, len(data), hasher.power_limbs(40))
        data += chunk
    expected = sum(byte * hasher.base**position for position, byte in enumerate(data))
    assert total % hasher.modulus == expected % hasher.modulus


def test_fingerprints_are_independent_of_chunk_size(spark):
    docs_df = make_corpus_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(50, "a repeated row of some length")] * 3],
    )
    assert row_multiset(
        ExactDeduplicator(chunk_bytes=5).group(docs_df)
    ) == row_multiset(ExactDeduplicator().group(docs_df))


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark, either_size):
    rng = random.Random(6)
    rows = [
        (doc_id, "same start " + "".join(rng.choices("abAB", k=7)))
        for doc_id in range(200)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (doc_id, max(group), len(group))
        for group in ids_by_text.values()
        for doc_id in group
    ]
    groups_df = ExactDeduplicator(chunk_bytes=8, modulus=257).group(
        make_corpus_df(spark, rows)
    )
    assert row_multiset(
        groups_df.select("doc_id", "keep_id", "group_size")
    ) == row_multiset(expected)


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark, either_size):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    deduped_df = ExactDeduplicator().drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [(2, "A"), (None, "b"), (2, "c"), (4, "")]
    )
