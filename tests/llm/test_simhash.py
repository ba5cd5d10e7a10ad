"""Tests for SimHash clustering against bitwise and brute-force reference implementations."""

import random
from itertools import combinations

import pytest
import xxhash

from millrace.frames import create_small_frame
from millrace.llm.covering import build_covering_masks, build_hamming_edges
from millrace.llm.queries import near_copy_components
from millrace.llm.simhash import SimHashDeduplicator, simhash
from millrace.storage.scratch import temporary_folder
from tests.llm.corpora import (
    make_corpus_df,
    ascii_lower,
    generate_text,
    table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def test_components_match_brute_force_reference(spark, corpus_dir):
    documents = table_rows(corpus_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in fingerprints
    ]
    assert row_multiset(near_copy_components(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_simhash_accumulates_bit_counts_across_chunks_of_long_text():
    text = generate_text(1, 70_000)
    assert simhash(text.encode(), 3, 42) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_all_bit_differences_at_every_depth(radius):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = build_covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for diff_bits in map(sum, combinations(free_bits, radius)):
            assert any(mask & diff_bits == 0 for mask in masks)
        fixed_mask = masks[-1]


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 512), (2, 8), (3, 32)])
def test_oversized_buckets_preserve_connected_components(
    spark, as_if_huge, radius, max_bucket
):
    rng, fingerprints = random.Random(radius), set()
    for centre in (0, rng.getrandbits(64)):
        for num_flips in rng.choices(range(6), k=200):
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
                - 2**63
            )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    with temporary_folder(spark) as folder:
        df = create_small_frame(spark, zip(fingerprints), "fingerprint long")
        edges = build_hamming_edges(df, radius, max_bucket, folder).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark, either_size):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        *[(3, text + " end")] * 2,
        (None, text),
        (None, other_text),
        (3, None),
        (9, " "),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    deduplicated_df = SimHashDeduplicator().drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [rows[1], (None, other_text), (3, None)]
    )
