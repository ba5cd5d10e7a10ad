"""Tests for tokenization and sequence packing against full-text encoding and a naive best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.best_fit import BinPackingPolicy, best_fit_decreasing
from millrace.llm.packing import assemble_sequences, pack_documents
from millrace.llm.queries import TOKENIZER_FILE, packed_pieces
from millrace.llm.token_ids import TextEncoder, pack_token_ids, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    table_rows,
    with_conflicting_columns,
)
from tests.support import row_multiset

FRAGMENTS = [
    *"aZJIé'.,!)\"<|>7 \n\x1c\x85\xa0̌̇Σ中😀",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition)


def checked_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=1000, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert encoder.by_word
    assert encoder.encode(text.encode()) == pack_token_ids(ids_of(text))


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    text = "Two  words\n"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TextEncoder(tokenizer_json).encode(text.encode()) == pack_token_ids(expected)


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_linear_search(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in expected if load + size <= 20]
        if candidate_loads:
            expected[expected.index(max(candidate_loads))] += size
        else:
            expected.append(size)
    _, offsets, bin_loads = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(bin_loads[offsets == 0]) == sorted(expected)


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, corpus_dir, ids_of
):
    expected = []
    for doc_id, text in table_rows(corpus_dir, "documents", "doc_id", "text"):
        token_ids = [*ids_of(text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = np.array(token_ids[start : start + 2048], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert row_multiset([piece[:5] for piece in pieces]) == row_multiset(expected)
    lengths = checked_sequence_lengths(pieces)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= 1.02 * sum(lengths) / 2048 + 1


def test_tree_merge_combines_underfull_bins_across_partitions(
    spark, definition, either_size
):
    rng = random.Random(4)
    docs_df = make_corpus_df(
        spark, [(i, "a " * rng.randrange(6)) for i in range(300)]
    ).coalesce(3)
    # With a one-token window, every document starts in its own bin.
    policy = BinPackingPolicy(capacity=64, window_tokens=1, group_bins=8, fan_in=4)
    lengths = checked_sequence_lengths(
        pack_documents(docs_df, definition, policy=policy).collect()
    )
    assert sum(lengths) == sum(len(row.text) // 2 + 1 for row in docs_df.collect())
    assert max(lengths) <= 64
    assert len(lengths) <= 1.35 * sum(lengths) / 64


def test_sequences_round_trip_all_rows_including_duplicate_and_null_ids(
    spark, definition, ids_of
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one"), (4, "other")]
    pieces_df = pack_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)), definition, end_id=9
    )
    actual = []
    for sequence in assemble_sequences(pieces_df).collect():
        segments = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, *token_ids)
            for doc_id, token_ids in zip(sequence.doc_ids, segments, strict=True)
        ]
    assert row_multiset(actual) == row_multiset(
        [(doc_id, *ids_of(text), 9) for doc_id, text in rows]
    )
