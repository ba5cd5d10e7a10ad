"""Scanning for secrets. Every key, token and password here is made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from millrace.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from tests.llm.corpora import make_corpus_df

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBean2",
    "state-of-the-art-language-models",
    "usr/local/share/applications",
    "MAX_CONNECTION_RETRY_COUNT_2",
    "abcdefghijklmnop0123456789",
    "a1a1a1a1a1a1a1a1a1a1",
    "2024-01-15-2024-02-15",
    "-" * 40,
]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_tokens(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def compute_p_values(spark, tokens):
    token_col = F.col("text")
    p_values_df = make_corpus_df(spark, enumerate(tokens)).select(
        "doc_id", randomness_p_value(token_col, infer_encoding(token_col))
    )
    return np.array([p_value for _, p_value in sorted(p_values_df.collect())])


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_p_values_of_random_tokens_are_uniformly_distributed(spark, encoding):
    p_values = compute_p_values(spark, random_tokens(ENCODINGS[encoding], 48, 1000))
    for alpha in (0.05, 0.25, 0.5):
        assert np.mean(p_values <= alpha) == pytest.approx(alpha, abs=0.02 + alpha / 8)
