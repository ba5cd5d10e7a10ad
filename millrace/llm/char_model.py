"""A character-level 4-gram language model of the words in a corpus.

The alphabet has 32 symbols: the word boundary, the letters a to z, and five buckets shared by all
other letters. The model is therefore a small fixed-size table, regardless of corpus size.
"""

from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import iter_slices
from millrace.llm.text import valid_utf8_text

ORDER = 4
NUM_SYMBOLS = 32
BOUNDARY_SYMBOL = 0
NUM_CONTEXTS = NUM_SYMBOLS ** (ORDER - 1)
_FIRST_SHARED_SYMBOL = 1 + len(ascii_lowercase)
# Cap the per-character cost (in nats) so that one rare letter cannot dominate a word's score.
_MAX_COST = 16.0


def build_symbol_table() -> np.ndarray:
    """Map each lowercase code point below 65,536 to its symbol. The last entry is a boundary."""
    codes = np.arange(1 << 16, dtype=np.uint32)
    buckets = _FIRST_SHARED_SYMBOL + codes % (NUM_SYMBOLS - _FIRST_SHARED_SYMBOL)
    table = np.where(
        np.char.isalpha(codes.view("U1")), buckets, BOUNDARY_SYMBOL
    ).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, _FIRST_SHARED_SYMBOL)
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def encode_ngrams(columns: list[np.ndarray]) -> np.ndarray:
    """Encode n-grams, given as columns of symbols with the last symbol first, as integer ids.

    The context is truncated at a word boundary.
    """
    ngram_ids = columns[0].astype(np.int32)
    in_word = np.ones(len(ngram_ids), bool)
    for lag, symbols in enumerate(columns[1:], 1):
        in_word &= symbols != BOUNDARY_SYMBOL
        ngram_ids += (symbols * in_word).astype(np.int32) * NUM_SYMBOLS**lag
    return ngram_ids


def fit_character_costs(docs: DataFrame) -> np.ndarray:
    """Count the corpus's n-grams and return their negative log probabilities, indexed by id.

    Uses Witten-Bell (1991) interpolation across orders. An empty corpus yields uniform costs.
    """
    ngram_counts = (
        docs.select(valid_utf8_text().alias("text"))
        .mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(NUM_SYMBOLS**ORDER)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    # Consecutive boundaries collapse into one, so repeats are not counted and have zero cost.
    counts[BOUNDARY_SYMBOL] = 0
    probs = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS)
    for order in range(1, ORDER + 1):
        observed = counts.reshape(-1, NUM_SYMBOLS ** (order - 1), NUM_SYMBOLS).sum(
            axis=0
        )
        backoff = np.tile(probs, (len(observed) // len(probs), 1))
        num_types = np.maximum(np.count_nonzero(observed, axis=1, keepdims=True), 1)
        probs = (observed + num_types * backoff) / (
            observed.sum(axis=1, keepdims=True) + num_types
        )
    costs = np.minimum(-np.log(probs.ravel()), _MAX_COST).astype(np.float32)
    costs[BOUNDARY_SYMBOL] = 0
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    counts = np.zeros(NUM_SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            padded = " ".join([" " * ORDER, *texts.to_pylist(), ""]).lower()
            symbols = symbol_table.take(to_code_points(padded), mode="clip")
            columns = [
                symbols[ORDER - lag : len(symbols) - lag] for lag in range(ORDER)
            ]
            np.add.at(counts, encode_ngrams(columns), 1)
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ids, "count": counts[observed_ids]})
