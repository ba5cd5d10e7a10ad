"""Document keys, and helpers for joining per-document decisions back to the corpus.

Operators that compare documents work on narrow rows without the text. These rows identify a
document by ``KEY``: its id and a hash of its text. Ids may therefore be null or shared by different
texts, and rows that match on both columns are duplicates of a single document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import columns_except, can_broadcast
from millrace.llm.text import text_or_empty
from millrace.operators.joins import skew_safe_join
from millrace.operators.skew import build_hot_key_predicate, with_unit_weight

KEY = ("doc_id", "text_hash")
_BLOOM_FILTER_WORDS = 1 << 21


def text_hash(column_name: str = "text") -> Column:
    """Return the ``text_hash`` column of the document key."""
    return F.xxhash64(text_or_empty(column_name)).alias("text_hash")


def join_decisions(
    df: DataFrame,
    decisions: DataFrame,
    how: str,
    keys: Sequence[str] = KEY,
    chosen_from: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join narrow ``decisions``, one per key, to rows that may contain long texts.

    Decisions that pass the size check are broadcast, which avoids shuffling the texts. Otherwise a
    shuffled hash join is used, so the texts are shuffled once and never sorted.

    Hot keys, such as many copies of a document with a null id, are salted. The initial skew check
    reads only the id, which is the first join key. If ``df`` is an expensive selection, pass its
    source DataFrame as ``chosen_from`` to read the ids from there instead.
    """
    if can_broadcast(decisions):
        build_side = F.broadcast(decisions)
    else:
        build_side = decisions.hint("shuffle_hash")
        source_df = chosen_from or df
        if (has_hot_id := build_hot_key_predicate(source_df, keys[:1])) is not None:
            key_weights = with_unit_weight(source_df.filter(has_hot_id).select(*keys))
            return skew_safe_join(
                df, build_side, keys, how, nulls_match=True, counts=key_weights
            )
    join_condition = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"decisions.{key}")) for key in keys
    ]
    decision_columns = [] if how == "left_semi" else columns_except(decisions, *keys)
    joined_df = df.alias("rows").join(
        build_side.alias("decisions"), join_condition, how
    )
    return joined_df.select(
        "rows.*", *(f"decisions.{name}" for name in decision_columns)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus any Bloom filter false positives.

    This avoids shuffling most texts when few keys match. The filter has a fixed size, so it can
    always be broadcast; with hundreds of millions of keys it saturates and stops filtering.
    """
    key_hash = F.xxhash64(*KEY)
    word = (F.shiftrightunsigned(key_hash, 6) % _BLOOM_FILTER_WORDS).alias(
        "filter_word"
    )
    bit = F.lit([1 << shift for shift in range(63)] + [-(1 << 63)])[
        F.pmod(key_hash, F.lit(64))
    ]
    bloom_filter = keys_df.groupBy(word).agg(F.bit_or(bit).alias("filter_bits"))
    probed_df = df.select("*", word).join(F.broadcast(bloom_filter), "filter_word")
    return probed_df.filter(F.col("filter_bits").bitwiseAND(bit) != 0).select(
        df.columns
    )


def wrap_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest each row in a ``document`` struct next to its key to avoid column name collisions."""
    return docs.select(
        "doc_id", text_hash(), *extra_columns, F.struct("*").alias("document")
    )


def unwrap_documents(
    df: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``document`` struct, adding or replacing the columns in ``updates``."""
    document = F.col("document")
    for name, value in (updates or {}).items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row for each document marked ``kept`` in ``decisions``."""
    kept_df = decisions.filter("kept")
    unique_df, duplicates_df = (
        join_decisions(
            wrap_documents(docs), kept_df.filter(condition).select(*KEY), "left_semi"
        )
        for condition in ("repeats = 1", "repeats > 1")
    )
    canonical = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
        "document"
    )
    return unwrap_documents(
        unique_df.unionByName(duplicates_df.groupBy(*KEY).agg(canonical))
    )
