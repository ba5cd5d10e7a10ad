"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes ``s`` is ``sum(s[i] * base**i)`` modulo a prime. It follows that
``hash(a + b) = hash(a) + base**len(a) * hash(b)``, so chunks can be hashed independently, shifted
by their offset and summed in any order.
"""

import random
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.llm.batches import iter_utf8_bytes
from millrace.llm.corpus import (
    KEY,
    join_decisions,
    filter_kept_documents,
    bloom_prefilter,
    text_hash,
)
from millrace.llm.groups import TwoPhaseAggregate, with_group_totals
from millrace.llm.text import ascii_lower, evaluate_once, text_or_empty
from millrace.operators.joins import skew_safe_join
from millrace.storage.scratch import materialize

MERSENNE_PRIME = 2**61 - 1
_LIMB_BITS = 31
# A byte times a limb fits in 39 bits, so this many products can be summed without int64 overflow.
_MAX_CHUNK_BYTES = 1 << 24
_FINGERPRINT_KEY = ("size", "fingerprint")


@dataclass(frozen=True)
class PolynomialHash:
    """A polynomial hash function with a fixed base and modulus."""

    base: int
    modulus: int = MERSENNE_PRIME

    def power_limbs(self, length: int) -> np.ndarray:
        """Return the first ``length`` powers of the base as two rows: low limbs and high limbs."""
        factors = repeat(self.base, length - 1)
        powers = accumulate(
            factors, lambda power, base: power * base % self.modulus, initial=1
        )
        high, low = np.divmod(np.fromiter(powers, np.int64), 1 << _LIMB_BITS)
        return np.stack([low, high])

    def term(self, chunk: bytes, offset: int, power_limbs: np.ndarray) -> int:
        """Return the contribution of the chunk at ``offset`` to its text's fingerprint."""
        low, high = (
            power_limbs[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return (
            ((high << _LIMB_BITS) + low)
            * pow(self.base, offset, self.modulus)
            % self.modulus
        )


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds documents whose texts are identical after ``normalize``.

    Texts longer than ``chunk_bytes`` are hashed and compared in chunks distributed across the
    cluster. ``modulus`` must be a prime of at most 61 bits, greater than both 255 and the length
    of the longest text.
    """

    normalize: Callable[[Column], Column] = ascii_lower
    chunk_bytes: int = 1 << 16
    modulus: int = MERSENNE_PRIME

    def __post_init__(self):
        if not 0 < self.chunk_bytes <= _MAX_CHUNK_BYTES:
            raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")

    def group(
        self,
        docs: DataFrame,
        summaries: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Return one row per document with ``keep_id``, ``group_size``, ``kept`` and a fingerprint.

        Each duplicate group keeps the document with the largest id. Null ids rank lowest, and the
        hash of the raw text breaks ties. Rows with the same id and text are one document with
        ``repeats`` above 1, and all count toward ``group_size``. Null and empty texts form one
        group. ``summaries`` adds columns computed from the normalized UTF-8 bytes in the same pass.

        Fingerprint matches are always verified by comparing chunks. Groups with a hash collision
        are rehashed with a different base until every group is verified.
        """
        summaries = summaries or {}
        pending_df = docs.select("doc_id", text_hash(), "text")
        verified_dfs = []
        for attempt in count():
            hasher = PolynomialHash(
                random.Random(attempt).randrange(2, self.modulus), self.modulus
            )
            fingerprints = materialize(
                self._fingerprints(pending_df, hasher, summaries)
            )
            candidates = materialize(_find_duplicate_candidates(fingerprints))
            collisions = materialize(self._differing_groups(pending_df, candidates))
            grouped_df = join_decisions(
                fingerprints, candidates.drop(*_FINGERPRINT_KEY, "repeats"), "left"
            )
            if collisions.isEmpty():
                return _build_dedup_decisions(
                    union_all([*verified_dfs, grouped_df]), list(summaries)
                )
            verified_dfs.append(
                skew_safe_join(grouped_df, collisions, _FINGERPRINT_KEY, "left_anti")
            )
            retry_keys = skew_safe_join(
                candidates, collisions, _FINGERPRINT_KEY, "left_semi"
            ).select(*KEY)
            texts = docs.select("doc_id", text_hash(), "text")
            pending_df = join_decisions(texts, retry_keys, "left_semi")

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one full row per group of identical texts."""
        return filter_kept_documents(docs, self.group(docs))

    def _content(self) -> Column:
        return self.normalize(text_or_empty()).cast("binary")

    def _chunks(self, content: Column) -> Column:
        last_offset = F.greatest(F.length(content) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_offset, F.lit(self.chunk_bytes)),
            lambda offset: F.struct(
                offset.alias("offset"),
                F.substring(content, offset + 1, self.chunk_bytes).alias("chunk"),
            ),
        )

    def _fingerprints(
        self,
        texts: DataFrame,
        hasher: PolynomialHash,
        summaries: Mapping[str, Callable[[Column], Column]],
    ) -> DataFrame:
        term = _make_chunk_terms_udf(hasher, self.chunk_bytes)("chunk", "offset").alias(
            "term"
        )
        content = F.col("content")
        is_first_chunk = F.col("offset") == 0

        def explode_chunks(df: DataFrame) -> DataFrame:
            summary_columns = [
                summary(content).alias(name) for name, summary in summaries.items()
            ]
            return (
                df.select(*KEY, self._content().alias("content"))
                .select(
                    *KEY, content, F.length(content).alias("size"), *summary_columns
                )
                .select(*KEY, "size", *summaries, F.inline_outer(self._chunks(content)))
            )

        is_long = F.octet_length(text_or_empty()) > self.chunk_bytes
        rebalanced_chunks = explode_chunks(texts.filter(is_long)).hint("rebalance")
        terms = union_all(
            chunks.withColumn("term", term).drop("chunk")
            for chunks in (explode_chunks(texts.filter(~is_long)), rebalanced_chunks)
        )
        # Duplicate rows contribute identical terms, so dividing by their count is exact.
        term_sum = F.sum(F.col("term").cast("decimal(20,0)")) / F.count_if(
            is_first_chunk
        )
        return terms.groupBy(*KEY, "size", *summaries).agg(
            F.count_if(is_first_chunk).alias("repeats"),
            (term_sum % self.modulus).cast("long").alias("fingerprint"),
        )

    def _differing_groups(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find hash collisions by comparing min and max chunks, which can aggregate map-side."""
        filtered_df = bloom_prefilter(texts, candidates)
        return (
            join_decisions(
                filtered_df,
                candidates.select(*KEY, *_FINGERPRINT_KEY),
                "inner",
                chosen_from=texts,
            )
            .select(
                *_FINGERPRINT_KEY,
                F.inline(evaluate_once(self._content(), self._chunks)),
            )
            .groupBy(*_FINGERPRINT_KEY, "offset")
            .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
            .filter("differs")
            .select(*_FINGERPRINT_KEY)
            .distinct()
        )


def _make_chunk_terms_udf(
    hasher: PolynomialHash, chunk_bytes: int
) -> Callable[..., Column]:
    @F.arrow_udf("long")
    def chunk_terms(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        limbs = hasher.power_limbs(chunk_bytes)
        for chunks, offsets in batches:
            terms = map(
                hasher.term, iter_utf8_bytes(chunks), offsets.to_pylist(), repeat(limbs)
            )
            yield pa.array(terms, pa.int64())

    return chunk_terms


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    aggregates = {
        "leader": TwoPhaseAggregate(F.max(F.struct(*KEY)), F.max),
        "documents": TwoPhaseAggregate(F.count("*"), F.sum),
        "group_size": TwoPhaseAggregate(F.sum("repeats"), F.sum),
    }
    keys_df = fingerprints.select(*KEY, *_FINGERPRINT_KEY, "repeats")
    return with_group_totals(
        keys_df, _FINGERPRINT_KEY, KEY, aggregates, F.col("documents") > 1
    )


def _build_dedup_decisions(
    grouped_df: DataFrame, summary_names: list[str]
) -> DataFrame:
    canonical_key = F.coalesce("leader", F.struct(*KEY))
    return grouped_df.select(
        *KEY,
        "repeats",
        "fingerprint",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "repeats").alias("group_size"),
        (canonical_key == F.struct(*KEY)).alias("kept"),
        *summary_names,
    )
