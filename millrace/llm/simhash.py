"""Near-duplicate document detection using SimHash (Charikar, 2002) and covering bit masks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import iter_utf8_bytes
from millrace.llm.corpus import KEY, filter_kept_documents, text_hash
from millrace.llm.covering import FINGERPRINT_BITS, build_hamming_edges
from millrace.llm.groups import TwoPhaseAggregate, with_group_totals
from millrace.llm.text import text_or_empty
from millrace.operators.graph import connected_components
from millrace.operators.joins import skew_safe_join
from millrace.storage.scratch import materialize, temporary_folder

_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHashDeduplicator:
    """Clusters documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    ``max_bucket`` limits the number of fingerprints a task compares at a time. It affects
    performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 512

    def group(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its ``fingerprint``, ``component_id`` and ``kept`` flag.

        The component ID is the smallest document ID in the component, and that document is kept.
        Null IDs sort last, and ties are broken by text hash. A text with no words has fingerprint
        zero and is matched like any other. Rows with the same ID and text collapse into one
        document with ``repeats`` above 1. Fingerprints are deduplicated before the neighbor search.
        """
        hashed_df = docs.select(
            "doc_id", text_hash(), self.fingerprint(text_or_empty())
        )
        fingerprints_df = materialize(
            hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("repeats"))
        )
        with temporary_folder(docs.sparkSession) as folder:
            fingerprint_counts_df = materialize(
                fingerprints_df.groupBy("fingerprint").count(), folder
            )
            edges_df = build_hamming_edges(
                fingerprint_counts_df, self.max_distance, self.max_bucket, folder
            )
            components_df = connected_components(edges_df).toDF("fingerprint", "root")
            joined_df = skew_safe_join(
                fingerprints_df,
                components_df,
                ["fingerprint"],
                counts=fingerprint_counts_df,
            )
            members_df = materialize(
                joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
            )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *KEY)
        aggregates = {"leader": TwoPhaseAggregate(F.min(sort_key), F.min)}
        return with_group_totals(members_df, ["root"], KEY, aggregates).select(
            *KEY,
            "repeats",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
            (F.col("leader") == sort_key).alias("kept"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per component with all its columns."""
        return filter_kept_documents(
            docs, materialize(self.group(docs).select(*KEY, "repeats", "kept"))
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash fingerprint of a non-null text column as a signed 64-bit integer."""
        shingle_words = self.shingle_words
        seed = self.seed

        @F.arrow_udf("long")
        def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                fingerprints = (
                    simhash(data, shingle_words, seed)
                    for data in iter_utf8_bytes(texts)
                )
                yield pa.array(fingerprints, pa.int64())

        return simhash_udf(text).alias("fingerprint")


def simhash(data: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash of a text from the XXH64 hashes of its lowercased word shingles.

    A bit is set if it is set in more than half of the hashes. Repeated shingles count once per
    occurrence, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = data.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        stop = min(start + _SHINGLES_PER_STEP, num_shingles)
        shingles = zip(
            *(words[start + k : stop + k] for k in range(shingle_size)), strict=True
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
        bits = np.unpackbits(np.fromiter(hashes, "<u8", stop - start).view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
