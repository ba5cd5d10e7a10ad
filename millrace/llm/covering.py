"""Find all 64-bit fingerprints within a Hamming radius, with no false negatives.

Implements the covering family from Pagh, "Locality-sensitive Hashing without False Negatives"
(2016). Each bit position is assigned a non-zero vector of ``radius + 1`` bits, and each such vector
``v`` defines a mask: the positions whose vector has an odd inner product with ``v``. For any
``radius`` vectors, some ``v`` is orthogonal to all of them, so its mask excludes every bit in which
a pair within the radius differs.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.operators.joins import skew_safe_join
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize

FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "masked"]


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that extend ``base_mask``.

    Any two values within ``radius`` that match under ``base_mask`` match under at least one mask.
    """
    # Unit vectors come first, so every mask gains a bit while more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    weights = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in free_bits
    ]
    assignments = list(zip(weights, cycle(vectors)))
    return [
        base_mask + sum(weight for weight, u in assignments if (u & v).bit_count() % 2)
        for v in vectors
    ]


def build_hamming_edges(
    df: DataFrame, radius: int, max_bucket_size: int, folder: Folder
) -> DataFrame:
    """Build (``node``, ``other``) edges that connect fingerprints within ``radius``.

    ``df`` must contain distinct ``fingerprint`` values. Each bucket emits at most one edge per
    member rather than all pairs, which yields the same connected components. Buckets larger than
    ``max_bucket_size`` are split recursively on the bits outside their mask, which bounds the work
    per task without missing any match.
    """
    if radius < 0 or max_bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and max_bucket must be at least 2**radius"
        )
    pending_df = df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, final_dfs = [0], []
    while masks:
        entries = _refine_buckets(pending_df, masks, radius)
        bucket_sizes = entries.groupBy(_BUCKET_KEY).count()
        collisions = materialize(bucket_sizes.filter(F.col("count") > 1), folder)
        candidates = skew_safe_join(
            entries, collisions, _BUCKET_KEY, "inner", counts=collisions
        )
        members = materialize(candidates, folder)
        is_oversized = F.col("count") > max_bucket_size
        final_dfs.append(members.filter(~is_oversized))
        pending_df = members.filter(is_oversized)
        masks = [
            row.mask
            for row in collisions.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    buckets = (
        union_all(final_dfs)
        .groupBy(_BUCKET_KEY)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(
        partial(_build_bucket_edges, radius=radius), "node long, other long"
    )


def _refine_buckets(entries: DataFrame, masks: Sequence[int], radius: int) -> DataFrame:
    lookup = json.dumps(
        {str(mask): build_covering_masks(radius, mask) for mask in masks}
    )
    child_masks = F.from_json(F.lit(lookup), "map<string,array<long>>")[
        F.col("mask").cast("string")
    ]
    exploded_df = entries.select("fingerprint", F.explode(child_masks).alias("mask"))
    return exploded_df.withColumn(
        "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        end_offsets = np.cumsum(batch["members"].value_lengths().to_numpy())
        buckets = np.split(fingerprints, end_offsets[:-1])
        minima = np.concatenate(
            [_find_component_minima(bucket, radius) for bucket in buckets]
        )
        has_edge = minima != fingerprints
        yield pa.record_batch(
            {"node": fingerprints[has_edge], "other": minima[has_edge]}
        )


def _find_component_minima(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint in a bucket with the minimum of its connected component."""
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    labels = fingerprints
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
