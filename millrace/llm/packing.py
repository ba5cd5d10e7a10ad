"""Packing of tokenised documents into training sequences using hierarchical best-fit bin packing.

Each task tokenises and packs its own partition, longest document first. Nearly full bins become
finished sequences. The remaining bins are the items for further best-fit rounds, which run as a
tree of bounded-size groups and shuffle only each bin's id and fill level, not its tokens.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import iter_utf8_bytes
from millrace.llm.best_fit import MERGE_SCHEMA, PIECE_SCHEMA, BinPackingPolicy
from millrace.llm.corpus import join_decisions
from millrace.llm.text import valid_utf8_text
from millrace.llm.token_ids import TextEncoder, pack_token_ids
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, temporary_folder

DEFAULT_POLICY = BinPackingPolicy()
# A bin id holds the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 36


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    policy: BinPackingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    Each row has ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit integers) and the piece's position, given by ``sequence_id`` and ``offset``. Pieces are
    contiguous from offset 0.

    ``tokenizer`` is the result of ``read_tokenizer``. ``end_id`` is appended to every document, so
    a null or empty text yields one token. Only documents that exceed the capacity are split, into
    full-length pieces and a remainder. Every input row is packed, including duplicates, and
    document ids are only passed through. Ties in size keep their input order, so positions depend
    on the partitioning.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer}
    )
    pack_partition = partial(
        _pack_partition, tokenizer=broadcast_tokenizer, end_id=end_id, policy=policy
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    pieces = materialize(texts.mapInArrow(pack_partition, PIECE_SCHEMA))
    with temporary_folder(docs.sparkSession) as temp_folder:
        bin_mapping = materialize(
            _merge_bins(pieces.filter("open and offset = 0"), policy, temp_folder)
        )
    open_pieces = join_decisions(pieces.filter("open"), bin_mapping, "left", ["bin"])
    all_pieces = pieces.filter("not open").unionByName(
        open_pieces, allowMissingColumns=True
    )
    return all_pieces.select(
        *("doc_id", "piece", "start", "length", "ids"),
        F.coalesce("parent", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    policy: BinPackingPolicy,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so an encoder stored there keeps its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    end_token = pack_token_ids([end_id])
    pieces = (
        piece
        for batch in batches
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_utf8_bytes(batch["text"]), strict=True
        )
        for piece in policy.cut(doc_id, encoder.encode(text) + end_token)
    )
    return policy.pack(pieces, TaskContext.get().partitionId() << _COUNTER_BITS)


def _merge_bins(
    bins: DataFrame, policy: BinPackingPolicy, temp_folder: Folder
) -> DataFrame:
    """Merge bins recursively, mapping each merged ``bin`` to its final ``parent`` and ``shift``."""
    num_groups = max(math.ceil(bins.count() / policy.group_bins), 1)
    group_id = F.pmod(F.xxhash64("bin", F.lit(num_groups)), F.lit(num_groups)).alias(
        "group"
    )
    grouped_bins = bins.select("bin", "fill", group_id).groupBy("group")
    merged_bins = materialize(
        grouped_bins.applyInArrow(lambda table: policy.merge(table), MERGE_SCHEMA),
        temp_folder,
    )
    bin_mapping = merged_bins.filter("bin != parent").select("bin", "parent", "shift")
    if num_groups == 1:
        return bin_mapping
    next_mapping = _merge_bins(merged_bins.filter("open"), policy, temp_folder)
    resolved_mapping = bin_mapping.join(
        next_mapping.toDF("parent", "final", "further"), "parent", "left"
    ).select(
        "bin",
        F.coalesce("final", "parent").alias("parent"),
        (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift"),
    )
    return materialize(resolved_mapping.unionByName(next_mapping), temp_folder)
