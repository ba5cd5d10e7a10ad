"""Report queries that run each corpus operator on a full table with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.exact_dedup import ExactDeduplicator
from millrace.llm.labels import is_held_out
from millrace.llm.line_dedup import drop_shared_lines
from millrace.llm.mixing import SourceMixer, assign_cyclic_weights
from millrace.llm.packing import pack_documents
from millrace.llm.quality_model import QualityTrainer
from millrace.llm.quality_rules import BASE_COUNTS, apply_quality_rules
from millrace.llm.simhash import SimHashDeduplicator
from millrace.llm.tables import (
    repartition_small_input,
    read_table,
    read_training_labels,
)
from millrace.llm.text import text_or_empty
from millrace.llm.token_ids import read_tokenizer
from millrace.llm.toxicity import ToxicityTrainer
from millrace.llm.warc import WebArchive
from millrace.storage.scratch import new_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    evaluated_docs = apply_quality_rules(_read_texts(spark, data_dir))
    return evaluated_docs.select("doc_id", *BASE_COUNTS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, excluding held-out labels from training."""
    docs = _read_texts(spark, data_dir)
    model = ToxicityTrainer().fit(docs, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(
        docs.select("doc_id", model.score().alias("score")), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-quality probability, excluding held-out labels from training."""
    labels = read_training_labels(spark, data_dir, "quality")
    scores = QualityTrainer().score_documents(_read_texts(spark, data_dir), labels)
    return _to_predictions(scores, QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = SourceMixer().plan(
        repartition_small_input(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = F.col("size") * F.col("copies") * F.col("repeats")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), read_tokenizer(TOKENIZER_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    digest_columns = {"text_sha256": lambda content: F.sha2(content, 256)}
    groups = ExactDeduplicator().group(_read_texts(spark, data_dir), digest_columns)
    return groups.select("doc_id", "keep_id", "group_size", "kept", *digest_columns)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared lines dropped per document and a digest of the remaining text."""
    cleaned_docs = drop_shared_lines(_read_texts(spark, data_dir))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_lines", "n_dropped", digest)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    groups = SimHashDeduplicator().group(_read_texts(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and return each record's metadata."""
    archive = WebArchive(new_scratch_folder(spark))
    archive.write(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    return archive.read().select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
