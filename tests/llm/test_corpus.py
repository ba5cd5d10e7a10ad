"""Tests for joining per-document decisions back to the corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.corpus import KEY, join_decisions, wrap_documents
from millrace.llm.exact_dedup import ExactDeduplicator
from millrace.llm.tables import read_table
from millrace.session import override_settings
from millrace.storage.scratch import materialize
from tests.support import row_multiset, capture_physical_plans

MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def mostly_one_document(spark):
    """Return a skewed corpus: 1,000 distinct documents and 9,000 rows of one with a null ID."""
    doc_id = F.when(F.col("id") % 10 == 0, F.col("id"))
    return spark.range(10_000).select(
        doc_id.alias("doc_id"),
        F.concat_ws(" ", F.lit("text"), doc_id).alias("text"),
        F.create_map(F.lit("row"), "id").alias("tags"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, mostly_one_document, how
):
    wrapped_df = wrap_documents(mostly_one_document)
    decisions_df = materialize(wrapped_df.select(*KEY).distinct())
    with override_settings(spark, MANY_TASKS_SETTINGS):
        joined_df = join_decisions(wrapped_df, decisions_df, how)
        rows = joined_df.select(F.spark_partition_id(), "document.tags.row").collect()
    assert sorted(row_id for _, row_id in rows) == list(range(10_000))
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 0.25 * len(
        rows
    )


def test_dedup_keeps_one_row_for_hot_key(as_if_huge, mostly_one_document):
    deduped_df = ExactDeduplicator().drop_copies(mostly_one_document)
    assert row_multiset(deduped_df.drop("tags")) == row_multiset(
        mostly_one_document.drop("tags").distinct()
    )


def test_skew_check_reads_only_doc_id_when_no_key_is_hot(
    spark, as_if_huge, sample_corpus_dir
):
    wrapped_df = wrap_documents(read_table(spark, sample_corpus_dir, "documents"))
    decisions_df = materialize(wrapped_df.select(*KEY))
    (plan,) = capture_physical_plans(
        spark, lambda: join_decisions(wrapped_df, decisions_df, "inner")
    )
    assert "ReadSchema: struct<doc_id:bigint>" in plan
