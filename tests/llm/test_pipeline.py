"""Per-stage and end-to-end tests for the corpus pipeline."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.frames import create_small_frame
from millrace.llm.groups import TwoPhaseAggregate, with_group_totals
from millrace.llm.tables import SCHEMAS
from millrace.session import override_settings
from millrace.storage.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    # The insults are synthetic test data.
    toxic_doc = (
        1000,
        f"{generate_text(1, 50)} you 1d10t, s t u p i d m0r0n and looooser",
        "en",
        "web",
        1,
    )
    original_doc = (1001, generate_text(500, 4000).replace("\n", " "), "en", "web", 1)
    near_duplicate = (1002, original_doc[1] + " end", "en", "web", 1)
    rows = [
        *make_edge_case_documents(),
        toxic_doc,
        original_doc,
        original_doc,
        near_duplicate,
        (None,) * 5,
    ]
    df = with_conflicting_columns(create_small_frame(spark, rows, SCHEMAS["documents"]))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, sample_dir))
        stage_outputs.append(df.collect())
    non_toxic, line_deduped, doc_deduped, mixed, pieces = stage_outputs

    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs[:-1]
    )
    assert row_multiset(non_toxic) == row_multiset(rows) - row_multiset([toxic_doc])
    assert row_multiset([row[:1] for row in line_deduped]) == row_multiset(
        [row[:1] for row in non_toxic]
    )
    assert sum("This Notice" in (row.text or "") for row in line_deduped) == 1
    assert all(
        len(row[1]) == row[4]
        for row in row_multiset(line_deduped) - row_multiset(non_toxic)
    )
    assert row_multiset(doc_deduped) <= row_multiset(line_deduped)
    assert [row.doc_id for row in doc_deduped if row.doc_id > 1000] == [1001]
    assert set(row_multiset(mixed)) < set(row_multiset(doc_deduped))
    assert max(row_multiset(mixed).values()) == 3
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    pieces_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert pieces_df.isEmpty()
    assert {"doc_id", "ids", "sequence_id", "offset"} < set(pieces_df.columns)


def test_failed_job_resumes_from_last_completed_stage(
    spark, sample_corpus_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.raise_error("the job dies").cast("string"))

    stages = corpus_pipeline.STAGES
    argv = [sample_corpus_dir, str(tmp_path / "the output")]
    failing_stages = [(name, failing_stage) for name, _ in stages]
    content_columns = ["doc_id", "piece", "ids_crc32"]
    expected_df = corpus_pipeline.run(spark, sample_corpus_dir).select(content_columns)

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="the job dies"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(argv)

    stage_records = json.loads(capsys.readouterr().out)
    pieces_df = spark.read.parquet(stage_records[-1]["path"])
    assert [record["stage"] for record in stage_records] == [name for name, _ in stages]
    assert row_multiset(pieces_df.select(content_columns)) == row_multiset(expected_df)
    assert stage_records[-1]["rows"] == pieces_df.count() > 0


def test_rejects_output_dir_written_from_different_input(
    spark, empty_corpus_dir, sample_corpus_dir, tmp_path
):
    stage_records = corpus_pipeline.run_pipeline(spark, empty_corpus_dir, str(tmp_path))
    assert [record["rows"] for record in stage_records] == [0] * len(
        corpus_pipeline.STAGES
    )
    with pytest.raises(ValueError, match="holds stage toxicity"):
        corpus_pipeline.run_pipeline(spark, sample_corpus_dir, str(tmp_path))


def test_group_totals_spread_skewed_group_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 10 > 0, -1, id) AS k")
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with override_settings(spark, settings):
        totals_df = with_group_totals(
            skewed_df, ["k"], ["id"], {"n": TwoPhaseAggregate(F.count("*"), F.sum)}
        )
        rows = totals_df.select(F.spark_partition_id().alias("task"), "n").collect()
    assert Counter(row.n for row in rows) == {27_000: 27_000, 1: 3000}
    assert max(Counter(row.task for row in rows).values()) < 0.2 * len(rows)
