"""Check that results are unchanged when tasks fail after emitting partial output and are retried.

Task retries are configured in the master URL, so the jobs run in a separate process with their
own SparkSession.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime

from pyspark import TaskContext

from millrace.llm.exact_dedup import ExactDeduplicator
from millrace.llm.line_dedup import drop_shared_lines
from millrace.llm.mixing import SourceMixer, assign_cyclic_weights
from millrace.llm.packing import pack_documents
from millrace.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE
from millrace.llm.simhash import SimHashDeduplicator
from millrace.llm.tables import read_table
from millrace.llm.token_ids import read_tokenizer
from millrace.llm.warc import WebArchive
from millrace.session import build_session
from millrace.storage.scratch import materialize, new_scratch_folder
from tests.support import JVM_OPTIONS, row_multiset


def fail_first_task_attempt(rows):
    """Return the same rows, but fail the first attempt of each task after three batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            yield batch

    return rows.mapInArrow(inject_failure, rows.schema)


def results(docs_df, pages_df):
    archive = WebArchive(new_scratch_folder(pages_df.sparkSession))
    archive.write(pages_df, datetime(2025, 7, 1, tzinfo=UTC))
    output_dfs = {
        "archive": archive.read().select("page_id", "record_type", "payload_digest"),
        "exact copies": ExactDeduplicator().drop_copies(docs_df),
        "shared lines": drop_shared_lines(docs_df),
        "near copies": SimHashDeduplicator().drop_near_copies(docs_df),
        "mixing": SourceMixer().mix(
            docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
        ),
        "packing": pack_documents(docs_df, read_tokenizer(TOKENIZER_FILE)),
    }
    return {name: row_multiset(materialize(df)) for name, df in output_dfs.items()}


def run_without_and_with_failures(data_dir, checkpoint_dir):
    settings = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with build_session("retries", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        input_dfs = [
            read_table(spark, data_dir, name) for name in ("documents", "pages")
        ]
        failing_dfs = list(map(fail_first_task_attempt, input_dfs))
        for rows in failing_dfs:
            attempt_numbers = rows.rdd.map(
                lambda row: TaskContext.get().attemptNumber()
            )
            assert attempt_numbers.max() == 1
        return results(*input_dfs), results(*failing_dfs)


def test_task_retries_do_not_change_results(sample_corpus_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(
            run_without_and_with_failures, sample_corpus_dir, str(tmp_path)
        )
        baseline, retried = future.result()
    assert all(baseline.values())
    assert retried == baseline
