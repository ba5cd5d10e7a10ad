"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the document columns.
Null text is treated as empty, empty input produces empty output, and extra columns are dropped.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.line_dedup import drop_shared_lines
from millrace.llm.mixing import SourceMixer, assign_cyclic_weights
from millrace.llm.packing import pack_documents
from millrace.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, TOXICITY_THRESHOLD
from millrace.llm.simhash import SimHashDeduplicator
from millrace.llm.tables import (
    repartition_small_input,
    read_table,
    read_training_labels,
)
from millrace.llm.token_ids import read_tokenizer
from millrace.llm.toxicity import ToxicityTrainer
from millrace.session import build_session
from millrace.storage.folder import Folder, RecordLog, unique_folder_name
from millrace.storage.scratch import (
    observe_row_count,
    materialize,
    new_scratch_folder,
    scratch_scope,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop rows it flags as toxic."""
    corpus = repartition_small_input(read_table(spark, sf_dir, "documents"))
    model = ToxicityTrainer().fit(corpus, read_training_labels(spark, sf_dir, "toxic"))
    return model.drop_toxic(_prepare_documents(docs), TOXICITY_THRESHOLD)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least three documents and update ``n_chars``. Keeps every row."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    cleaned_df = drop_shared_lines(_prepare_documents(docs))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of SimHash near-duplicates."""
    return SimHashDeduplicator(shingle_words=3, max_distance=2).drop_near_copies(
        _prepare_documents(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the target source weights, emitting each row zero to three times."""
    return SourceMixer().mix(
        _prepare_documents(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and sequence position of each document chunk, including duplicates."""
    chunks_df = pack_documents(_prepare_documents(docs), read_tokenizer(TOKENIZER_FILE))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage. The output is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = new_scratch_folder(spark)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> list[dict]:
    """Run the stages missing from ``output_dir`` and return every stage's path and row count.

    A stage is checkpointed only after its output is fully written, so a failed job resumes after
    the last completed stage. Outputs are retained; scratch files are deleted when a stage ends. The
    input must not change between attempts, and a directory created for another input is rejected.
    """
    output_folder = Folder(spark, output_dir)
    input_uri = Folder(spark, sf_dir).uri()
    checkpoint_log = RecordLog(output_folder / "finished")
    docs = read_table(spark, sf_dir, "documents")
    records = []
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        if len(checkpoint_log) < stage_number:
            path = (output_folder / name / unique_folder_name()).uri()
            with scratch_scope(spark):
                stage_df, observation = observe_row_count(stage(spark, docs, sf_dir))
                stage_df.write.parquet(path)
            checkpoint_log.append(
                {"input": input_uri, "stage": name, "path": path, **observation.get},
                stage_number,
            )
        record = checkpoint_log.get(stage_number)
        if (record["input"], record["stage"]) != (input_uri, name):
            raise ValueError(
                f"{output_dir} holds stage {record['stage']} of {record['input']}"
            )
        docs = spark.read.parquet(record["path"])
        records.append(record)
    return records


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's checkpoint record as JSON."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "output_dir", help="gets each stage's result; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    print(json.dumps(run_pipeline(spark, args.data_dir, args.output_dir)))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_input(docs).select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
