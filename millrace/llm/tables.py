"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import dataset_path
from millrace.frames import estimate_size_bytes
from millrace.llm.labels import is_held_out

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
_MIN_TASK_BYTES = 2 << 20
_MAX_REPARTITION_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one label column as ``label``, excluding held-out documents."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files, which would otherwise be processed by a single task."""
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    should_repartition = (
        size_bytes <= _MAX_REPARTITION_BYTES
        and len(df.inputFiles()) < num_partitions // 2
    )
    return df.repartition(num_partitions) if should_repartition else df
