"""Run a streaming load over all available input, or replay a table as a stream."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.datasets import dataset_path, read_dataset, stream_dataset
from millrace.frames import estimate_size_bytes
from millrace.operators.skew import get_shuffle_partitions
from millrace.session import override_settings
from millrace.storage.folder import Folder
from millrace.storage.scratch import temporary_folder

_SAFE_NAME_PATTERN = re.compile(r"[\w.-]+")
_FILES_PER_COPIED_BATCH = 4
# The first batch's files are listed in a glob pattern, which must stay short.
_MAX_FILES_BEFORE_STOP = 200


@dataclass(frozen=True)
class StreamLoad:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    Spark reprocesses the last micro-batch after a failure, so ``write_batch`` must be idempotent.
    For a streaming aggregation, each batch contains the changed groups with their updated totals.

    Spark commits one state store per shuffle partition in every batch. To limit that overhead,
    ``small_state`` caps the number of shuffle partitions at the number of cores.
    """

    rows: DataFrame
    write_batch: Callable[[DataFrame, int], object]
    small_state: bool = False

    def start(self, checkpoint: Folder, **trigger: object) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="5 minutes"``."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        spark = self.rows.sparkSession
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        with override_settings(
            spark,
            (
                {"spark.sql.shuffle.partitions": num_partitions}
                if self.small_state
                else {}
            ),
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)

    def catch_up(self, checkpoint: Folder) -> int:
        """Process all new data since the checkpoint, then stop and return the batch count."""
        batch_ids = []

        def write_and_count(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)

        counting_load = replace(self, write_batch=write_and_count)
        counting_load.start(checkpoint, availableNow=True).awaitTermination()
        return len(batch_ids)


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build_load: Callable[[DataFrame], StreamLoad],
    num_batches: int = 3,
    max_batch_bytes: int = 256 << 30,
) -> None:
    """Replay an entire input table through a streaming load, for backfills or testing.

    The stream is stopped after its first batch and then resumed from its checkpoint. Source files
    are read in place, unless there are too few or their names are not glob-safe; in that case the
    table is first copied into small files. More batches are used if the table does not fit in
    ``num_batches`` batches of ``max_batch_bytes``.
    """
    if num_batches < 2:
        raise ValueError(
            "a replay has one batch before its stop and at least one after it"
        )
    source_df = read_dataset(spark, data_dir, name)
    files = _file_names(source_df)
    with temporary_folder(spark) as folder:
        if len(files) < num_batches or not all(
            map(_SAFE_NAME_PATTERN.fullmatch, files)
        ):
            data_dir = folder.path
            rows_per_file = (
                source_df.count() // (num_batches * _FILES_PER_COPIED_BATCH) + 1
            )
            writer = source_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(dataset_path(data_dir, name))
            files = _file_names(read_dataset(spark, data_dir, name))
        first_batch_files = files[
            : min(ceil(len(files) / num_batches), _MAX_FILES_BEFORE_STOP)
        ]
        initial_options = {"pathGlobFilter": "{" + ",".join(first_batch_files) + "}"}
        files_per_batch = ceil(
            (len(files) - len(first_batch_files)) / (num_batches - 1)
        )
        max_files_by_size = (
            max_batch_bytes * len(files) // max(estimate_size_bytes(source_df), 1)
        )
        resume_options = {
            "maxFilesPerTrigger": min(files_per_batch, max_files_by_size) or 1
        }
        for options in (initial_options, resume_options):
            build_load(stream_dataset(spark, data_dir, name, **options)).catch_up(
                folder / "checkpoint"
            )


def _file_names(df: DataFrame) -> list[str]:
    return sorted(uri.rpartition("/")[2] for uri in df.inputFiles())
