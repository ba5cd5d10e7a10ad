"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local
from millrace.storage.folder import PROCESS_TOKEN, Folder, unique_folder_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"millrace-{PROCESS_TOKEN}"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch path under the shared checkpoint folder."""
    return (_SCRATCH_SCOPE.get() or _scratch_root(spark)) / unique_folder_name()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it."""
    _scratch_root(spark).discard()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows during the write, so ``observation.get["rows"]`` needs no second pass."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and get accurate size statistics."""
    spark = df.sparkSession
    folder = (
        parent_folder / unique_folder_name()
        if parent_folder
        else new_scratch_folder(spark)
    )
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results created inside the block. Earlier ones are kept."""
    with temporary_folder(spark) as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


@contextmanager
def materialize_temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``df`` for reuse across actions, and delete it on exit."""
    with temporary_folder(df.sparkSession) as folder:
        yield materialize(df, folder)
