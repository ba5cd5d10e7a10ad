"""Spark session setup. These settings improve performance; job results do not depend on them."""

import os
import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental and streaming jobs rerun the same plans; the default cache has only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, files are cheap to open and list, and 200 shuffle partitions are far too many.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}
PYTHON_BATCH_BYTES = 2 * 1024 * 1024


def build_session(
    app_name: str = "millrace", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if is_local(spark):
        for name in LOCAL_SETTINGS.keys() - spark.conf.getAll.keys():
            spark.conf.set(name, LOCAL_SETTINGS[name])
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_python_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size sent to Python workers for actions run inside the context.

    By default a batch can be up to 64 MiB, and processing it takes several times that much memory.
    """
    return override_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": PYTHON_BATCH_BYTES}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so workers do not need it installed.

    The serialized classes and functions must not depend on any other part of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
