"""Write Parquet, CSV and JSON files with options that let every value round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.json_text import LOSSLESS_JSON_OPTIONS
from millrace.sources.files import CSV_DIALECT, CSV_TIME_FORMATS
from millrace.storage.scratch import observe_row_count

_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "csv": {**CSV_DIALECT, **CSV_TIME_FORMATS},
    "json": LOSSLESS_JSON_OPTIONS,
}


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    **options: object,
) -> int:
    """Write rows to a folder, overwriting it by default, and return the row count.

    Each task writes one file per output partition it has rows for. To avoid small files, rebalance
    the input first if it is not clustered by the partition columns.
    """
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; use {sorted(_WRITE_OPTIONS)}"
        )
    rows, observation = observe_row_count(rows)
    # Use static overwrite: a session in dynamic mode would keep stale partitions of a prior export.
    write_options = {
        "partitionOverwriteMode": "static",
        **_WRITE_OPTIONS[file_format],
        **options,
    }
    rows.write.save(
        path, file_format, mode, list(partition_by) or None, **write_options
    )
    return observation.get["rows"]
