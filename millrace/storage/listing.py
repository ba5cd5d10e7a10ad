"""Distributed listing of a table's files and deletion of files written by this process.

Spark's readers skip hidden folders such as ``_temporary``, which is where an aborted write leaves
its files, so the tasks access the file system directly.
"""

import posixpath
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.frames import create_small_frame
from millrace.session import register_pickle_by_value
from millrace.storage.folder import PROCESS_TOKEN, Folder

register_pickle_by_value(__name__)

_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_data_files(root: Folder) -> DataFrame:
    """List files recursively, except checksums and markers. ``folder`` is relative to ``root``."""
    children_df = create_small_frame(root.spark, zip(root.glob("*")), "child string")
    return children_df.mapInArrow(
        partial(_list_file_batches, uri=root.arrow_uri()),
        from_arrow_schema(_LISTING_SCHEMA),
    )


def is_created_by_this_process() -> Column:
    """Return a predicate matching listed files whose ``folder`` was created by this process."""
    return F.substring_index("folder", "/", -1).contains(PROCESS_TOKEN)


def delete_owned_files(root: Folder, files_df: DataFrame) -> None:
    """Delete the listed files written by this process, and any folders left without data files."""
    owned_df = (
        files_df.where(is_created_by_this_process())
        .groupBy("folder")
        .agg(F.collect_list("file").alias("files"))
    )
    owned_df.mapInArrow(
        partial(_delete_file_batches, uri=root.arrow_uri()), "folder string"
    ).count()


def _find_data_files(fs: pyarrow.fs.FileSystem, path: str) -> list[pyarrow.fs.FileInfo]:
    file_infos = [fs.get_file_info(path)]
    if not file_infos[0].is_file:
        file_infos = fs.get_file_info(
            pyarrow.fs.FileSelector(path, True, recursive=True)
        )
    return [
        info
        for info in file_infos
        if info.is_file and not info.base_name.startswith((".", "_"))
    ]


def _list_file_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        entries = [
            (
                *posixpath.split(posixpath.relpath(info.path, root)),
                info.size,
                info.mtime,
            )
            for child in batch["child"].to_pylist()
            for info in _find_data_files(fs, f"{root}/{child}")
        ]
        if entries:
            yield pa.record_batch(
                list(zip(*entries, strict=True)), schema=_LISTING_SCHEMA
            )


def _delete_file_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            folder = f"{root}/{entry['folder']}"
            existing_files = {info.base_name for info in _find_data_files(fs, folder)}
            # On a task retry, the previous attempt may already have deleted some of these paths.
            with suppress(FileNotFoundError):
                if existing_files.issubset(entry["files"]):
                    fs.delete_dir(folder)
                else:
                    for name in existing_files.intersection(entry["files"]):
                        fs.delete_file(f"{folder}/{name}")
        yield batch.select(["folder"])
