"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the existing data.
Every load therefore writes to new folders and then commits a record listing the table's folders::

    data/<partition>=<value>/write_id=<id>/part-*.parquet
    commits/0000000001.json

Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import empty_frame
from millrace.operators.joins import to_comparable
from millrace.storage.folder import Folder, RecordLog, unique_folder_name
from millrace.storage.schema import evolve_schema
from millrace.storage.scratch import observe_row_count

WRITE_ID = "write_id"
_FILE_FIELDS = (
    StructType()
    .add("path", "string")
    .add("modificationTime", "timestamp")
    .add("length", "long")
    .add("content", "binary")
    .fields
)


class MissingTableError(LookupError):
    """Raised when the table or the requested version does not exist."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``marker`` is a writer-defined progress checkpoint."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    marker: Any = None
    digest: str | None = None


class Table:
    """A named, optionally partitioned table. Each load returns the number of rows written.

    ``write_partitions`` sets a fixed number of write tasks.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        write_partitions: int | None = None,
    ):
        self.spark = folder.spark
        self.name = folder.name
        self.data = folder / "data"
        self.partition_by = list(partition_by)
        self.write_partitions = write_partitions
        self._commits = RecordLog(folder / "commits")
        self._expiries = RecordLog(folder / "expiries")

    @classmethod
    def open(cls, folder: Folder) -> "Table":
        """Open an existing table with the partition columns of its latest commit."""
        return cls(folder, cls(folder).commit().partition_by)

    def version(self) -> int:
        """Return the current version number, or 0 before the first load."""
        return len(self._commits)

    def versions(self) -> list[int]:
        """Return the versions that have not expired."""
        expiry = self._expiries.last()
        return [
            *expiry.get("pinned", []),
            *range(expiry.get("oldest", 1), self.version() + 1),
        ]

    def has_version(self, version: int) -> bool:
        """Return whether a version exists and has not expired."""
        return version in self.versions()

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for a version, defaulting to the current one."""
        if version is None:
            return Commit(**self._commits.last())
        if not self.has_version(version):
            raise MissingTableError(f"table {self.name} has no version {version}")
        return Commit(**self._commits.get(version))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows, using only commit metadata."""
        return not self.commit().folders

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the current one."""
        commit = self.commit(version)
        if commit.schema is None:
            raise MissingTableError(f"table {self.name} does not exist")
        schema = StructType.fromJson(commit.schema)
        return self._scan("parquet", schema, commit.folders)

    def differing_rows(self, old_version: int, new_version: int) -> list[DataFrame]:
        """Read two versions, skipping shared folders. Both are empty if their digests match."""
        before, after = self.commit(old_version), self.commit(new_version)
        schema = StructType.fromJson(after.schema)
        if after.digest and (before.digest, before.schema) == (
            after.digest,
            after.schema,
        ):
            before = after
        removed, added = (
            {*a.folders} - {*b.folders} for a, b in ((before, after), (after, before))
        )
        return [
            self._scan("parquet", schema, sorted(folders))
            for folders in (removed, added)
        ]

    def files(self) -> DataFrame:
        """List the current data files with partition columns, ``path`` and ``length`` in bytes."""
        partition_fields = self.read().select(self.partition_by).schema.fields
        schema = StructType(_FILE_FIELDS + partition_fields)
        files_df = self._scan("binaryFile", schema, self.commit().folders)
        # Coalesce because Spark plans tasks by file size even though no content is read.
        num_tasks = self.spark.sparkContext.defaultParallelism
        return files_df.select(*self.partition_by, "path", "length").coalesce(num_tasks)

    def overwrite(
        self,
        df: DataFrame,
        marker: Any = None,
        arranged: bool = False,
        with_digest: bool = False,
    ) -> int:
        """Overwrite the table's data and schema.

        ``with_digest`` computes a checksum of the rows during the write, so downstream consumers
        can detect an unchanged load without scanning the table.
        """
        previous = self.commit()
        observation = Observation()
        df = df if arranged else self._arranged(df)
        if with_digest:
            df = df.observe(
                observation, F.sum(_row_hash(df).cast("decimal(20,0)")).alias("sum")
            )
        folders, row_count = self.write_uncommitted(df)
        digest = (
            f"{row_count}:{observation.get['sum']}"
            if with_digest and row_count
            else None
        )
        self._publish(previous, df.schema, folders, marker, digest)
        return row_count

    def append(self, df: DataFrame, marker: Any = None) -> int:
        """Append rows by column name. New columns are added; type changes are rejected."""
        previous = self.commit()
        schema = self._evolved(previous, df)
        folders, row_count = self.write_uncommitted(self._arranged(df))
        self._publish(previous, schema, previous.folders + folders, marker)
        return row_count

    def overwrite_partitions(
        self,
        df: DataFrame,
        arranged: bool = False,
        even_if_empty: Collection[str] = (),
        marker: Any = None,
    ) -> int:
        """Overwrite the partitions present in ``df`` and the partition paths in ``even_if_empty``.

        Set ``arranged`` if ``df`` is already repartitioned for writing.
        """
        previous = self.commit()
        schema = self._evolved(previous, df)
        folders, row_count = self.write_uncommitted(
            df if arranged else self._arranged(df)
        )
        replaced = {*map(_partition_path, folders), *even_if_empty}
        retained = [
            folder
            for folder in previous.folders
            if _partition_path(folder) not in replaced
        ]
        self._publish(previous, schema, retained + folders, marker)
        return row_count

    def truncate(self, marker: Any = None) -> None:
        """Commit an empty version. Does nothing if the table does not exist."""
        previous = self.commit()
        if previous.version:
            empty = Commit(
                previous.version + 1, previous.schema, [], previous.partition_by, marker
            )
            self._commits.append(asdict(empty), empty.version)

    def write_uncommitted(self, df: DataFrame) -> tuple[list[str], int]:
        """Write data files without committing them, and return their folders and row count."""
        if WRITE_ID in df.columns:
            raise ValueError(
                f"the column name {WRITE_ID} is taken by the table's folder names"
            )
        write_id = unique_folder_name()
        leaf_dir = f"{WRITE_ID}={write_id}"
        df, observation = observe_row_count(df)
        if self.partition_by:
            writer = df.withColumn(WRITE_ID, F.lit(write_id)).write.mode("append")
            writer.partitionBy(*self.partition_by, WRITE_ID)
            writer.parquet(self.data.path, compression="snappy")
        else:
            df.write.parquet((self.data / leaf_dir).path, compression="snappy")
        row_count = observation.get["rows"]
        return (
            self.data.glob("*/" * len(self.partition_by) + leaf_dir)
            if row_count
            else []
        ), row_count

    def folders_of(self, versions: Iterable[int]) -> set[str]:
        """Return the data folders referenced by any of the given versions."""
        return {
            name
            for version in versions
            for name in self._commits.get(version)["folders"]
        }

    def expire_versions(self, keep: int, pinned: Collection[int] = ()) -> None:
        """Expire all versions except the latest ``keep`` and pinned ones. No files are deleted."""
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        retention_start = self.version() + 1 - keep
        oldest = max(retention_start, self._expiries.last().get("oldest", 1))
        candidates = {version for version in self.versions() if version < oldest}
        if expired := sorted(candidates.difference(pinned)):
            still_pinned = sorted(candidates.intersection(pinned))
            self._expiries.append(
                {"oldest": oldest, "pinned": still_pinned, "expired": expired}
            )

    def last_expired(self) -> list[int]:
        """Return the versions removed by the most recent expiry."""
        return self._expiries.last().get("expired", [])

    def _evolved(self, previous: Commit, df: DataFrame) -> StructType:
        if previous.schema is None:
            return df.schema
        if previous.partition_by != self.partition_by:
            raise ValueError(
                f"table {self.name} is partitioned by {previous.partition_by}"
            )
        return evolve_schema(StructType.fromJson(previous.schema), df.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df, self.partition_by, self.write_partitions)

    def _scan(
        self, file_format: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        paths = [f"{self.data.path}/{folder}" for folder in folders]
        df = self.spark.read.load(paths, file_format, schema, basePath=self.data.path)
        return df.select(schema.names) if self.partition_by else df.drop(WRITE_ID)

    def _publish(
        self,
        previous: Commit,
        schema: StructType,
        folders: list[str],
        marker: Any = None,
        digest: str | None = None,
    ) -> None:
        marker = previous.marker if marker is None else marker
        commit = Commit(
            previous.version + 1,
            schema.jsonValue(),
            folders,
            self.partition_by,
            marker,
            digest,
        )
        self._commits.append(asdict(commit), commit.version)


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition so that small partitions get one file and skewed ones are split across tasks."""
    if not partition_by:
        return df.repartition(num_tasks) if num_tasks else df
    if num_tasks:
        return df.repartitionByRange(num_tasks, *partition_by, _row_hash(df))
    return df.hint("rebalance", *partition_by)


def _row_hash(df: DataFrame) -> Column:
    # Spark's hash skips nulls; null flags detect a value that moves to an adjacent column.
    return F.xxhash64(
        *(part for c in df.columns for part in (F.isnull(c), to_comparable(df, c)))
    )


def _partition_path(folder: str) -> str:
    return folder.rpartition("/")[0]
