"""A warehouse of named tables and the checkpoints of the jobs that load them."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.error_log import ErrorLog
from millrace.storage.catalog_table import CatalogTable, CatalogMergeTarget
from millrace.storage.folder import Folder, RecordLog
from millrace.storage.keyed_table import KEY_BUCKET, KeyedTable
from millrace.storage.scratch import new_scratch_folder
from millrace.storage.table import Table

# Key in a checkpoint position that maps table names to the versions the position depends on.
PINNED_VERSIONS_DIR = "pins"


class ConsumerCheckpoint:
    """Tracks a consumer's read position in its source. A position can be any JSON value."""

    def __init__(self, folder: Folder):
        self._records = RecordLog(folder)

    def position(self) -> Any:
        """Return the last saved position, or ``None`` before the first run and after a reset."""
        return self._records.last().get("position")

    def pinned_versions(self, table_name: str) -> set[int]:
        """Return the table versions pinned by the saved position and any interrupted load."""
        positions = (
            value for value in self._records.last().values() if isinstance(value, dict)
        )
        return {
            pos[PINNED_VERSIONS_DIR][table_name]
            for pos in positions
            if table_name in pos.get(PINNED_VERSIONS_DIR, {})
        }

    def stops_until(self, target: Any) -> list:
        """Return the positions to load in order: any interrupted load's position, then ``target``.

        An interrupted load may have written changes that the source has since reverted. A direct
        diff against ``target`` would miss those changes and leave them in place permanently.
        """
        interrupted = self._records.last().get("loading")
        return [target] if interrupted in (None, target) else [interrupted, target]

    @contextmanager
    def loading(self, position: Any) -> Iterator[Any]:
        """Record a pending load, yield its start position, and save ``position`` on success."""
        start = self.position()
        self._records.append({"position": start, "loading": position})
        yield start
        self.save(position)

    def save(self, position: Any) -> None:
        """Record that everything up to ``position`` has been processed."""
        self._records.append({"position": position})

    def reset(self) -> None:
        """Clear the position so that the next run starts from the beginning."""
        self.save(None)


class Warehouse:
    """Provides access by name to the tables under a root folder.

    ``write_partitions`` maps table names to a fixed number of write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        write_partitions: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.write_partitions = write_partitions or {}
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark).path)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.root / name, partition_by, self.write_partitions.get(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table that supports merges by key."""
        return KeyedTable(self.root / name, keys, newest_by)

    def catalog_target(
        self, table: CatalogTable, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> CatalogMergeTarget:
        """Return a catalog merge target that journals its in-progress merges in this warehouse."""
        return CatalogMergeTarget(
            table, keys, self.table(f"{table.name}_journal"), newest_by
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a plain or keyed table."""
        return Table.open(self.root / name).read().drop(KEY_BUCKET)

    def stored_tables(self) -> dict[str, Table]:
        """Return all tables by name, including merge targets."""
        names = (path.rpartition("/")[0] for path in self.root.glob("*/commits"))
        return {name: Table.open(self.root / name) for name in names}

    def pinned_versions(self, table_name: str) -> set[int]:
        """Return the table versions that any consumer in this warehouse needs in order to resume."""
        checkpoints = map(self.progress, (self.root / "progress").glob("*"))
        return {
            version
            for checkpoint in checkpoints
            for version in checkpoint.pinned_versions(table_name)
        }

    def progress(self, consumer: str) -> ConsumerCheckpoint:
        """Return a consumer's checkpoint."""
        return ConsumerCheckpoint(self.root / "progress" / consumer)

    def error_log(self) -> ErrorLog:
        """Return the CSV error log shared by all jobs in this warehouse."""
        return ErrorLog(self.root / "error_log")
