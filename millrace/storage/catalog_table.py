"""Spark catalog tables with the same write methods as path-based tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import columns_except, empty_frame
from millrace.functions.predicates import all_of, is_true
from millrace.operators.dedup import require_unique_keys
from millrace.operators.joins import join_one_to_one
from millrace.operators.merge import upsert, filter_upsert_candidates, drop_deleted_rows
from millrace.session import override_settings
from millrace.storage.schema import evolve_schema
from millrace.storage.scratch import observe_row_count, materialize, temporary_folder
from millrace.storage.table import Table, repartition_for_write

FORMATS_WITH_MERGE = ("delta", "hudi", "iceberg")
_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class CatalogTable:
    """A table named ``[catalog.]schema.table``. Writes return the number of rows written.

    ``write_partitions`` sets the number of write tasks. Atomicity depends on the table's
    ``provider``; plain Parquet writes are not atomic.
    """

    spark: SparkSession
    name: str
    partition_by: Sequence[str] = ()
    location: str | None = None
    provider: str = "parquet"
    write_partitions: int | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def read(self) -> DataFrame:
        """Return all rows of the table."""
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema."""
        return self._save(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        return self._save(df, "append")

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df``."""
        if not self.exists():
            return self.overwrite(df)
        schema = self.read().schema
        columns = evolve_schema(schema, df.schema, required=schema.names).names
        df, observation = observe_row_count(self._arranged(df.select(columns)))
        # insertInto ignores the writer option of the same name and would overwrite all partitions.
        with override_settings(self.spark, {_OVERWRITE_MODE_SETTING: "dynamic"}):
            df.write.insertInto(self.name, overwrite=True)
        return observation.get["rows"]

    def empty_partition(self, partition_values: Sequence[str | None]) -> None:
        """Truncate one partition, given its partition values as strings."""
        literals = (
            "NULL" if value is None else _quote_sql_string(value)
            for value in partition_values
        )
        partition_spec = ", ".join(map("`{}` = {}".format, self.partition_by, literals))
        nulls = ", ".join(
            "NULL" for _ in columns_except(self.read(), *self.partition_by)
        )
        empty_query = f"SELECT {nulls} WHERE false"
        with override_settings(self.spark, {_OVERWRITE_MODE_SETTING: "static"}):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) {empty_query}"
            )

    def truncate(self) -> None:
        """Remove all rows. Do nothing if the table does not exist."""
        if self.exists():
            self.overwrite(empty_frame(self.spark, self.read().schema))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df, self.partition_by, self.write_partitions)

    def _save(self, df: DataFrame, mode: str) -> int:
        df, observation = observe_row_count(self._arranged(df))
        options = {"path": self.location} if self.location else {}
        partition_by = list(self.partition_by) or None
        df.write.saveAsTable(self.name, self.provider, mode, partition_by, **options)
        return observation.get["rows"]


@dataclass(frozen=True)
class CatalogMergeTarget:
    """A merge target backed by a catalog table, with the same semantics as ``KeyedTable``.

    Table formats use their native MERGE. For other providers, the path-based ``journal`` table
    acts as a write-ahead log: the new contents of the affected partitions are committed there
    before the target is overwritten. If that fails, the next merge replays it, so no data is lost.
    """

    table: CatalogTable
    keys: Sequence[str]
    journal: Table
    newest_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The table's name in the catalog."""
        return self.table.name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.table.exists()

    def is_empty(self) -> bool:
        """Return whether the table is missing, or has no rows and no pending merge."""
        return not self.exists() or (
            not self.journal.commit().marker and self.table.is_empty()
        )

    def read(self) -> DataFrame:
        """Return the rows currently visible to catalog readers."""
        return self.table.read()

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite all rows."""
        self._close_journal()
        return self.table.overwrite(df)

    def restart(self) -> None:
        """Remove all rows. A missing table is not created."""
        self._close_journal()
        self.table.truncate()

    def merge(self, batch: DataFrame, removed: str | None = None) -> int:
        """Merge a batch and return its row count. Batches with duplicate keys are rejected."""
        with temporary_folder(self.table.spark) as folder:
            batch, observation = observe_row_count(batch)
            batch = materialize(batch, folder)
            require_unique_keys(batch, self.keys)
            if not self.exists():
                return self.overwrite(drop_deleted_rows(batch, removed))
            self._apply_journal()
            if self.newest_by:
                candidates_df = filter_upsert_candidates(
                    self.read(), batch, self.keys, self.newest_by
                )
                batch = materialize(candidates_df, folder)
            if self.table.provider in FORMATS_WITH_MERGE:
                self._merge_by_format(batch, removed)
            else:
                self._write_journal(batch, removed)
                self._apply_journal()
        return observation.get["rows"]

    def _merge_by_format(self, batch: DataFrame, removed: str | None) -> None:
        merge_condition = all_of(
            F.col(f"batch.{key}").eqNullSafe(F.col(f"{self.name}.{key}"))
            for key in self.keys
        )
        is_deleted = is_true(F.col(f"batch.{removed}")) if removed else F.lit(False)
        writer = (
            batch.alias("batch")
            .mergeInto(self.name, merge_condition)
            .whenMatched(is_deleted)
            .delete()
        )
        writer.whenMatched().updateAll().whenNotMatched(~is_deleted).insertAll().merge()

    def _write_journal(self, batch: DataFrame, removed: str | None) -> None:
        """Journal the merged contents of every partition the batch writes to or removes rows from."""
        current_df = self.read()
        if extra_columns := set(batch.columns) - {*current_df.columns, removed}:
            raise ValueError(
                f"table {self.name} lacks the columns {sorted(extra_columns)}"
            )
        partition_columns = (
            F.col(name).cast("string") for name in self.table.partition_by
        )
        partition_key = F.array(*partition_columns).cast("array<string>")
        matched_df = join_one_to_one(
            current_df, batch.select(*self.keys), self.keys, "left_semi"
        )
        upserts_df = drop_deleted_rows(batch, removed)
        partitions_df = (
            matched_df.select(partition_key)
            .union(upserts_df.select(partition_key))
            .distinct()
            .toDF("of")
        )
        # This collects one row per partition, which is no more than the catalog itself lists.
        partitions_by_json = dict(partitions_df.select(F.to_json("of"), "of").collect())
        if partitions_by_json:
            affected_df = current_df.filter(
                F.to_json(partition_key).isin(*partitions_by_json)
            )
            merged_df = upsert(affected_df, batch, self.keys, removed=removed)
            self.journal.overwrite(merged_df, marker=list(partitions_by_json.values()))

    def _apply_journal(self) -> None:
        affected_partitions = self.journal.commit().marker
        if not affected_partitions:
            return
        journal_df = self.journal.read()
        self.table.overwrite_partitions(journal_df)
        if self.table.partition_by:
            partition_columns = [
                F.col(name).cast("string") for name in self.table.partition_by
            ]
            written_partitions = set(
                map(tuple, journal_df.select(partition_columns).distinct().collect())
            )
            for partition_values in (
                set(map(tuple, affected_partitions)) - written_partitions
            ):
                self.table.empty_partition(partition_values)
        self._close_journal()

    def _close_journal(self) -> None:
        self.journal.truncate(marker=[])
        self.journal.expire_versions(keep=1)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
