"""Per-consumer state that summarizes the history already processed, to avoid rereading commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.changes import DELTA_COLUMN
from millrace.sources.versioned import VersionedSource
from millrace.storage.keyed_table import KeyedTable
from millrace.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RowBalances:
    """The net count (inserts minus deletes) of each distinct row as of one snapshot.

    Negative balances are kept too, so the delete of a row that was never inserted still cancels a
    later insert. Balances are only an optimization: if they are not at the required snapshot, for
    example after an interrupted run, the source's history is read instead.
    """

    table: KeyedTable

    @classmethod
    def of(
        cls, warehouse: Warehouse, consumer: str, source: VersionedSource
    ) -> "RowBalances":
        """Return the named consumer's balances for a source."""
        return cls(warehouse.keyed_table(f"{consumer}_balances", source.columns))

    def history_since(
        self, source: VersionedSource, snapshot: int | None
    ) -> VersionedSource:
        """Return a source valid from ``snapshot`` onward, seeded from the balances if possible."""
        if snapshot is None or self.table.position() != snapshot:
            return source
        return source.opened_with(snapshot, self.table.read())

    def advance(self, source: VersionedSource, snapshot: int | None) -> None:
        """Update the balances to ``snapshot``, reading only unprocessed commits where possible."""
        stored_snapshot = self.table.position()
        if stored_snapshot == snapshot and self.table.exists():
            return
        if (
            stored_snapshot is None
            or not source.has_version(stored_snapshot)
            or source.precedes(snapshot, stored_snapshot)
        ):
            self.table.overwrite(
                source.balances(snapshot).filter(F.col(DELTA_COLUMN) != 0), snapshot
            )
            return
        history = self.history_since(source, stored_snapshot).around_changes(
            stored_snapshot, snapshot, source.columns
        )
        updates = history.balances(snapshot).withColumn(
            "settled", F.col(DELTA_COLUMN) == 0
        )
        self.table.merge(updates, "settled", snapshot)


def read_snapshot_as_deltas(
    source: VersionedSource, snapshot: int | None, balances: RowBalances | None
) -> DataFrame:
    """Return a snapshot's distinct rows and their counts as a delta DataFrame, for a full load."""
    if balances is None:
        return source.deltas(None, snapshot)
    balances.advance(source, snapshot)
    return balances.table.read().filter(F.col(DELTA_COLUMN) > 0)


@contextmanager
def open_incremental_history(
    source: VersionedSource,
    from_snapshot: int | None,
    to_snapshot: int | None,
    balances: RowBalances | None,
) -> Iterator[VersionedSource]:
    """Yield the history needed for a load between two snapshots, then advance the balances."""
    if balances is None:
        yield source
    else:
        yield balances.history_since(source, from_snapshot)
        balances.advance(source, to_snapshot)
