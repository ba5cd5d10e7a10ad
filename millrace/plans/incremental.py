"""Incremental job control flow: run a full load, an incremental load or skip, then checkpoint.

The checkpoint is saved last and records the version that was read, not the latest at commit time.
An interrupted job first replays the same load, which is safe because merges are idempotent, and
then continues.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.changes import compute_deltas
from millrace.operators.dedup import earliest_per_key
from millrace.operators.joins import (
    skew_safe_join,
    null_safe_semi_join,
    filter_unmatched_keys,
)
from millrace.run import JobReport, LoadType, report
from millrace.storage.keyed_table import KeyedTable, MergeTarget
from millrace.storage.scratch import (
    materialize,
    materialize_temporarily,
    temporary_folder,
)
from millrace.storage.table import MissingTableError, Table
from millrace.storage.warehouse import (
    PINNED_VERSIONS_DIR,
    ConsumerCheckpoint,
    Warehouse,
)

Counts = dict[str, int]


@dataclass(frozen=True)
class Consumer:
    """A merge target and the checkpoint tracking its last processed source version."""

    target: MergeTarget
    progress: ConsumerCheckpoint

    @classmethod
    def named(cls, warehouse: Warehouse, name: str, keys: Sequence[str]) -> "Consumer":
        """Create a consumer whose target table and checkpoint share the given name."""
        return cls(warehouse.keyed_table(name, keys), warehouse.progress(name))

    def restart(self) -> None:
        """Reset the checkpoint and truncate the target, retaining only the empty version."""
        self.progress.reset()
        self.target.restart()

    def advance(
        self,
        version: Any,
        load_all: Callable[[], Counts],
        load_changes: Callable[[Any, Any], Counts | None],
        is_readable: Callable[[Any], bool],
        reload_if_empty: bool = True,
        pins: dict[str, int] | None = None,
    ) -> JobReport:
        """Update the target to the given source ``version``.

        ``load_changes`` takes an old and a new version, and returns ``None`` if no rows changed.
        If a required version is no longer readable, a full reload runs instead.
        ``pins`` maps warehouse tables to the versions maintenance must retain for the next run.
        """
        committed = self.progress.position()
        desired = {"version": version} | ({PINNED_VERSIONS_DIR: pins} if pins else {})
        positions = self.progress.stops_until(desired)
        is_target_missing = (
            self.target.is_empty() if reload_if_empty else not self.target.exists()
        )
        is_initial_load = committed is None or is_target_missing
        if not is_initial_load and positions == [committed]:
            return report(self.target.name, LoadType.SKIPPED)
        if is_initial_load or not all(
            is_readable(position["version"]) for position in [committed, *positions]
        ):
            self.progress.reset()
            counts = load_all()
            self.progress.save(desired)
            load_type = LoadType.INITIAL if is_initial_load else LoadType.FULL
            return report(self.target.name, load_type, **counts)
        totals = Counter()
        for position in positions:
            with self.progress.loading(position) as start:
                totals.update(load_changes(start["version"], position["version"]))
        load_type = LoadType.INCREMENTAL if totals else LoadType.SKIPPED
        return report(self.target.name, load_type, **totals)


def recompute_groups(
    target: MergeTarget,
    changed_rows: DataFrame,
    rebuild: Callable[[DataFrame], DataFrame],
) -> Counts | None:
    """Upsert recomputed rows for the keys in ``changed_rows``, and delete keys with no rows left.

    ``rebuild`` takes those keys and returns their new rows. Nothing is written if no keys changed.
    """
    with temporary_folder(changed_rows.sparkSession) as folder:
        changed_keys = materialize(changed_rows.select(target.keys).distinct(), folder)
        if changed_keys.isEmpty():
            return None
        # Add a tombstone for every changed key; a rebuilt row, if present, takes precedence.
        candidates = (
            rebuild(changed_keys)
            .withColumn("emptied", F.lit(False))
            .unionByName(
                changed_keys.withColumn("emptied", F.lit(True)),
                allowMissingColumns=True,
            )
        )
        batch = earliest_per_key(candidates, target.keys, ["emptied"])
        return {"groups_refreshed": target.merge(batch, removed="emptied")}


def refresh_summary_from_table(
    source: Table | KeyedTable,
    consumer: Consumer,
    summarize: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> JobReport:
    """Keep the target equal to ``summarize(prepare(source))`` by recomputing only changed keys.

    ``prepare`` must be a row-wise transformation that outputs the target's key columns.
    ``summarize`` must return at most one row per key, computed only from that key's rows.
    """
    if not source.exists():
        raise MissingTableError(f"table {source.name} does not exist")
    version = source.version()

    def load_all() -> Counts:
        return {
            "rows_loaded": consumer.target.overwrite(
                summarize(prepare(source.read(version)))
            )
        }

    def load_changes(old_version: Any, new_version: Any) -> Counts | None:
        def rebuild(changed_keys: DataFrame) -> DataFrame:
            return summarize(
                null_safe_semi_join(
                    prepare(source.read(new_version)),
                    changed_keys,
                    changed_keys.columns,
                )
            )

        deltas = compute_deltas(*source.differing_rows(old_version, new_version))
        return recompute_groups(consumer.target, prepare(deltas), rebuild)

    pins = {source.name: version}
    return consumer.advance(
        version, load_all, load_changes, source.has_version, pins=pins
    )


@contextmanager
def track_unprocessed_rows(
    df: DataFrame, id_column: str, processed_ids: Table, afresh: bool = False
) -> Iterator[DataFrame | None]:
    """Yield rows whose ID is not in ``processed_ids``, or ``None``, and record the IDs on success.

    Unlike a timestamp watermark, this never misses late-arriving rows. Only IDs are compared. With
    ``afresh``, all rows are yielded and the previously processed IDs are overwritten.
    """
    ids = df.select(id_column).distinct()
    if afresh or not processed_ids.exists():
        yield df
        processed_ids.overwrite(ids)
        return
    with materialize_temporarily(
        filter_unmatched_keys(ids, processed_ids.read(), id_column)
    ) as new_ids:
        if new_ids.isEmpty():
            yield None
        else:
            yield skew_safe_join(df, new_ids, [id_column], "left_semi")
            processed_ids.append(new_ids)
