"""Read a versioned table from its changelog and snapshot list.

A row's count in a snapshot is its cumulative inserts minus deletes, floored at zero. Every read
first aggregates these per distinct row, so duplicate rows never accumulate in a single task.
Snapshots are referenced by ID, and ``None`` refers to the empty table before the first commit.
"""

from collections.abc import Callable, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.frames import get_broadcast_threshold, can_broadcast
from millrace.functions.predicates import any_of
from millrace.functions.times import timestamp_literal
from millrace.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    DELTA_COLUMN,
    INSERT,
    deltas_to_changes,
    change_weight,
    get_data_columns,
    repeat_rows,
)
from millrace.operators.joins import skew_safe_join, null_safe_semi_join
from millrace.operators.snapshots import SNAPSHOT_ORDER, with_step_numbers

_COMMIT_COLUMN = "commit_snapshot_id"
_ROW_HASH_COLUMN = "_row_hash"
_HASH_BYTES = 8


class VersionedSource:
    """A reader for a table's version history. Reads never advance a consumer's tag.

    Set ``balanced`` if the changelog is guaranteed never to delete a nonexistent row, for example
    when it was written by a table format. Diffing two snapshots then reads only the commits
    between them instead of the full history.
    """

    def __init__(
        self, changelog: DataFrame, snapshots: DataFrame, balanced: bool = False
    ):
        self.columns = get_data_columns(changelog)
        self.changelog = changelog
        self.snapshots = snapshots
        self.balanced = balanced
        self._commit_times: dict[int | None, datetime | None] = {None: None}

    def latest(self) -> int | None:
        """Return the latest snapshot by commit time, which may not have the highest ID."""
        return self._newest(F.lit(True))

    def tagged(self, consumer: str) -> int | None:
        """Return the latest snapshot that ``consumer`` has processed."""
        return self._newest(F.array_contains("consumer_tags", consumer))

    def at(self, timestamp: datetime | str) -> int | None:
        """Return the latest snapshot committed at or before ``timestamp``."""
        return self._newest(F.col("committed_at") <= timestamp_literal(timestamp))

    def next_after(self, snapshot_id: int | None) -> int | None:
        """Return the next snapshot, or ``snapshot_id`` if it is already the latest."""
        next_id = self._first(~self.up_to(snapshot_id), F.asc)
        return snapshot_id if next_id is None else next_id

    def has_version(self, snapshot_id: int | None) -> bool:
        """Return whether the snapshot is still in the table's history."""
        if snapshot_id not in self._commit_times:
            self._newest(F.col("snapshot_id") == snapshot_id)
        return snapshot_id in self._commit_times

    def committed_at(self, snapshot_id: int | None) -> datetime | None:
        """Return the snapshot's commit time."""
        if not self.has_version(snapshot_id):
            raise LookupError(f"snapshot {snapshot_id} is not in the table's history")
        return self._commit_times[snapshot_id]

    def precedes(self, left_id: int | None, right_id: int | None) -> bool:
        """Return whether snapshot ``left_id`` was committed before ``right_id``."""
        if left_id is None or right_id is None:
            return right_id is not None
        return (self.committed_at(left_id), left_id) < (
            self.committed_at(right_id),
            right_id,
        )

    def up_to(self, snapshot_id: int | None) -> Column:
        """Return a predicate matching snapshots up to and including ``snapshot_id``."""
        if snapshot_id is None:
            return F.lit(False)
        commit_time = F.col("committed_at")
        cutoff = timestamp_literal(self.committed_at(snapshot_id))
        return (commit_time < cutoff) | (
            (commit_time == cutoff) & (F.col("snapshot_id") <= snapshot_id)
        )

    def as_it_stood(self, snapshot_id: int | None) -> "VersionedSource":
        """Return the source as of ``snapshot_id``, excluding later snapshots."""
        visible_snapshots = self.snapshots.filter(self.up_to(snapshot_id))
        return VersionedSource(self.changelog, visible_snapshots, self.balanced)

    def within(self, keys_df: DataFrame) -> "VersionedSource":
        """Filter the history to rows that match ``keys_df`` on all of its columns."""
        return self._narrowed(
            null_safe_semi_join(self.changelog, keys_df, keys_df.columns)
        )

    def around_changes(
        self, old_id: int | None, new_id: int | None, columns: Sequence[str]
    ) -> "VersionedSource":
        """Try to prune the history to rows matching a change between the snapshots on ``columns``.

        If the hashes of the changes are small enough to broadcast, unrelated rows of a large
        history are dropped at the scan and never shuffled. Otherwise the full history is returned.
        """
        self._require_order(old_id, new_id)
        if old_id is None or can_broadcast(self.changelog):
            return self
        hashed_df = self.changelog.withColumn(_ROW_HASH_COLUMN, F.xxhash64(*columns))
        changed_df = hashed_df.filter(
            self._in_commits(self.up_to(new_id) & ~self.up_to(old_id))
        )
        if changed_df.count() * _HASH_BYTES > get_broadcast_threshold(
            changed_df.sparkSession
        ):
            return self
        pruned_df = hashed_df.join(
            F.broadcast(changed_df.select(_ROW_HASH_COLUMN)),
            _ROW_HASH_COLUMN,
            "left_semi",
        )
        return self._narrowed(pruned_df.drop(_ROW_HASH_COLUMN))

    def opened_with(self, snapshot_id: int, net_counts: DataFrame) -> "VersionedSource":
        """Return the history with all commits through ``snapshot_id`` replaced by ``net_counts``."""
        baseline_df = deltas_to_changes(net_counts).withColumn(
            _COMMIT_COLUMN, F.lit(snapshot_id).cast("long")
        )
        later_changes = self.changelog.filter(
            self._in_commits(~self.up_to(snapshot_id))
        )
        return self._narrowed(
            later_changes.unionByName(baseline_df, allowMissingColumns=True)
        )

    def balances(self, snapshot_id: int | None) -> DataFrame:
        """Return each row's inserts minus deletes as deltas, including zero and negative counts."""
        return self._net_changes({DELTA_COLUMN: self.up_to(snapshot_id)}).fillna(
            0, [DELTA_COLUMN]
        )

    def copies(self, **snapshots: int | None) -> DataFrame:
        """Return each distinct row with its count in each snapshot, one column per keyword."""
        snapshot_filters = {
            name: self.up_to(snapshot_id) for name, snapshot_id in snapshots.items()
        }
        return self._net_changes(snapshot_filters).withColumns(
            {name: F.greatest(name, F.lit(0)) for name in snapshots}
        )

    def read(self, snapshot_id: int | None) -> DataFrame:
        """Return the rows of a snapshot, including duplicates."""
        return repeat_rows(self.copies(_copies=snapshot_id), "_copies")

    def deltas(self, old_id: int | None, new_id: int | None) -> DataFrame:
        """Return the deltas between two snapshots. Raise ``ValueError`` for a reversed range."""
        self._require_order(old_id, new_id)
        if self.balanced:
            changes = self._net_changes(
                {DELTA_COLUMN: self.up_to(new_id) & ~self.up_to(old_id)}
            )
        else:
            row_counts = self.around_changes(old_id, new_id, self.columns).copies(
                _old=old_id, _new=new_id
            )
            changes = row_counts.select(
                *self.columns, (F.col("_new") - F.col("_old")).alias(DELTA_COLUMN)
            )
        return changes.filter(F.col(DELTA_COLUMN) != 0)

    def timeline(self, snapshot_filter: Column) -> DataFrame:
        """Track each distinct row across the numbered snapshots matching ``snapshot_filter``.

        A row appears once for each selected snapshot where it has changes since the previous one.
        The result includes ``step``, ``snapshot_id``, ``committed_at``, the ``inserts`` and
        ``deletes`` in that interval, and the counts before (``held_before``) and after (``held``).
        """
        steps = with_step_numbers(self.snapshots, snapshot_filter)
        step_ends = steps.filter("chosen").select("step", *SNAPSHOT_ORDER)
        commits = steps.select(F.col("snapshot_id").alias(_COMMIT_COLUMN), "step").join(
            step_ends.dropDuplicates(["step"]), "step"
        )
        net_change = F.col("inserts") - F.col("deletes")
        running_count = F.sum(net_change).over(self.per_row())
        return (
            skew_safe_join(self.changelog, commits, [_COMMIT_COLUMN], "inner")
            .groupBy(*self.columns, *step_ends.columns)
            .agg(
                F.count_if(F.col(CHANGE_TYPE_COLUMN) == INSERT).alias("inserts"),
                F.count_if(F.col(CHANGE_TYPE_COLUMN) == DELETE).alias("deletes"),
            )
            .withColumn(_ROW_HASH_COLUMN, F.xxhash64(*self.columns))
            .withColumns(
                {
                    "held_before": F.greatest(running_count - net_change, F.lit(0)),
                    "held": F.greatest(running_count, F.lit(0)),
                }
            )
        )

    def changes_at(self, snapshot_filter: Column) -> DataFrame:
        """Return each selected snapshot's net inserts and deletes since the previous selected one."""
        deltas = self.timeline(snapshot_filter).select(
            "snapshot_id",
            *self.columns,
            (F.col("held") - F.col("held_before")).alias(DELTA_COLUMN),
        )
        return deltas_to_changes(deltas).select(
            "snapshot_id", CHANGE_TYPE_COLUMN, *self.columns
        )

    def per_row(self) -> WindowSpec:
        """Return a window over each distinct row's timeline. It requires no additional shuffle."""
        return Window.partitionBy(_ROW_HASH_COLUMN, *self.columns).orderBy("step")

    def _require_order(self, old_id: int | None, new_id: int | None) -> None:
        if self.precedes(new_id, old_id):
            raise ValueError(
                f"the range is reversed: snapshot {new_id} precedes snapshot {old_id}"
            )

    def _in_commits(self, snapshot_filter: Column) -> Column:
        """Build a changelog predicate from literal commit IDs so the scan skips other commits."""
        id_rows = self.snapshots.filter(snapshot_filter).select("snapshot_id").collect()
        return F.col(_COMMIT_COLUMN).isin([row.snapshot_id for row in id_rows])

    def _narrowed(self, changelog: DataFrame) -> "VersionedSource":
        source = copy(self)
        source.changelog = changelog
        return source

    def _net_changes(self, snapshot_filters: dict[str, Column]) -> DataFrame:
        # If the changelog is partitioned by commit, dynamic partition pruning skips other commits.
        selected_snapshots = self.snapshots.filter(any_of(snapshot_filters.values()))
        commit_flags = selected_snapshots.groupBy(
            F.col("snapshot_id").alias(_COMMIT_COLUMN)
        ).agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in snapshot_filters.items()
            )
        )
        return (
            skew_safe_join(self.changelog, commit_flags, [_COMMIT_COLUMN], "inner")
            .groupBy(self.columns)
            .agg(
                *(
                    F.sum(F.when(F.col(name), change_weight())).alias(name)
                    for name in snapshot_filters
                )
            )
        )

    def _newest(self, condition: Column) -> int | None:
        return self._first(condition, F.desc)

    def _first(
        self, condition: Column, sort_order: Callable[[str], Column]
    ) -> int | None:
        sorted_df = self.snapshots.filter(condition).orderBy(
            *map(sort_order, SNAPSHOT_ORDER)
        )
        row = sorted_df.select(*SNAPSHOT_ORDER).first()
        if row is None:
            return None
        self._commit_times[row.snapshot_id] = row.committed_at
        return row.snapshot_id
