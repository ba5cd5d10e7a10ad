"""Path-based tables with one row per key, updated by copy-on-write merges.

Each table is partitioned into buckets by a hash of its key. A merge rewrites the affected buckets
and publishes them in a single commit, so reading the table is always a plain scan.
"""

import math
from collections.abc import Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.frames import estimate_size_bytes
from millrace.operators.merge import upsert, drop_deleted_rows
from millrace.storage.folder import Folder
from millrace.storage.schema import evolve_schema
from millrace.storage.scratch import materialize_temporarily
from millrace.storage.table import Table

KEY_BUCKET = "key_bucket"
BUCKET_BYTES_SETTING = "spark.millrace.mergeBucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 1024 * 1024


class MergeTarget(Protocol):
    """The interface for the target table of an incremental job."""

    name: str
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table exists."""

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite all rows and return the number of rows written."""

    def merge(self, batch: DataFrame, removed: str | None = None) -> int:
        """Upsert a batch with unique keys, deleting the keys flagged by the ``removed`` column."""

    def restart(self) -> None:
        """Permanently remove all rows. A missing table is not created."""


class KeyedTable:
    """A hash-bucketed merge target with null-safe key comparison.

    An upsert replaces the entire row for its key. With ``newest_by``, the incoming row must be
    greater than or equal to the existing row by those columns or SQL expressions, so batches may
    arrive out of order. A write may include a checkpoint ``position``, committed with its rows.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], newest_by: Sequence[str] = ()
    ):
        self.name = folder.name
        self.keys = list(keys)
        self.newest_by = list(map(F.expr, newest_by))
        self._table = Table(folder, [KEY_BUCKET])
        if self._layout().get("keys", self.keys) != self.keys:
            raise ValueError(f"table {self.name} is keyed by {self._layout()['keys']}")

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return self._table.version()

    def has_version(self, version: int) -> bool:
        """Return whether a version is still readable. Merges never expire versions."""
        return self._table.has_version(version)

    def position(self) -> Any:
        """Return the checkpoint position committed by the last write."""
        return self._layout().get("position")

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._table.exists()

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows, without scanning any data."""
        return self._table.is_empty()

    def read(self, version: int | None = None) -> DataFrame:
        """Return the rows of a version, defaulting to the current one."""
        return self._table.read(version).drop(KEY_BUCKET)

    def differing_rows(self, old_version: int, new_version: int) -> list[DataFrame]:
        """Return the rows of both versions, excluding the buckets they share."""
        return [
            df.drop(KEY_BUCKET)
            for df in self._table.differing_rows(old_version, new_version)
        ]

    def overwrite(self, df: DataFrame, position: Any = None) -> int:
        """Overwrite the table with ``df`` as a single bucket. ``df`` must have unique keys."""
        bucketed_df = df.withColumn(KEY_BUCKET, self._bucket(1))
        return self._table.overwrite(
            bucketed_df, self._marker(1, position), arranged=True
        )

    def merge(
        self, batch: DataFrame, removed: str | None = None, position: Any = None
    ) -> int:
        """Upsert a batch with unique keys and return its row count. Create the table if needed.

        ``removed`` names a boolean column that flags the keys to delete; it is not stored. The
        merge rebuckets the table once the average bucket exceeds twice the target size.
        """
        if not self.exists():
            return self.overwrite(drop_deleted_rows(batch, removed), position)
        current_df = self._table.read()
        num_buckets = self._layout()["buckets"]
        evolve_schema(current_df.schema, batch.schema, required=self.keys)
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.collect_set(
            self._bucket(num_buckets)
        ).alias("buckets")
        with materialize_temporarily(batch.observe(observation, *metrics)) as changes:
            affected_buckets, target_num_buckets = observation.get[
                "buckets"
            ], self._buckets_needed(current_df)
            if target_num_buckets > 2 * num_buckets:
                affected_buckets, num_buckets = range(num_buckets), target_num_buckets
            affected_df = current_df.filter(
                F.col(KEY_BUCKET).isin(*affected_buckets)
            ).drop(KEY_BUCKET)
            merged_df = upsert(affected_df, changes, self.keys, self.newest_by, removed)
            self._table.overwrite_partitions(
                merged_df.withColumn(KEY_BUCKET, self._bucket(num_buckets)),
                arranged=num_buckets == 1,
                even_if_empty=[f"{KEY_BUCKET}={bucket}" for bucket in affected_buckets],
                marker=self._marker(num_buckets, position),
            )
        return observation.get["rows"]

    def restart(self) -> None:
        """Commit an empty version and expire all earlier ones. A missing table is not created."""
        self._table.truncate(marker=self._layout() | {"position": None})
        self._table.expire_versions(keep=1)

    def _layout(self) -> dict:
        return self._table.commit().marker or {}

    def _bucket(self, num_buckets: int) -> Column:
        bucket_id = F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets)).cast("int")
        return bucket_id if num_buckets > 1 else F.lit(0)

    def _buckets_needed(self, df: DataFrame) -> int:
        bucket_bytes = df.sparkSession.conf.get(
            BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)
        )
        return math.ceil(estimate_size_bytes(df) / int(bucket_bytes))

    def _marker(self, num_buckets: int, position: Any) -> dict:
        return {"keys": self.keys, "buckets": num_buckets, "position": position}
