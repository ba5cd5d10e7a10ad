"""Write, delete and scan key-value store items from Spark tasks.

Puts and deletes are idempotent, so a task that fails partway through can be retried safely.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from millrace.functions.predicates import all_of, is_true
from millrace.keyvalue.items import (
    MAX_ITEM_BYTES,
    PAYLOAD_COLUMN,
    is_within_size_limit,
    pack_items,
    unpack_items,
)
from millrace.keyvalue.store import ExponentialBackoff, KeyValueStore
from millrace.operators.dedup import SortOrder, latest_per_key
from millrace.run import JobReport, LoadType, report
from millrace.session import limit_python_batch_size
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.storage.scratch import materialize_temporarily
from millrace.storage.table import Table

IS_DELETE_COLUMN = "is_delete"


class StoreLoader:
    """Bulk loader for items defined by ``attributes``, a schema or a list of string column names.

    The store defines the key attributes. The ``payload`` attribute, if present, is gzipped. Item
    size is the total size of the attribute names and values, unless ``item_size`` overrides it.
    Requests with a null or empty key and puts larger than ``max_item_bytes`` are rejected: they are
    not applied, and their keys and size, but not their payload, are appended to ``rejects``.
    """

    def __init__(
        self,
        store: KeyValueStore,
        attributes: StructType | Sequence[str],
        rejects: Table,
        payload: str = PAYLOAD_COLUMN,
        max_item_bytes: int = MAX_ITEM_BYTES,
        backoff: ExponentialBackoff | None = None,
        item_size: Column | None = None,
    ):
        if not isinstance(attributes, StructType):
            attributes = StructType(
                [StructField(name, StringType()) for name in attributes]
            )
        self.spark: SparkSession = rejects.spark
        self.store = store
        self.keys = list(store.key_names)
        self.schema = attributes
        self.attributes = attributes.names
        self.item_size = item_size
        self.rejects = rejects
        self.payload = payload
        self.max_item_bytes = max_item_bytes
        self.backoff = backoff or ExponentialBackoff()

    def load(
        self,
        puts_df: DataFrame,
        deletes_df: DataFrame,
        first_run: bool = False,
        put_order: SortOrder = (),
    ) -> JobReport:
        """Apply the puts, ordered by ``put_order``, followed by the deletes.

        Only the last valid request for each key is sent. Deletes are skipped on the first run.
        """
        if puts_df is None or deletes_df is None:
            raise ValueError(
                "a load needs its write set and its delete set, even if they are empty"
            )
        requests_df = puts_df.withColumn(IS_DELETE_COLUMN, F.lit(False))
        if not first_run:
            delete_requests_df = deletes_df.select(
                *self.keys, F.lit(True).alias(IS_DELETE_COLUMN)
            )
            requests_df = requests_df.unionByName(
                delete_requests_df, allowMissingColumns=True
            )
        with self.screened(requests_df) as (valid_df, rejected_count):
            order_by = [IS_DELETE_COLUMN, *(put_order or self.attributes)]
            counts = self.send(latest_per_key(valid_df, self.keys, order_by))
        load_type = LoadType.INITIAL if first_run else LoadType.INCREMENTAL
        return report("store_load", load_type, **counts, rejected=rejected_count)

    @contextmanager
    def screened(
        self, requests_df: DataFrame, batch_id: int | None = None
    ) -> Iterator[tuple[DataFrame, int]]:
        """Pack requests once, quarantine invalid ones, and yield the valid rows and reject count."""
        has_key = is_true(all_of(key_col != "" for key_col in self._key_texts()))
        is_valid = has_key & (
            F.col(IS_DELETE_COLUMN) | is_within_size_limit(self.max_item_bytes)
        )
        items_df = pack_items(requests_df, self.attributes, self.payload)
        if self.item_size is not None:
            items_df = items_df.withColumn("item_bytes", self.item_size)
        with limit_python_batch_size(items_df.sparkSession), materialize_temporarily(
            items_df
        ) as packed_df:
            summary_df = packed_df.select(*self.keys, IS_DELETE_COLUMN, "item_bytes")
            reason = "empty key or oversized item"
            _, rejected_count = quarantine_invalid_rows(
                summary_df, is_valid, self.rejects, reason, batch_id
            )
            yield packed_df.where(is_valid), rejected_count

    def send(self, requests_df: DataFrame) -> dict[str, int]:
        """Send packed requests, which must be unique by key, and return written and deleted counts.

        Requests are hash-partitioned on the full key to spread a hot partition key across all
        writers. Each writer sends its puts before its deletes.
        """
        partition_id = (
            F.crc32(F.concat(*self._key_texts()).cast("binary")) % self.store.segments
        )
        counts_df = (
            requests_df.select(
                IS_DELETE_COLUMN,
                *(name for name in self.attributes if name in requests_df.columns),
            )
            .repartitionById(self.store.segments, partition_id.cast("int"))
            .sortWithinPartitions(IS_DELETE_COLUMN)
            .mapInArrow(
                _make_sender(self.store, self.backoff), "written long, deleted long"
            )
        )
        totals_df = counts_df.agg(
            *(F.sum(name).alias(name) for name in counts_df.columns)
        ).fillna(0)
        with limit_python_batch_size(totals_df.sparkSession):
            return totals_df.first().asDict()

    def read(self) -> DataFrame:
        """Read all items from the store, decompressing the payload."""
        items_df = self._scan(self.attributes)
        if self.payload not in self.attributes:
            return items_df
        return items_df.withColumn(self.payload, F.col(self.payload).cast("string"))

    def truncate(self) -> JobReport:
        """Scan the store and delete every item. Raise ``RuntimeError`` if any remain."""
        # Materialize the keys: a scan recomputed after executor loss would miss already deleted items.
        with materialize_temporarily(self._scan(self.keys)) as keys_df:
            deleted_count = self.send(
                keys_df.withColumn(IS_DELETE_COLUMN, F.lit(True))
            )["deleted"]
        if remaining_count := self._scan(self.keys).count():
            raise RuntimeError(
                f"the store still holds {remaining_count} items after deleting {deleted_count}"
            )
        return report("store_truncate", deleted=deleted_count)

    def _key_texts(self) -> list[Column]:
        return [F.col(name).cast("string") for name in self.keys]

    def _scan(self, columns: Sequence[str]) -> DataFrame:
        types = {field.name: field.dataType for field in self.schema} | {
            self.payload: BinaryType()
        }
        schema = StructType([StructField(name, types[name]) for name in columns])
        store = self.store
        payload = self.payload
        arrow_schema = to_arrow_schema(schema)

        def scan_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in batch["id"].to_pylist():
                    for page in store.scan(segment, arrow_schema):
                        yield from unpack_items(page, payload)

        segments_df = self.spark.range(store.segments, numPartitions=store.segments)
        return segments_df.mapInArrow(scan_segments, schema)


def _make_sender(store: KeyValueStore, backoff: ExponentialBackoff) -> Callable:
    def send_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_delete_index = batch[IS_DELETE_COLUMN].false_count
            puts = batch.slice(0, first_delete_index).drop_columns(IS_DELETE_COLUMN)
            deletes = batch.slice(first_delete_index).select(list(store.key_names))
            for operation, requests in ((store.put, puts), (store.delete, deletes)):
                for start in range(0, len(requests), store.batch_size):
                    backoff.send(operation, requests.slice(start, store.batch_size))
            yield pa.record_batch({"written": [len(puts)], "deleted": [len(deletes)]})

    return send_batches
