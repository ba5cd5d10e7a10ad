"""Web archives stored as bundles of seekable Zstandard frames, with an index for random access.

An archive is a folder: ``bundles`` holds ``.warc.zst`` files, and the Parquet table ``index`` maps
each record ID to its bundle, frame and offset within that frame. Tasks read and write the bundles
directly, on any shared file system that PyArrow supports.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import slice_ranges
from millrace.llm.corpus import join_decisions
from millrace.llm.groups import TwoPhaseAggregate, with_group_totals
from millrace.llm.seekable import SeekableReader, SeekableWriter
from millrace.llm.text import text_or_empty
from millrace.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from millrace.operators.skew import get_shuffle_partitions
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, materialize_temporarily

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGE_KEY = ("page_id", "page_hash")
# SHA-1 collisions can be crafted, so payloads must also match on a second hash.
_PAYLOAD_KEY = ("payload_digest", "payload_hash")
_FRAMES_PER_READ = 16
_MAX_BUNDLE_RECORDS = 250_000


@dataclass(frozen=True)
class BundleFormat:
    """Bundle settings: uncompressed bytes per frame, compressed bytes per bundle and Zstandard level."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive in a folder accessible to all executors."""

    folder: Folder
    bundle_format: BundleFormat = BundleFormat()
    min_revisit_bytes: int = 1000

    def write(self, pages: DataFrame, captured_at: datetime) -> None:
        """Write a new archive with one record per (``page_id``, ``url``, ``html``) row.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest ID, then the largest URL, is written as a response record and the others as revisit
        records. Null HTML becomes an empty payload, an empty URL reads back as null, and null IDs
        sort lowest. Duplicate rows are all written and share a record ID. Empty input produces an
        archive with no bundles.

        Each task attempt uses unique bundle names and the index is committed last. Bundles orphaned
        by a failed attempt are never indexed, so readers do not see them.
        """
        prepared_df = _prepare_pages(pages)
        large_pages_df = prepared_df.where(
            F.col("payload_bytes") >= self.min_revisit_bytes
        )
        with materialize_temporarily(
            large_pages_df.select(*_PAGE_KEY, "url", *_PAYLOAD_KEY)
        ) as candidates_df:
            revisits_df = materialize(_find_revisits(candidates_df))
        write_bundles = partial(
            _write_bundles,
            uri=self._bundles_uri(),
            bundle_format=self.bundle_format,
            date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        )
        records_df = join_decisions(
            prepared_df.drop("payload_hash"), revisits_df, "left", _PAGE_KEY
        )
        index_df = records_df.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA))
        index_df.write.parquet((self.folder / "index").path)

    def index(self) -> DataFrame:
        """Return the index of record locations. Filter or join it to select records for ``read``."""
        reader = self.folder.spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
        return reader.parquet((self.folder / "index").path)

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index rows (default: all), loading only the required frames.

        A revisit record has a null ``payload``, but the length and digest of the original payload.
        """
        entries = self.index() if entries is None else entries
        # Index rows are far smaller than their records, so fix the partition count to prevent coalescing.
        num_partitions = get_shuffle_partitions(self.folder.spark)
        return (
            entries.select("bundle", "frame", "offset", "length")
            .repartition(
                num_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(_read_records, uri=self._bundles_uri()),
                from_arrow_schema(RECORD_SCHEMA),
            )
        )

    def _bundles_uri(self) -> str:
        return (self.folder / "bundles").arrow_uri()


def _prepare_pages(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        F.xxhash64(payload, F.isnull("url"), "url").alias("page_hash"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        F.xxhash64(payload).alias("payload_hash"),
    )


def _find_revisits(candidates_df: DataFrame) -> DataFrame:
    page_ref = F.struct("page_id", "url")
    aggregates = {
        "original": TwoPhaseAggregate(F.max(page_ref), F.max),
        "pages": TwoPhaseAggregate(F.count("*"), F.sum),
    }
    duplicates_df = with_group_totals(
        candidates_df, _PAYLOAD_KEY, _PAGE_KEY, aggregates, F.col("pages") > 1
    )
    return (
        duplicates_df.where(F.col("original") != page_ref)
        .select(*_PAGE_KEY, "original")
        .distinct()
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], uri: str, bundle_format: BundleFormat, date: str
) -> Iterator[pa.RecordBatch]:
    filesystem, bundles_dir = pyarrow.fs.FileSystem.from_uri(uri)
    pages = (
        page
        for batch in batches
        for row_slice in slice_ranges(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        bundle_name = (
            f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        )
        entries = []
        filesystem.create_dir(bundles_dir)
        with filesystem.open_output_stream(
            f"{bundles_dir}/{bundle_name}", compression=None
        ) as sink:
            writer = SeekableWriter(
                sink, bundle_format.frame_bytes, bundle_format.level
            )
            for page in islice(chain([first_page], pages), _MAX_BUNDLE_RECORDS):
                record = format_record(page, date)
                identifier = record_id(
                    page["page_id"], page["url"], page["payload_digest"]
                )
                frame_index, offset = writer.add(record)
                entries.append(
                    (
                        identifier,
                        page["page_id"],
                        bundle_name,
                        frame_index,
                        offset,
                        len(record),
                    )
                )
                if writer.written_bytes >= bundle_format.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries, strict=True)), schema=INDEX_SCHEMA)


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, bundles_dir = pyarrow.fs.FileSystem.from_uri(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundles_dir}/{bundle_name}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                spans = map(itemgetter("offset", "length"), frame_entries)
                records = [
                    parse_record(frame[offset : offset + length])
                    for offset, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
