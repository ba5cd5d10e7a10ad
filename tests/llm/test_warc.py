"""Tests for writing and reading WARC archives."""

import hashlib
import struct
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from millrace.frames import create_small_frame
from millrace.llm.queries import archived_pages
from millrace.llm.seekable import SeekableReader
from millrace.llm.warc import BundleFormat, WebArchive
from millrace.llm.warc_records import parse_record
from millrace.storage.folder import Folder
from tests.llm.corpora import generate_text, table_rows, with_conflicting_columns
from tests.support import row_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 7, 1, tzinfo=UTC)
ROWS = [
    (n, f"https://example.org/{n}", f"\r\n\r\nWARC/1.1 {generate_text(n, 90)}")
    for n in range(60)
]


def written(spark, folder, rows):
    archive = WebArchive(Folder(spark, str(folder)), BundleFormat(3000, 6000))
    archive.write(
        with_conflicting_columns(
            create_small_frame(spark, rows, PAGES_SCHEMA).coalesce(2)
        ),
        CAPTURED_AT,
    )
    return archive


@pytest.fixture
def archive(spark, tmp_path):
    return written(spark, tmp_path / "100% of a crawl", ROWS)


def bundles(archive):
    return sorted(Path(archive.folder.path, "bundles").iterdir())


def test_archived_pages_match_reference_grouped_by_payload(spark, corpus_dir):
    ids_by_payload = defaultdict(list)
    for page_id, html in table_rows(corpus_dir, "pages", "page_id", "html"):
        ids_by_payload[(html or "").encode()].append(page_id)
    expected = []
    for payload, ids in ids_by_payload.items():
        for page_id in ids:
            is_revisit = len(payload) >= 1000 and page_id != max(ids)
            type_and_ref = ("revisit", max(ids)) if is_revisit else ("response", None)
            expected.append(
                (
                    page_id,
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                    *type_and_ref,
                )
            )
    assert row_multiset(archived_pages(spark, corpus_dir)) == row_multiset(expected)


def test_revisits_reference_original_response_with_null_and_duplicate_ids(
    spark, tmp_path, either_size
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (None, "u", large_html),
        *[(1, None, large_html)] * 2,
        (2, "a b", large_html),
    ]
    rows += [(3, "u", small_html), (4, "u", small_html), (None, "", None)]
    records = written(spark, tmp_path / "crawl", rows).read().collect()
    assert row_multiset(
        [(r.page_id, r.url, r.payload, r.refers_to) for r in records]
    ) == row_multiset(
        [
            (None, "u", None, 2),
            *[(1, None, None, 2)] * 2,
            (2, "a%20b", large_html.encode(), None),
        ]
        + [
            (3, "u", small_html.encode(), None),
            (4, "u", small_html.encode(), None),
            (None, None, b"", None),
        ]
    )
    (original_id,) = (record.record_id for record in records if record.page_id == 2)
    assert {record.refers_to_record for record in records} == {original_id, None}


def test_bundles_decompress_to_valid_warc_with_standard_zstd_reader(archive):
    assert len(bundles(archive)) > 2
    payloads = []
    for path in bundles(archive):
        data = path.read_bytes()
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert (descriptor, magic) == (0, 0x8F92EAB1)
        assert list(map(sum, zip(*frame_sizes, strict=True))) == [
            len(data) - 17 - 8 * num_frames,
            len(remaining),
        ]
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-07-01T00:00:00Z" in header
            )
            content_length = int(header.rpartition(b"Content-Length: ")[2])
            payloads.append(
                remaining[:content_length].split(b"\r\n\r\n", 1)[1].decode()
            )
            remaining = remaining[content_length + 4 :]
    assert sorted(payloads) == sorted(html for *_, html in ROWS)


def test_record_lookup_reads_only_its_own_frame(archive):
    entry = archive.index().filter("frame = 1 and offset > 0").first()
    # Deliberately corrupt the first frame of every bundle.
    for path in bundles(archive):
        path.write_bytes(bytes(50) + path.read_bytes()[50:])
    (record,) = archive.read(
        archive.index().filter(f"record_id = '{entry.record_id}'")
    ).collect()
    assert (record.record_id, record.payload.decode()) == (
        entry.record_id,
        ROWS[entry.page_id][2],
    )


def test_ignores_orphaned_bundle_from_failed_task(archive):
    first_bundle = bundles(archive)[0]
    first_bundle.with_name("000000-abandoned.warc.zst").write_bytes(
        first_bundle.read_bytes()
    )
    assert row_multiset(
        archive.read().selectExpr("page_id", "url", "string(payload)")
    ) == row_multiset(ROWS)


def test_rejects_truncated_files_and_records():
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(b"no table follows")))
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(b"WARC/1.1\r\nContent-Length: 99\r\n\r\ntoo short\r\n\r\n")
