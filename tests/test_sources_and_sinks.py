"""Tests for lossless file round trips, row quarantine and the error log."""

import gzip
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from millrace.frames import create_small_frame
from millrace.plans.coverage.delivery import error_quarantine_log
from millrace.plans.customers.cleaning import failed_step_log
from millrace.plans.portfolio.publishing import export_by_day
from millrace.sinks.error_log import StepGuard
from millrace.sinks.files import write_files
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.sources.files import read_files
from tests.support import row_multiset, make_input_df

# Synthetic strings that break naive quoting.
TEXTS = [
    None,
    "",
    " ",
    "a\r\nb",
    "\r",
    "\n",
    "x\\",
    '"',
    "''",
    'a"b,c',
    "\\N",
    "#x",
    "null",
    "é🚚",
]
SCHEMA = (
    "text string, id bigint, time timestamp_ntz, amount decimal(10,2), again string"
)


def make_edge_case_df(spark, ids):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    rows = [
        (text, row_id, timestamp, Decimal("-0.10"), text)
        for text in TEXTS
        for row_id in ids
    ]
    return create_small_frame(spark, [*rows, (None,) * 5], SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_file_export_round_trips_all_values_and_overwrites_previous_export(
    spark, tmp_path, file_format
):
    df = make_edge_case_df(spark, [1, 1])
    path = str(tmp_path / "export")
    for _ in range(2):
        assert write_files(df, path, file_format) == df.count()
    assert row_multiset(read_files(spark, path, file_format, SCHEMA)) == row_multiset(
        df
    )


@pytest.mark.parametrize(
    ("options", "suffix", "unpack"),
    [({}, ".gz", gzip.decompress), ({"text_compression": "none"}, "", bytes)],
)
def test_daily_text_exports_use_gzip_unless_compression_is_disabled(
    spark, tmp_path, options, suffix, unpack
):
    updates = [
        {"update_id": n, "received_at": datetime(2025, 6, 1, 12)} for n in range(50)
    ]
    feed_df = make_input_df(spark, "portfolio_feed", *updates)
    counts_df = export_by_day(feed_df, str(tmp_path), **options).select(
        "file_format", "row_count"
    )
    assert row_multiset(counts_df) == row_multiset(
        [("parquet", 50), ("csv", 50), ("json", 50)]
    )

    def read_lines(file_format):
        (file,) = tmp_path.glob(
            f"{file_format}/received_day=2025-06-01/*.{file_format}{suffix}"
        )
        return unpack(file.read_bytes()).decode().splitlines()

    header, *rows = read_lines("csv")
    assert header == ",".join(feed_df.columns)
    assert sorted(int(row.split(",")[0]) for row in rows) == list(range(50))
    assert sorted(json.loads(row)["update_id"] for row in read_lines("json")) == list(
        range(50)
    )


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_files(spark, str(tmp_path), "csv", "a int, b int").collect()


def test_unknown_file_formats_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown file format"):
        read_files(spark, str(tmp_path), "xlsx", SCHEMA)
    with pytest.raises(ValueError, match="unknown file format"):
        write_files(spark.range(1), str(tmp_path), "xlsx")


def test_quarantine_treats_null_condition_as_invalid_and_is_idempotent(
    spark, warehouse
):
    df = create_small_frame(spark, zip([1, -1, None]), "v int")
    error_table = warehouse.table("errors")
    for _ in range(2):
        valid_df, _ = quarantine_invalid_rows(
            df, F.col("v") > 0, error_table, "not positive", batch=0
        )
    assert row_multiset(valid_df) == row_multiset([(1,)])
    assert row_multiset(error_table.read()) == row_multiset(
        [(-1, "not positive"), (None, "not positive")]
    )


def test_fail_fast_logs_failed_step_and_reraises(warehouse):
    error_log = warehouse.error_log()
    with pytest.raises(ZeroDivisionError), StepGuard(error_log) as guard:
        assert guard.run("fine", lambda: 7) == 7
        guard.run(None, lambda: 1 / 0)
    (entry,) = error_log.read().collect()
    assert (entry.source, entry.step, entry.row) == ("UNKNOWN", "UNKNOWN", "{}")
    assert "\\nTraceback" in entry.error
    (file,) = Path(error_log.folder.path).glob("*.csv")
    header, line = file.read_text().splitlines()
    assert header == "source,step,row,dt,error"
    assert line.endswith("'")


def test_unreadable_context_does_not_mask_step_error(spark, warehouse):
    error_log = warehouse.error_log()
    failing_df = spark.range(1).select(F.raise_error("made to fail").cast("int"))
    with StepGuard(error_log, "numbers", fail_fast=False) as guard:
        assert guard.run("divide", lambda: 1 / 0, context=failing_df) is None
    assert row_multiset(error_log.read().select("step", "row")) == row_multiset(
        [("divide", "{}")]
    )
