"""Tests for parsing API pages, checked against hand-written expected values."""

import pytest
from pyspark.sql import functions as F

from millrace.plans.coverage.ingest import land_records, refresh_clean_table
from millrace.run import RunContext
from millrace.sources.pages import ApiPulls, count_field_types
from tests.support import row_multiset, make_input_df

NUMBERS = ["7.50", "0.0001", "1e999", "12345678901234567890.123", "-0", "1E+2"]
OTHER_VALUES = {
    '" a\\n\\u00e9 "': " a\né ",
    "true": "true",
    "null": None,
    '[1.10, "é", {"x": null}]': '[1.10,"é",{"x":null}]',
}
NON_OBJECT_ELEMENTS = ['"{\\"v\\": 1}"', "[]", "null"]


def responses(spark, elements, page_size=100):
    page = {"response_id": 1, "pull_id": 1, "page_number": 1, "page_size": page_size}
    body = '{"data": [' + ", ".join(elements) + "]}"
    return make_input_df(
        spark, "coverage_pages", page | {"http_status": 200, "response_body": body}
    )


def make_mixed_json_elements():
    return [
        *(f'{{"v": {value}}}' for value in [*NUMBERS, *OTHER_VALUES]),
        '{"V": 1}',
        *NON_OBJECT_ELEMENTS,
    ]


def test_records_preserve_raw_json_values(spark):
    records_df = ApiPulls(responses(spark, make_mixed_json_elements())).records(["v"])
    actual = [
        value for _, value in sorted(records_df.select("record_no", "v").collect())
    ]
    assert actual == [*NUMBERS, *OTHER_VALUES.values(), None, None, None, None]


def test_count_field_types_recognizes_all_number_formats_and_skips_non_objects(spark):
    counts_df = count_field_types(responses(spark, make_mixed_json_elements()), ["v"])
    non_numeric_rows = [
        ("v", json_type, 1, 1, True)
        for json_type in ("string", "boolean", "null", "array", "absent")
    ]
    assert row_multiset(counts_df) == row_multiset(
        [("v", "number", 6, 1, True), ("V", "number", 1, 1, False), *non_numeric_rows]
    )


def test_pull_truncated_by_page_limit_is_counted(spark):
    full_page_df, partial_page_df = (
        responses(spark, ["{}", "{}"], page_size) for page_size in (2, 3)
    )
    assert [
        ApiPulls(full_page_df, 1).cut_short(),
        ApiPulls(partial_page_df, 1).cut_short(),
    ] == [1, 0]


@pytest.fixture
def long_pages(spark):
    """Return 60 single-page pulls of 200 kB each, all in one partition."""
    body = F.format_string(
        '{"data": [{"fund": "%d", "filler": "%s"}]}',
        "id",
        F.repeat(F.lit("x"), 200_000),
    )
    template_df = responses(spark, []).drop("response_id", "pull_id", "response_body")
    per_pull_columns = {
        "response_id": F.col("id"),
        "pull_id": F.col("id"),
        "response_body": body,
    }
    pages_df = spark.range(60, numPartitions=1).crossJoin(F.broadcast(template_df))
    return pages_df.withColumns(per_pull_columns).drop("id")


def test_loads_parse_response_bodies_in_small_batches(
    long_pages, warehouse, small_udf_batches_only
):
    pulls = ApiPulls(long_pages)
    failed_table = warehouse.table("failed")
    raw_table = warehouse.table("raw")
    clean_table = warehouse.table("clean")
    land_records(pulls, raw_table, failed_table)
    refresh_clean_table(pulls, clean_table, failed_table, RunContext())
    for table in (raw_table, clean_table):
        assert row_multiset(table.read().select("fund")) == row_multiset(
            [(str(fund_id),) for fund_id in range(60)]
        )


def test_count_field_types_parses_response_bodies_in_small_batches(
    long_pages, small_udf_batches_only
):
    expected = [("fund", "string", 60, 60, True), ("filler", "string", 60, 60, False)]
    assert row_multiset(count_field_types(long_pages, ["fund"])) == row_multiset(
        expected
    )
