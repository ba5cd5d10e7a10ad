"""Tests for column expression helpers."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from millrace.frames import create_small_frame
from millrace.functions import predicates, text, times
from millrace.functions.casts import parse_text
from millrace.functions.json_text import to_lossless_json, is_json_object
from millrace.functions.pricing import net_price


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against input-to-expected ``cases``."""

    def assert_column_results(ddl, column, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = [
            row[0]
            for row in create_small_frame(spark, rows, ddl).select(column).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_column_results


def test_remove_whitespace_strips_inner_whitespace_but_keeps_non_breaking_space(check):
    cases = {
        " a\tb \v\f\r\n": "ab",
        "012": "012",
        "a\xa0b": "a\xa0b",
        " \t": None,
        None: None,
    }
    check("t string", text.remove_whitespace("t"), cases)


def test_normalize_text_collapses_whitespace_trims_and_uppercases(check):
    cases = {"\t río \r\n uno\v": "RÍO UNO", " ": "", "\xa0ß": "\xa0SS", None: None}
    check("t string", text.normalize_text("t"), cases)


def test_full_match_rejects_trailing_newline(check):
    check(
        "t string",
        text.is_full_match(F.col("t"), "a|b"),
        {"a": True, "a\n": False, "ab": False},
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                " +030\n": 30,
                "7.5": None,
                "2147483648": None,
                "0" * 40 + "1": 1,
                "": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, "1e3": None}),
        (
            "decimal(4,2)",
            {
                "-1.005": Decimal("-1.01"),
                "99.995": None,
                "0." + "4" * 50: Decimal("0.44"),
            },
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "0000-01-01": None},
        ),
    ],
)
def test_parse_text_returns_null_for_invalid_input(check, data_type, cases):
    check("t string", parse_text("t", data_type), cases)


def test_parse_text_rejects_unsupported_target_type(spark):
    with pytest.raises(ValueError, match="cannot parse"):
        parse_text("t", "binary")


def test_period_key_pads_without_validating_or_truncating(check):
    cases = {
        (2024, 1): "2024-01",
        (2024, 13): "2024-13",
        (24, 123): "24-123",
        (None, 1): None,
    }
    check("y int, m int", times.period_key(F.col("y"), F.col("m")), cases)


def test_utc_to_local_truncates_to_seconds_and_uses_historical_offsets(check):
    cases = {
        datetime(2025, 3, 9, 2, 30, 0, 999_999): datetime(2025, 3, 8, 21, 30),
        datetime(2025, 3, 9, 7, 30): datetime(2025, 3, 9, 2, 30),
        datetime(1992, 7, 1, 12): datetime(1992, 7, 1, 8),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 18, 59, 59),
        None: None,
    }
    check("t timestamp_ntz", times.utc_to_local(F.col("t"), "America/Bogota"), cases)


@pytest.mark.parametrize(
    "wrong", ["1day", "1 day extra", "1", "day", "1.5 days", "", "2 parsecs"]
)
def test_interval_literal_rejects_malformed_duration(spark, wrong):
    with pytest.raises(ValueError, match="unit of time"):
        times.interval_literal(wrong)


def test_empty_filter_lists_pass_all_rows_and_non_empty_lists_exclude_nulls(check):
    column = F.col("t")
    for predicate in (
        predicates.passes_allowlist,
        predicates.passes_denylist,
        predicates.contains_any,
    ):
        check("t string", predicate(column, []), {"a": True, None: True})
    check(
        "t string",
        predicates.passes_denylist(column, ["a"]),
        {"a": False, "A": True, None: None},
    )
    check(
        "t string",
        predicates.contains_any(column, ["1%", "."]),
        {"a1%": True, "1x": False},
    )


@pytest.mark.parametrize("fallback", [False, None])
def test_has_new_value_requires_non_null_changed_value(check, fallback):
    cases = {(1, None): True, (1, 2): True, (1, 1): fallback, (None, 1): fallback}
    check(
        "a int, b int",
        predicates.has_new_value(F.col("a"), F.col("b"), fallback),
        cases,
    )


def test_predicates_use_three_valued_logic_and_sums_do_not_overflow(check):
    cases = {(0, 1): True, (None, 1): None, (None, -5): False}
    check("a int, b int", predicates.all_non_negative("ab"), cases)
    cases = {
        (120, 100, 20): True,
        (-2, 2**31 - 1, 2**31 - 1): False,
        (1, None, 1): None,
    }
    check("t int, a int, b int", predicates.sums_to("t", "ab"), cases)


def test_net_price_matches_exact_decimal_arithmetic(check):
    prices = map(Decimal, ["0.01", "0.05", "-0.05", "12.34", "99999999.99"])
    rates = list(map(Decimal, ["0", "10", "50", "33.33", "-999.99", "999.99"]))
    cases = {
        (price, discount, tax): (
            price * (100 - discount) * (100 + tax) / 10_000
        ).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price, discount, tax in product(prices, rates, rates)
    }
    check(
        "p decimal(10,2), d decimal(5,2), t decimal(5,2)",
        net_price(*map(F.col, "pdt")),
        cases,
    )


def test_is_json_object_accepts_only_single_well_formed_object(check):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        "{} x",
        "{}{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":[1,]}',
        "[{}]",
        "null",
        '""',
        "",
        None,
    ]
    cases = {"{}": True, ' {"a":1,"a":[2]}\n': True} | dict.fromkeys(
        invalid_payloads, False
    )
    check("t string", is_json_object(F.col("t")), cases)


def test_lossless_json_preserves_nulls_microseconds_decimals_and_accents(spark):
    row = (None, datetime(2025, 3, 9, 2, 30, 0, 1), Decimal("0.10"), "é\n")
    df = create_small_frame(
        spark, [row], "n int, t timestamp_ntz, d decimal(4,2), s string"
    )
    serialized = df.select(to_lossless_json(F.struct("*"))).first()[0]
    assert "é" in serialized
    expected = {"n": None, "t": "2025-03-09T02:30:00.000001", "d": "0.10", "s": "é\n"}
    assert json.loads(serialized, parse_float=str) == expected
