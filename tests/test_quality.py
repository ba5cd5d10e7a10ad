"""Tests for data contract parsing, schema validation and data quality checks."""

import json
import math
import random
from datetime import date, datetime

import pytest
from millrace.frames import create_small_frame
from millrace.plans.monitoring import contract_reports, sql
from millrace.quality.audit import audit_contract
from millrace.quality.checks import count_rule_violations, evaluate_checks
from millrace.quality.contract import DataContract, portfolio_contract
from millrace.run import Status
from millrace.storage.schema import SchemaError
from tests.support import row_multiset, make_input_df

CONTRACT_DOCUMENT = {
    "name": "events",
    "fields": {
        "at": {"type": "string", "required": False, "rules": {"format": "iso8601"}}
    },
    "checks": {
        "braces": {
            "kind": "sql",
            "sql": "SELECT count(*) FROM dataset WHERE at NOT RLIKE '^[0-9]{4}';",
            "threshold": 0,
            "severity": "warning",
        }
    },
}


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_contract_loads_from_file(spark, tmp_path, suffix):
    if suffix == "yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"contract.{suffix}"
    path.write_text(json.dumps(CONTRACT_DOCUMENT))
    values = ["2025-01-15T10:30:00Z", "2025-02-30T10:30:00", "yesterday", None]
    violations_df = count_rule_violations(
        create_small_frame(spark, zip(values), "at string"), DataContract.load(path)
    )
    assert row_multiset(violations_df) == row_multiset([("at", "format", 2, False)])


def test_unknown_rule_and_check_kinds_are_rejected():
    with pytest.raises(ValueError, match="kinds of rule"):
        portfolio_contract().with_rule("price", "median", 3)
    with pytest.raises(ValueError, match="kind of check"):
        DataContract.from_document(
            CONTRACT_DOCUMENT | {"checks": {"x": {"kind": "mood", "threshold": 1}}}
        )


def make_list_layout_contract(
    field_check="not_null", table_check="uniqueness", checked="id"
):
    return {
        "terms": {"usage": "only describes the data"},
        "schema": {
            "fields": [
                {
                    "name": "id",
                    "type": "int",
                    "quality": {"checks": [{"type": field_check}]},
                },
                {"name": "code", "type": "string", "description": "optional"},
            ],
            "constraints": {
                "foreignKeys": [
                    {
                        "fields": ["id", "code"],
                        "reference": {"dataset": "p", "fields": ["a", "b"]},
                    }
                ]
            },
        },
        "quality": {
            "checks": [
                {"type": "completeness", "field": "code", "threshold": 0.99},
                {
                    "type": "validity",
                    "field": "code",
                    "validValues": ["x"],
                    "threshold": 0.99,
                },
                {"type": table_check, "fields": [checked], "threshold": 0.5},
            ]
        },
    }


def test_audit_validates_arbitrary_dataset_against_list_layout_contract(spark):
    rows = [(0, None), (0, "y"), *((row_id, "x") for row_id in range(98))]
    parent_df = create_small_frame(spark, rows[3:], "a int, b string")
    contract = DataContract.from_document(make_list_layout_contract())
    df = create_small_frame(spark, rows, "id int, code string")
    audit_df = audit_contract(df, contract, {"p": parent_df}.get)
    assert row_multiset(audit_df) == row_multiset(
        [
            ("id", "not_null", 0, True),
            ("code", "completeness", 1, True),
            ("code", "validity", 1, False),
            ("dataset", "uniqueness", 2, True),
            ("id, code", "foreign_key", 2, False),
        ]
    )


@pytest.mark.parametrize("part", ["field_check", "table_check", "checked"])
def test_list_layout_contract_rejects_unknown_check_or_field(part):
    with pytest.raises(ValueError, match="unknown"):
        DataContract.from_document(make_list_layout_contract(**{part: "mood"}))


def test_check_schema_enforces_required_columns_and_types(spark):
    feed_df = make_input_df(spark, "portfolio_feed")
    contract = portfolio_contract()
    contract.check_schema(feed_df.drop("eligibility_reason"))
    with pytest.raises(SchemaError) as exc_info:
        contract.check_schema(
            feed_df.drop("currency").withColumn("price", feed_df.price.cast("string"))
        )
    assert set(exc_info.value.faults) == {"currency", "price"}


def test_only_error_severity_checks_fail_the_job(spark, warehouse):
    def get_job_status(df, contract):
        report_table = warehouse.table("report")
        result = contract_reports.write_quality_report(
            df, contract, datetime(2025, 7, 1), report_table
        )
        assert not report_table.read().filter("NOT passed").isEmpty()
        return result.status

    invalid_df = create_small_frame(spark, [("yesterday",)], "at string")
    assert (
        get_job_status(invalid_df, DataContract.from_document(CONTRACT_DOCUMENT))
        is Status.OK
    )
    assert (
        get_job_status(make_input_df(spark, "portfolio_feed", {}), portfolio_contract())
        is Status.FAILED
    )


def test_custom_check_reports_max_query_result_or_null_if_empty(spark):
    queries = {
        "several": "SELECT count(*) FROM dataset GROUP BY at",
        "none": "SELECT 1 FROM dataset WHERE at = 'never'",
        "filtered": "SELECT count(*) FROM dataset WHERE at = 'noon'",
        "whole": "SELECT count(*) FROM dataset",
    }
    checks = {
        name: {"kind": "sql", "sql": query, "threshold": 2}
        for name, query in queries.items()
    }
    contract = DataContract.from_document(CONTRACT_DOCUMENT | {"checks": checks})
    df = create_small_frame(spark, [("dawn",), ("dawn",), ("noon",)], "at string")
    results_df = evaluate_checks(df, contract, datetime(2025, 7, 1))
    assert row_multiset(
        results_df.select("check_name", "observed", "passed")
    ) == row_multiset(
        [
            ("several", 2, True),
            ("none", None, False),
            ("filtered", 1, True),
            ("whole", 3, False),
        ]
    )
