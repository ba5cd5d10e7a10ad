"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.operators.changes import repeat_rows
from millrace.operators.joins import skew_safe_join
from millrace.operators.skew import MAX_ROWS_PER_KEY_SETTING, build_hot_key_predicate
from millrace.plans.changes.reads import changes_since_date
from millrace.plans.customers import cleaning
from millrace.plans.monitoring import contract_reports, profiles
from millrace.plans.portfolio import analytics, commercial, loads
from millrace.quality.checks import evaluate_checks
from millrace.quality.contract import portfolio_contract
from millrace.session import override_settings
from tests.support import row_multiset, physical_plan, capture_physical_plans

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.strip_whitespace, 0),
        (cleaning.cast_text_columns, 0),
        (loads.local_audit_times, 0),
        (analytics.latest_row_per_key, 1),
        (analytics.price_change_audit, 1),
        (contract_reports.field_rule_report, 1),
        (profiles.approx_column_profile, 1),
        (profiles.approx_hot_keys, 1),
    ],
)
def test_jobs_scan_once_with_minimal_shuffles(spark, sample_dir, job, shuffles):
    plan = physical_plan(job(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, shuffles)
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            analytics.filter_by_spec,
            ["In(currency", "GreaterThan(price", "LessThan(received_at"],
        ),
        (cleaning.filter_contains_any, ["StringContains(notes"]),
        (changes_since_date, ["GreaterThanOrEqual(last_updated"]),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, job, pushed):
    filters = physical_plan(job(spark, sample_dir)).partition("PushedFilters")[2]
    assert all(predicate in filters for predicate in pushed)


def test_lookup_prunes_unused_columns(spark, sample_dir):
    schemas = re.findall(
        "ReadSchema: (.*)", physical_plan(commercial.lookup_enrich(spark, sample_dir))
    )
    assert "struct<update_id:bigint,customer_id:string,material_code:string>" in schemas
    assert not any("notes" in schema for schema in schemas)


def test_no_broadcast_above_size_threshold(spark, sample_dir, as_if_huge):
    assert "Broadcast" not in physical_plan(commercial.lookup_enrich(spark, sample_dir))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_safe_join_distributes_hot_key_across_tasks(spark, as_if_huge, hot_key):
    facts_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        f"if(id % 3 > 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS k", "string(id) AS name")
    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert largest_task_share(facts_df.join(lookup_df, "k", "left")) > 0.66
        assert largest_task_share(skew_safe_join(facts_df, lookup_df, ["k"])) < 0.25


def test_all_hot_keys_are_detected_with_many_shuffle_partitions(spark, as_if_huge):
    df = spark.range(20_000).selectExpr("if(id < 15000, id % 1500, id) AS k")
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert df.filter(build_hot_key_predicate(df, ["k"])).count() == 15_000
    assert build_hot_key_predicate(df, ["k"]) is None


@pytest.mark.parametrize(
    "job",
    [commercial.portfolio_commercial_enrichment, analytics.portfolio_dashboard_totals],
)
def test_feed_is_deduplicated_only_once_without_broadcast_joins(
    spark, sample_dir, as_if_huge, job
):
    plans = capture_physical_plans(spark, lambda: job(spark, sample_dir).collect())
    assert sum(bool(re.search(r"max_by\(.*update_id", plan)) for plan in plans) == 1


def test_salting_is_independent_of_input_row_order(spark, as_if_huge):
    def get_partition_assignments(value_expr):
        facts_df = spark.range(0, 500, numPartitions=1).selectExpr(
            f"{value_expr} AS v", "id % 2 AS k"
        )
        joined_df = skew_safe_join(facts_df, spark.range(9).toDF("k"), ["k"])
        return row_multiset(joined_df.select("v", F.spark_partition_id()))

    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert get_partition_assignments("id") == get_partition_assignments(
            "(id * 3) % 500"
        )


@pytest.mark.parametrize("value", ["id", "0"])
def test_skew_safe_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_huge, value
):
    facts_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        f"{value} AS v", "least(id, 7) AS k"
    )
    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert (
            largest_task_share(
                skew_safe_join(facts_df, spark.range(9).toDF("k"), ["k"])
            )
            < 0.25
        )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(analytics.best_net_price(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_foreign_keys_are_aggregated_before_join_to_parent(spark, sample_dir):
    plan = physical_plan(contract_reports.foreign_key_orphans(spark, sample_dir))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_repeat_rows_distributes_copies_across_tasks(spark):
    with override_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "100"}):
        assert (
            largest_task_share(
                repeat_rows(spark.sql("SELECT 'x' AS v, 8000 AS n"), "n")
            )
            < 0.2
        )


def test_skew_safe_join_distributes_hot_key_rows_with_nested_maps(spark, as_if_huge):
    df = spark.range(2000).selectExpr(
        "0L AS k", "struct(map('id', id) AS tags) AS details"
    )
    with override_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = skew_safe_join(df, spark.range(1).toDF("k"), ["k"], "inner")
        assert largest_task_share(joined_df) < 0.5
    assert sorted(row.details.tags["id"] for row in joined_df.collect()) == list(
        range(2000)
    )


def test_custom_checks_share_scan_with_column_checks(spark, sample_dir):
    feed_df = read_dataset(spark, sample_dir, "portfolio_feed")
    results_df = evaluate_checks(feed_df, portfolio_contract(), datetime(2025, 7, 1))
    # Only the key check needs a second scan, because it has to group the rows.
    assert len(set(re.findall("ReadSchema: (.*)", physical_plan(results_df)))) == 2
