"""Tests for incremental loads across runs, including error logging and version retention."""

import pytest
from pyspark.sql import functions as F
from millrace.frames import create_small_frame
from millrace.plans.incremental import Consumer, refresh_summary_from_table
from millrace.plans.portfolio.current import KEY
from millrace.plans.portfolio.loads import (
    append_if_compatible,
    overwrite_delivery_partitions,
)
from millrace.plans.upkeep.files import storage_reclaim
from millrace.run import Status
from millrace.storage.warehouse import ConsumerCheckpoint
from tests.support import row_multiset, make_input_df

KEY_VALUE_SCHEMA = "k int, v int"


def raise_interrupted(*args):
    raise InterruptedError("made to stop")


def test_consumer_selects_initial_incremental_skipped_or_full_load(spark, warehouse):
    source = warehouse.table("raw")
    consumer = Consumer.named(warehouse, "totals", ["k"])

    def run_refresh(*rows):
        if rows:
            source.overwrite(create_small_frame(spark, rows, KEY_VALUE_SCHEMA))
        result = refresh_summary_from_table(
            source, consumer, lambda df: df.groupBy("k").agg(F.sum("v").alias("v"))
        )
        return result.load_type, dict(consumer.target.read().collect())

    assert run_refresh((1, 1), (2, 2), (None, 3)) == ("initial", {1: 1, 2: 2, None: 3})
    assert run_refresh((1, 1), (None, 3), (None, 3)) == ("incremental", {1: 1, None: 6})
    version = consumer.target.version()
    assert run_refresh()[0] == run_refresh((None, 3), (1, 1), (None, 3))[0] == "skipped"
    assert consumer.target.version() == version
    source.overwrite(create_small_frame(spark, [(7, 7)], KEY_VALUE_SCHEMA))
    source.expire_versions(keep=1)
    assert run_refresh() == ("full", {7: 7})
    consumer.restart()
    assert not consumer.target.has_version(version)
    assert run_refresh() == ("initial", {7: 7})


def test_change_reverted_after_interrupted_merge_leaves_no_stale_rows(
    spark, warehouse, monkeypatch
):
    source = warehouse.table("raw")
    consumer = Consumer.named(warehouse, "copy", ["k"])

    def run_refresh(value):
        source.overwrite(create_small_frame(spark, [(1, value)], KEY_VALUE_SCHEMA))
        refresh_summary_from_table(source, consumer, lambda df: df)

    run_refresh(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ConsumerCheckpoint, "save", raise_interrupted)
        run_refresh(2)
    run_refresh(1)
    assert row_multiset(consumer.target.read()) == row_multiset([(1, 1)])


def test_consumer_restart_succeeds_before_first_run(warehouse):
    consumer = Consumer.named(warehouse, "absent", ["k"])
    consumer.restart()
    assert consumer.target.is_empty()
    assert consumer.progress.position() is None


def test_rejected_delivery_logs_incompatible_columns(spark, warehouse):
    target = warehouse.table("evolving")
    error_log = warehouse.error_log()
    target.overwrite(create_small_frame(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    result = append_if_compatible(
        "late",
        create_small_frame(spark, [("x",)], "v string"),
        target,
        ["k"],
        error_log,
    )
    assert result.status is Status.FAILED
    assert row_multiset(target.read()) == row_multiset([(1, 1)])
    assert (
        error_log.read()
        .first()
        .error.startswith("k is required but missing; v is string instead of int")
    )


def test_daily_partition_overwrite_retains_five_versions(spark, warehouse):
    target = warehouse.table("by_day", ["update_day"])
    for update_id in range(7):
        overwrite_delivery_partitions(
            make_input_df(spark, "portfolio_feed", {"update_id": update_id}), target
        )
    assert target.versions() == [3, 4, 5, 6, 7]
    assert len(target.data.glob("*/*")) == 5
