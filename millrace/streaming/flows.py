"""Recurring jobs for the streaming loads. Each run processes the available files, then stops."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from millrace.datasets import stream_dataset
from millrace.plans.runner import Environment, Job
from millrace.quality.contract import portfolio_contract
from millrace.run import JobReport, LoadType, report
from millrace.streaming import aggregates, tables
from millrace.streaming.runner import StreamLoad


def _build_coverage_stream(env: Environment, reports: DataFrame) -> StreamLoad:
    return tables.build_coverage_upsert_load(
        reports, tables.first_report_table(env.warehouse)
    )


def _build_portfolio_stream(env: Environment, feed: DataFrame) -> StreamLoad:
    target = tables.latest_update_table(env.warehouse)
    error_table = env.warehouse.table(f"{target.name}_errors")
    return tables.build_portfolio_upsert_load(
        feed, env.read("material_catalog"), target, error_table
    )


def _build_updates_stream(env: Environment, feed: DataFrame) -> StreamLoad:
    return tables.build_update_history_load(
        feed, env.warehouse.table("portfolio_updates")
    )


def _build_totals_stream(env: Environment, changelog: DataFrame) -> StreamLoad:
    target = env.warehouse.keyed_table("vendor_totals", aggregates.TOTALS_KEY)
    return aggregates.build_live_totals_load(changelog, target)


def _build_quality_stream(env: Environment, feed: DataFrame) -> StreamLoad:
    target = env.warehouse.keyed_table("quality_windows", aggregates.WINDOW_KEY)
    return aggregates.build_quality_windows_load(feed, portfolio_contract(), target)


_STREAMS = {
    "coverage": ("coverage_reports", _build_coverage_stream),
    "portfolio": ("portfolio_feed", _build_portfolio_stream),
    "updates": ("portfolio_feed", _build_updates_stream),
    "totals": ("portfolio_changelog", _build_totals_stream),
    "quality": ("portfolio_feed", _build_quality_stream),
}


def _run_stream_job(
    name: str,
    source: str,
    build_load: Callable[[Environment, DataFrame], StreamLoad],
    env: Environment,
) -> JobReport:
    if env.restart:
        raise ValueError(
            "a stream is tied to its checkpoint; restart it in a new warehouse"
        )
    stream_df = stream_dataset(env.warehouse.spark, env.settings["data_dir"], source)
    num_batches = build_load(env, stream_df).catch_up(
        env.warehouse.root / "checkpoints" / name
    )
    return report(
        name,
        LoadType.INCREMENTAL if num_batches else LoadType.SKIPPED,
        batches=num_batches,
    )


STREAM_JOBS = {
    name: Job(partial(_run_stream_job, name, *spec)) for name, spec in _STREAMS.items()
}
