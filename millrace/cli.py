"""The command line: run the jobs of a flow in an environment that a settings file describes."""

import argparse
import logging
import tomllib
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.datasets import read_dataset
from millrace.plans.changes.flows import CHANGE_JOBS
from millrace.plans.coverage.flows import API_JOBS
from millrace.plans.coverage.layers import LAYER_JOBS
from millrace.plans.customers.flows import CUSTOMER_JOBS
from millrace.plans.monitoring.flows import AUDIT_JOBS, MONITORING_JOBS
from millrace.plans.portfolio.flows import CATALOG_JOBS, PORTFOLIO_JOBS
from millrace.plans.runner import (
    Environment,
    sort_jobs_topologically,
    get_overall_status,
    run_jobs,
)
from millrace.plans.store.flows import STORE_JOBS
from millrace.plans.upkeep.flows import MAINTENANCE_JOBS
from millrace.run import RunContext, Status, utc_now
from millrace.session import build_session
from millrace.storage.scratch import clear_scratch
from millrace.storage.warehouse import Warehouse
from millrace.streaming.flows import STREAM_JOBS

FLOWS = {
    "api": API_JOBS,
    "coverage": LAYER_JOBS,
    "customers": CUSTOMER_JOBS,
    "portfolio": PORTFOLIO_JOBS,
    "catalog": CATALOG_JOBS,
    "changes": CHANGE_JOBS,
    "store": STORE_JOBS,
    "streams": STREAM_JOBS,
    "monitoring": MONITORING_JOBS,
    "audit": AUDIT_JOBS,
    "upkeep": MAINTENANCE_JOBS,
}
_REQUIRED_SETTINGS = ("data_dir", "warehouse")


def load_settings(path: Path, environment: str) -> dict:
    """Load an environment's settings from a TOML file, merged over the ``default`` section."""
    sections = tomllib.loads(path.read_text(encoding="utf-8"))
    if environment not in sections:
        raise ValueError(
            f"{path} has no environment {environment!r}; it has {list(sections)}"
        )
    settings = _deep_merge(sections.get("default", {}), sections[environment])
    if missing := [name for name in _REQUIRED_SETTINGS if name not in settings]:
        raise ValueError(f"environment {environment!r} lacks the settings {missing}")
    return settings


def _deep_merge(base: Mapping, overrides: Mapping) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        merged[key] = (
            _deep_merge(base.get(key, {}), value)
            if isinstance(value, Mapping)
            else value
        )
    return merged


def _read_input(spark: SparkSession, settings: Mapping, name: str) -> DataFrame:
    if name in settings.get("catalog_tables", {}):
        return spark.table(settings["catalog_tables"][name])
    return read_dataset(spark, settings["data_dir"], name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument("flow", choices=FLOWS)
    parser.add_argument("--env", required=True, help="a section of the settings file")
    parser.add_argument("--settings", type=Path, default=Path("millrace.toml"))
    parser.add_argument(
        "--jobs", nargs="+", default=(), help="run only these jobs of the flow"
    )
    parser.add_argument(
        "--restart", action="store_true", help="empty and reload merge targets"
    )
    parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="the run's time in UTC"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a flow, print its status as JSON, and return 0 if every job succeeded."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = load_settings(args.settings, args.env)
        job_names = sort_jobs_topologically(FLOWS[args.flow], args.jobs)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(settings.get("log_level", "INFO"))
    spark = build_session(f"millrace-{args.flow}", settings.get("spark"))
    environment = Environment(
        name=args.env,
        read=partial(_read_input, spark, settings),
        warehouse=Warehouse(
            spark, settings["warehouse"], settings.get("write_partitions")
        ),
        run=RunContext(clock=args.clock or utc_now()),
        restart=args.restart,
        settings=settings,
    )
    try:
        reports = run_jobs(FLOWS[args.flow], environment, job_names)
    finally:
        clear_scratch(spark)
    return 0 if get_overall_status(reports) is Status.OK else 1
