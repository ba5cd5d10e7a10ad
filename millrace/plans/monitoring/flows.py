"""Recurring monitoring jobs for the portfolio feed, each writing its report to its own table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from millrace.plans.monitoring.contract_reports import write_audit
from millrace.plans.monitoring.service_levels import (
    delays_by_vendor,
    quality_by_day,
    unusual_deliveries,
    unusual_partner_deliveries,
    volume_by_day,
)
from millrace.plans.runner import Environment, Job
from millrace.quality.checks import count_rule_violations
from millrace.quality.contract import (
    DataContract,
    customer_contract,
    portfolio_contract,
)
from millrace.run import JobReport, report

_REPORTS = {
    "rules": count_rule_violations,
    "quality": quality_by_day,
    "volume": volume_by_day,
    "delays": delays_by_vendor,
    "anomalies": unusual_deliveries,
}


def _write_report(
    name: str,
    build_report: Callable[[DataFrame, DataContract], DataFrame],
    env: Environment,
) -> JobReport:
    """Write a feed report using the ``contract`` setting's file, or else the bundled contract."""
    contract_path = env.settings.get("contract")
    contract = (
        DataContract.load(contract_path) if contract_path else portfolio_contract()
    )
    target = env.table(f"feed_{name}")
    rows_loaded = target.overwrite(build_report(env.read("portfolio_feed"), contract))
    return report(target.name, rows_loaded=rows_loaded)


def _report_partner_anomalies(env: Environment) -> JobReport:
    target = env.table("partner_anomalies")
    rows_loaded = target.overwrite(unusual_partner_deliveries(env.read("partner_feed")))
    return report(target.name, rows_loaded=rows_loaded)


def _audit(env: Environment) -> JobReport:
    """Audit the dataset set in ``audit.dataset`` against the contract in ``audit.contract``."""
    options = env.settings.get("audit", {})
    dataset = options.get("dataset", "customer_master")
    contract_path = options.get("contract")
    contract = (
        DataContract.load(contract_path) if contract_path else customer_contract()
    )
    return write_audit(
        env.read(dataset), contract, env.read, env.table(f"{dataset}_audit")
    )


AUDIT_JOBS = {"audit": Job(_audit)}
MONITORING_JOBS = {
    name: Job(partial(_write_report, name, build_report))
    for name, build_report in _REPORTS.items()
} | {"partners": Job(_report_partner_anomalies)}
