"""Recurring jobs that build and publish the portfolio."""

from millrace.plans.monitoring.contract_reports import write_quality_report
from millrace.plans.portfolio.catalog import merge_new_deliveries, portfolio_by_day
from millrace.plans.portfolio.commercial import build_eligibility, price_portfolio
from millrace.plans.portfolio.publishing import (
    publish_portfolio,
    get_publishing_contract,
)
from millrace.plans.runner import Environment, Job
from millrace.run import JobReport, report
from millrace.storage.catalog_table import CatalogTable
from millrace.storage.table import Table


def _get_published_table(env: Environment) -> Table | CatalogTable:
    return env.table("portfolio_published", partition_by=["update_day"])


def _publish(env: Environment) -> JobReport:
    feed = env.read("portfolio_feed")
    quarantine = env.warehouse.table("portfolio_quarantine")
    return publish_portfolio(
        feed, get_publishing_contract(), _get_published_table(env), quarantine
    )


def _check_quality(env: Environment) -> JobReport:
    target = env.warehouse.table("portfolio_quality")
    return write_quality_report(
        _get_published_table(env).read(),
        get_publishing_contract(),
        env.run.clock,
        target,
    )


def _run_eligibility(env: Environment) -> JobReport:
    inputs = (
        "customer_master",
        "material_catalog",
        "vendor_products",
        "commercial_rules",
    )
    return build_eligibility(
        *map(env.read, inputs), env.warehouse, env.run.clock.date()
    )


def _run_pricing(env: Environment) -> JobReport:
    inputs = ("customer_master", "material_catalog", "commercial_rules")
    priced_df = price_portfolio(
        _get_published_table(env).read(), *map(env.read, inputs), env.run.clock.date()
    )
    target = env.table("portfolio_priced")
    return report(target.name, rows_loaded=target.overwrite(priced_df))


def _merge_deliveries(env: Environment) -> JobReport:
    """Merge new deliveries from ``catalog_merge.source`` into ``catalog_merge.target``."""
    options = dict(env.settings.get("catalog_merge", {}))
    if not {"source", "target"} <= options.keys():
        raise ValueError(
            "the catalog flow needs catalog_merge.source and catalog_merge.target"
        )
    source = CatalogTable(env.warehouse.spark, options.pop("source"))
    consumer = portfolio_by_day(env.warehouse, options.pop("target"), **options)
    errors = env.warehouse.table("delivery_errors")
    return merge_new_deliveries(source, env.prepared(consumer), errors)


CATALOG_JOBS = {"merge": Job(_merge_deliveries)}
PORTFOLIO_JOBS = {
    "eligibility": Job(_run_eligibility),
    "publish": Job(_publish),
    "quality": Job(_check_quality, needs=["publish"]),
    "pricing": Job(_run_pricing, needs=["quality"]),
}
