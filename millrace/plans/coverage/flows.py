"""Job definitions for recurring ingestion from the coverage API."""

import os

from millrace.plans.coverage.ingest import land_records, refresh_clean_table
from millrace.plans.runner import Environment, Job
from millrace.run import JobReport, report
from millrace.sources.live_api import PagedApi, fetch_all_pages
from millrace.sources.pages import ApiPulls

TOKEN_VARIABLE = "MILLRACE_API_TOKEN"


def _fetch_pages(env: Environment) -> JobReport:
    """Fetch pages from the API configured under ``api``, or use recorded responses if unset."""
    if "api" in env.settings:
        api = PagedApi(token=os.environ.get(TOKEN_VARIABLE), **env.settings["api"])
        responses = fetch_all_pages(env.warehouse.spark, api)
    else:
        responses = env.read("coverage_pages")
    target = env.warehouse.table("coverage_responses")
    return report(target.name, responses=target.overwrite(responses))


def _read_fetched_pulls(env: Environment) -> ApiPulls:
    responses = env.warehouse.table("coverage_responses").read()
    return ApiPulls(responses, env.settings.get("api", {}).get("max_pages"))


def _land_pages(env: Environment) -> JobReport:
    tables = map(env.table, ("coverage_raw", "coverage_raw_failed_pulls"))
    return land_records(_read_fetched_pulls(env), *tables)


def _clean_pages(env: Environment) -> JobReport:
    tables = map(env.table, ("coverage_clean", "coverage_clean_failed_pulls"))
    return refresh_clean_table(_read_fetched_pulls(env), *tables, env.run)


API_JOBS = {
    "fetch": Job(_fetch_pages),
    "land": Job(_land_pages, needs=["fetch"]),
    "clean": Job(_clean_pages, needs=["fetch"]),
}
