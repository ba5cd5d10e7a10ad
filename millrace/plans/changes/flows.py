"""Scheduled consumer jobs and daily maintenance for the versioned portfolio table."""

from millrace.plans.changes.audit_log import sync_audit_log
from millrace.plans.changes.balances import RowBalances
from millrace.plans.changes.consumers import (
    OFFER_GROUP_KEY,
    refresh_summary_from_history,
    merge_effective_changes,
    merge_recent_rows,
    aggregate_offers,
)
from millrace.plans.changes.source import open_history
from millrace.plans.portfolio.current import KEY
from millrace.plans.runner import Environment, Job
from millrace.plans.upkeep.history import plan_file_deletions
from millrace.run import JobReport
from millrace.sources.versioned import VersionedSource


def open_configured_history(env: Environment) -> VersionedSource:
    """Open the table history, treating it as balanced if ``balanced_changelog`` is enabled."""
    return open_history(env.read, env.settings.get("balanced_changelog", False))


def prepare_balances(
    env: Environment, consumer_name: str, source: VersionedSource
) -> RowBalances:
    """Return a consumer's row balances, resetting them if the run requests a restart."""
    balances = RowBalances.of(env.warehouse, consumer_name, source)
    if env.restart:
        balances.table.restart()
    return balances


def _sync_silver(env: Environment) -> JobReport:
    """Merge effective changes, or merge by date if ``silver_lookback`` is set."""
    source = open_configured_history(env)
    table_name = "portfolio_silver"
    consumer = env.consumer(table_name, KEY)
    errors = env.warehouse.table("portfolio_errors")
    if (lookback := env.settings.get("silver_lookback")) is not None:
        return merge_recent_rows(source, consumer, errors, "last_updated", lookback)
    balances = None if source.balanced else prepare_balances(env, table_name, source)
    return merge_effective_changes(source, consumer, errors, balances)


def _sync_gold(env: Environment) -> JobReport:
    source = open_configured_history(env)
    table_name = "portfolio_gold"
    balances = prepare_balances(env, table_name, source)
    return refresh_summary_from_history(
        source, env.consumer(table_name, OFFER_GROUP_KEY), aggregate_offers, balances
    )


def _sync_audit_log(env: Environment) -> JobReport:
    source = open_configured_history(env)
    audit_table = env.warehouse.table("portfolio_audit")
    balances = prepare_balances(env, audit_table.name, source)
    return sync_audit_log(
        source, audit_table, env.warehouse.progress(audit_table.name), balances
    )


def _plan_deletions(env: Environment) -> JobReport:
    inputs = map(env.read, ("file_entries", "portfolio_snapshots"))
    return plan_file_deletions(*inputs, env.warehouse, env.run.clock)


CHANGE_JOBS = {
    "silver": Job(_sync_silver),
    "gold": Job(_sync_gold),
    "audit": Job(_sync_audit_log),
    "upkeep": Job(_plan_deletions),
}
