"""Job runner that executes named jobs sequentially in dependency order."""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from millrace.plans.incremental import Consumer
from millrace.run import JobReport, LoadType, RunContext, Status
from millrace.sinks.error_log import StepGuard
from millrace.storage.catalog_table import CatalogTable
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Environment:
    """The input reader, warehouse and configuration for a run."""

    name: str
    read: Callable[[str], DataFrame]
    warehouse: Warehouse
    run: RunContext = field(default_factory=RunContext)
    restart: bool = False
    settings: Mapping = field(default_factory=dict)

    def prepared(self, consumer: Consumer) -> Consumer:
        """Return the consumer, restarting it first if ``restart`` is set."""
        if self.restart:
            consumer.restart()
        return consumer

    def consumer(self, name: str, keys: Sequence[str]) -> Consumer:
        """Return a prepared consumer, targeting a catalog table if listed in ``catalog_tables``."""
        table = self._catalog_table(name)
        if table is None:
            return self.prepared(Consumer.named(self.warehouse, name, keys))
        target = self.warehouse.catalog_target(table, keys)
        return self.prepared(Consumer(target, self.warehouse.progress(table.name)))

    def table(
        self, name: str, partition_by: Sequence[str] = ()
    ) -> Table | CatalogTable:
        """Return a table to overwrite: catalog-backed if in ``catalog_tables``, else path-based."""
        return self._catalog_table(name, partition_by) or self.warehouse.table(
            name, partition_by
        )

    def _catalog_table(
        self, name: str, partition_by: Sequence[str] = ()
    ) -> CatalogTable | None:
        if name not in self.settings.get("catalog_tables", {}):
            return None
        return CatalogTable(
            self.warehouse.spark,
            self.settings["catalog_tables"][name],
            partition_by,
            provider=self.settings.get("catalog_provider", "parquet"),
            write_partitions=self.warehouse.write_partitions.get(name),
        )


@dataclass(frozen=True)
class Job:
    """A job's action and the names of the upstream jobs whose tables it reads."""

    action: Callable[[Environment], JobReport]
    needs: Sequence[str] = ()


def run_jobs(
    jobs: Mapping[str, Job], environment: Environment, names: Sequence[str] = ()
) -> list[JobReport]:
    """Run the named jobs (all by default) and print the run summary as one line of JSON.

    Unknown jobs and missing or circular dependencies are rejected before anything runs. If a job
    raises, the error is written to the error log and its downstream jobs are blocked.
    """
    reports_by_job: dict[str, JobReport] = {}
    for name in sort_jobs_topologically(jobs, names):
        upstream_reports = [
            reports_by_job[dep] for dep in jobs[name].needs if dep in reports_by_job
        ]
        if get_overall_status(upstream_reports) is Status.OK:
            reports_by_job[name] = _run_job(name, jobs[name], environment)
        else:
            reports_by_job[name] = JobReport(
                name, LoadType.SKIPPED, status=Status.BLOCKED
            )
    reports = list(reports_by_job.values())
    summary = {"environment": environment.name, "run_id": environment.run.run_id}
    summary |= {
        "status": get_overall_status(reports),
        "jobs": list(map(asdict, reports)),
    }
    print(json.dumps(summary))
    return reports


def get_overall_status(reports: Sequence[JobReport]) -> Status:
    """Return OK if every job succeeded, otherwise FAILED."""
    return Status.OK if all(r.status is Status.OK for r in reports) else Status.FAILED


def sort_jobs_topologically(
    jobs: Mapping[str, Job], names: Sequence[str] = ()
) -> list[str]:
    """Return the named jobs (all by default) in dependency order.

    Raises ``ValueError`` for unknown jobs and missing or circular dependencies.
    """
    names = names or list(jobs)
    if unknown := sorted(set(names) - set(jobs)):
        raise ValueError(f"unknown jobs {unknown}; choose from {list(jobs)}")
    dependencies = {name: job.needs for name, job in jobs.items()}
    if missing := sorted(
        {dep for deps in dependencies.values() for dep in deps} - set(jobs)
    ):
        raise ValueError(f"jobs depend on {missing}, which are not defined")
    return [
        name for name in TopologicalSorter(dependencies).static_order() if name in names
    ]


def _run_job(name: str, job: Job, environment: Environment) -> JobReport:
    start_time = time.perf_counter()
    try:
        with StepGuard(environment.warehouse.error_log(), environment.name) as guard:
            job_report = guard.run(name, lambda: job.action(environment))
    except Exception as error:
        logger.exception("job %s failed", name)
        job_report = JobReport(
            name, LoadType.SKIPPED, status=Status.FAILED, message=str(error)
        )
    return replace(
        job_report, job=name, elapsed_ms=int(1000 * (time.perf_counter() - start_time))
    )
