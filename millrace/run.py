"""Run context and job reporting."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from enum import StrEnum

logger = logging.getLogger(__name__)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """A run ID and UTC timestamp, both fixed at creation so retried tasks write the same values."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    clock: datetime = field(default_factory=utc_now)


class Status(StrEnum):
    """The final status of a job."""

    OK = "OK"
    FAILED = "FAILED"
    BLOCKED = "BLOCKED"


class LoadType(StrEnum):
    """The type of load a job performed on its target."""

    FULL = "full"
    INITIAL = "initial"
    INCREMENTAL = "incremental"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class JobReport:
    """A job run summary with its load type, row counts, status and additional metrics."""

    job: str
    load_type: LoadType
    counts: dict[str, int] = field(default_factory=dict)
    status: Status = Status.OK
    message: str = ""
    elapsed_ms: int = 0
    measures: dict[str, float | None] = field(default_factory=dict)


def report(
    job: str,
    load_type: LoadType = LoadType.FULL,
    status: Status = Status.OK,
    measures: dict[str, float | None] | None = None,
    **counts: int,
) -> JobReport:
    """Build a job report, log it as a single line of JSON and return it."""
    job_report = JobReport(job, load_type, counts, status, measures=measures or {})
    level = logging.INFO if status is Status.OK else logging.WARNING
    logger.log(level, "%s", json.dumps(asdict(job_report)))
    return job_report
