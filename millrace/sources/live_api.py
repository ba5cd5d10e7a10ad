"""Fetch pages from a token-authenticated JSON API on the executors.

Each request attempt is recorded as a row in the schema that ``millrace.sources.pages`` parses into
records, so live and recorded pulls share all downstream processing.
"""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import register_pickle_by_value
from millrace.sources.pages import BACKOFF_BASE, MAX_ATTEMPTS, RESPONSE_SCHEMA
from millrace.storage.scratch import materialize

register_pickle_by_value(__name__)

# Rate limiting and transient server errors. None represents a timeout or connection error.
RETRY_STATUSES = (None, 429, 500, 502, 503, 504)
MAX_BACKOFF_SECONDS = 60


class ApiResponse(NamedTuple):
    """The result of one HTTP request. All fields are ``None`` if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: int | None = None


def post_json(
    url: str, headers: Mapping[str, str], payload: Mapping, timeout: float
) -> ApiResponse:
    """Send one POST request. Failures are returned, not raised."""
    request = urllib.request.Request(url, json.dumps(payload).encode())
    for name, value in headers.items():
        # Do not forward headers on redirects, which could leak the token to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return ApiResponse(
                response.status, response.read().decode(errors="replace")
            )
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return ApiResponse(
            error.code,
            retry_after=int(retry_after) if retry_after.isdecimal() else None,
        )
    except (OSError, HTTPException):
        return ApiResponse()


@dataclass(frozen=True)
class PagedApi:
    """A paginated endpoint that returns each page as ``{"data": [record, ...]}``.

    ``query`` is passed to the server. It should specify a deterministic sort order, since pages
    are fetched in parallel.
    """

    url: str
    token: str | None = field(repr=False)
    query: str | None = None
    page_size: int = 5000
    max_pages: int | None = None
    readers: int = 8
    timeout_seconds: float = 60
    token_header: str = "X-App-Token"
    send: Callable[[str, Mapping[str, str], Mapping, float], ApiResponse] = post_json
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if not self.token:
            raise ValueError("a live fetch needs an access token")

    def responses_from(self, first_page: int, pull_id: int) -> Iterator[dict]:
        """Fetch the pages assigned to one reader, yielding one row per request attempt."""
        for page in count(first_page, self.readers):
            if self.max_pages and page > self.max_pages:
                return
            record_count = None
            for attempt, (response, record_count) in enumerate(self._attempts(page)):
                yield {
                    "response_id": (pull_id << 32) + page * MAX_ATTEMPTS + attempt,
                    "pull_id": pull_id,
                    "page_number": page,
                    "page_size": self.page_size,
                    "http_status": response.status,
                    "retry_after": response.retry_after,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "response_body": response.body,
                }
            if record_count is None or record_count < self.page_size:
                return

    def _attempts(self, page: int) -> Iterator[tuple[ApiResponse, int | None]]:
        headers = {"Content-Type": "application/json", self.token_header: self.token}
        payload = {"page": {"pageNumber": page, "pageSize": self.page_size}}
        if self.query:
            payload["query"] = self.query
        for attempt in range(MAX_ATTEMPTS):
            response = self.send(self.url, headers, payload, self.timeout_seconds)
            record_count = (
                _record_count(response.body) if response.status == 200 else None
            )
            yield response, record_count
            is_non_retryable = response.status not in (200, *RETRY_STATUSES)
            if (
                record_count is not None
                or is_non_retryable
                or attempt == MAX_ATTEMPTS - 1
            ):
                return
            backoff = min(BACKOFF_BASE**attempt, MAX_BACKOFF_SECONDS)
            self.sleep(
                backoff if response.retry_after is None else response.retry_after
            )


def fetch_all_pages(spark: SparkSession, api: PagedApi, pull_id: int = 1) -> DataFrame:
    """Fetch all pages and materialize the responses so later actions do not call the API again.

    The page count is unknown, so reader ``i`` of ``n`` fetches pages i, i + n, ... until a page
    fails or is not full. At most ``n - 1`` requests go past the last page.
    """
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_page in batch["id"].to_pylist():
                for response in api.responses_from(first_page, pull_id):
                    yield pa.RecordBatch.from_pylist([response], arrow_schema)

    first_pages_df = spark.range(1, api.readers + 1, numPartitions=api.readers)
    return materialize(first_pages_df.mapInArrow(fetch_partition, schema))


def _record_count(body: str | None) -> int | None:
    try:
        # NaN and Infinity are not valid JSON; parsing them with int raises ValueError.
        page = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(page, dict):
        return None
    return len(page["data"]) if isinstance(page.get("data"), list) else 0
