"""Tests for live API ingestion using a stubbed transport. URLs and tokens are fake."""

import io
import json
import urllib.error
import urllib.request

import pytest

from millrace.plans.coverage.ingest import refresh_clean_table
from millrace.run import RunContext, Status
from millrace.sources.live_api import PagedApi, ApiResponse, fetch_all_pages, post_json
from millrace.sources.pages import ApiPulls

URL = "https://api.example/query"
EMPTY_PAGE = ApiResponse(200, '{"data": []}')


def run_scripted_reader(*responses):
    """Run one reader against canned responses; return its statuses, retry delays and requests."""
    pending = list(responses)
    delays = []
    requests = []

    def send(*request):
        requests.append(request)
        return pending.pop(0)

    api = PagedApi(
        URL, "made-up", query="SELECT fund", readers=1, send=send, sleep=delays.append
    )
    return (
        [row["http_status"] for row in api.responses_from(1, pull_id=1)],
        delays,
        requests,
    )


def make_fake_api(num_records, broken_page=None):
    def send(url, headers, payload, timeout):
        page_number = payload["page"]["pageNumber"]
        page_size = payload["page"]["pageSize"]
        if page_number == broken_page:
            return ApiResponse(404)
        page = [{"fund": f"f{n}"} for n in range(num_records)][
            (page_number - 1) * page_size : page_number * page_size
        ]
        return ApiResponse(200, json.dumps({"data": page}))

    return send


@pytest.mark.parametrize("token", [None, ""])
def test_rejects_missing_access_token(token):
    with pytest.raises(ValueError, match="access token"):
        PagedApi(URL, token)


def test_request_includes_token_and_query_but_repr_omits_token():
    _, _, [(url, headers, payload, timeout)] = run_scripted_reader(EMPTY_PAGE)
    assert (url, headers["X-App-Token"], timeout) == (URL, "made-up", 60)
    assert payload == {
        "query": "SELECT fund",
        "page": {"pageNumber": 1, "pageSize": 5000},
    }
    assert "made-up" not in repr(PagedApi(URL, "made-up"))


def test_retry_delay_uses_retry_after_or_exponential_backoff():
    statuses, delays, _ = run_scripted_reader(
        ApiResponse(429, retry_after=2),
        ApiResponse(),
        ApiResponse(200, "<html>"),
        EMPTY_PAGE,
    )
    assert (statuses, delays) == ([429, None, 200, 200], [2, 1.5, 2.25])


def test_server_error_gets_five_attempts_and_forbidden_is_not_retried():
    assert run_scripted_reader(*[ApiResponse(503)] * 9)[:2] == (
        [503] * 5,
        [1, 1.5, 2.25, 3.375],
    )
    assert run_scripted_reader(ApiResponse(403), EMPTY_PAGE)[:2] == ([403], [])


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            urllib.error.HTTPError(URL, 429, "", {"Retry-After": "3"}, io.BytesIO()),
            ApiResponse(429, None, 3),
        ),
        (
            urllib.error.HTTPError(URL, 503, "", {"Retry-After": "soon"}, io.BytesIO()),
            ApiResponse(503),
        ),
        (TimeoutError(), ApiResponse()),
    ],
)
def test_post_json_converts_transport_errors_to_responses(monkeypatch, failure, reply):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert post_json(URL, {}, {}, 1) == reply


@pytest.mark.parametrize(
    ("records", "max_pages", "expected"), [(23, None, 23), (8, 0, 8), (23, 4, 8)]
)
def test_parallel_readers_fetch_every_record_once(spark, records, max_pages, expected):
    api = PagedApi(
        URL,
        "made-up",
        page_size=2,
        max_pages=max_pages,
        readers=3,
        send=make_fake_api(records),
    )
    records_df = (
        ApiPulls(fetch_all_pages(spark, api), max_pages)
        .records(["fund"])
        .orderBy("page_number", "record_no")
    )
    assert [row.fund for row in records_df.collect()] == [
        f"f{n}" for n in range(expected)
    ]


def test_failed_pull_is_logged_and_does_not_overwrite_target(spark, warehouse):
    target = warehouse.table("clean")
    failures_table = warehouse.table("failures")
    run_context = RunContext("run-1")

    def run_refresh(send):
        api = PagedApi(URL, "made-up", page_size=2, readers=2, send=send)
        return refresh_clean_table(
            ApiPulls(fetch_all_pages(spark, api)), target, failures_table, run_context
        )

    expected_counts = {"rows_extracted": 5, "rows_loaded": 5, "failed_pulls": 0}
    assert run_refresh(make_fake_api(5)).counts == expected_counts | {
        "pulls_cut_at_page_limit": 0
    }
    assert run_refresh(make_fake_api(9, broken_page=3)).status is Status.FAILED
    assert [
        (row.outcome, row.last_page) for row in failures_table.read().collect()
    ] == [("failed", 3)]
    assert [row.job_run_id for row in target.read().collect()] == ["run-1"] * 5
