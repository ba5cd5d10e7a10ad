"""Tests for key-value loads, with a reference dictionary that applies requests sequentially."""

import gzip
import json
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from millrace.datasets import read_dataset
from millrace.keyvalue.dynamodb import DynamoDbStore
from millrace.keyvalue.items import MAX_ITEM_BYTES, unpack_items
from millrace.keyvalue.store import ExponentialBackoff, ThrottledError
from millrace.plans.store import loads
from millrace.plans.store.loads import ITEM_ATTRIBUTES
from millrace.session import register_pickle_by_value
from millrace.streaming.tables import stream_store_sync
from tests.support import row_multiset

register_pickle_by_value(__name__)

ITEM_SCHEMA = "pk string, sk string, payload string"
NO_BACKOFF = ExponentialBackoff(first_wait_seconds=0)


def item_bytes(request):
    values = {
        name: request[name].encode()
        for name in ITEM_ATTRIBUTES
        if request[name] is not None
    }
    if "payload" in values:
        values["payload"] = gzip.compress(values["payload"], 9)
    return sum(len(name) + len(value) for name, value in values.items())


def expected_store_items(requests):
    items = {}
    for request in sorted(
        requests, key=lambda r: (r.load_no, r.request_kind != "put", r.request_id)
    ):
        key = request.pk, request.sk
        if request.request_kind == "delete":
            items.pop(key, None)
        elif (
            request.request_kind == "put"
            and all(key)
            and item_bytes(request) <= MAX_ITEM_BYTES
        ):
            items[key] = [request[name] for name in ITEM_ATTRIBUTES]
    return row_multiset(list(items.values()))


@pytest.fixture
def requests(spark, any_dir):
    return read_dataset(spark, any_dir, "store_requests").collect()


def test_unpacks_highly_compressed_payloads_in_small_batches():
    payloads = [None, b"", *[bytes(500_000)] * 30, None]
    compressed = [
        None if payload is None else gzip.compress(payload) for payload in payloads
    ]
    sort_keys = list(range(len(payloads)))
    batches = list(
        unpack_items(pa.record_batch({"payload": compressed, "sk": sort_keys}))
    )
    assert max(batch.nbytes for batch in batches) < 4_000_000
    assert pa.Table.from_batches(batches).to_pydict() == {
        "payload": payloads,
        "sk": sort_keys,
    }


def test_backoff_delay_doubles_over_six_attempts():
    def raise_throttled(request):
        raise ThrottledError

    delays = []
    with pytest.raises(ThrottledError):
        ExponentialBackoff(sleep=delays.append).send(raise_throttled, None)
    assert delays == [5, 10, 20, 40, 80]


class ServiceError(Exception):
    def __init__(self, code):
        self.response = {"Error": {"Code": code}}


class FakeDynamoDb:
    """Throttles its first write, processes two requests per batch and scans two items per page."""

    def __init__(self, first_error="ThrottlingException"):
        self.items = {}
        self.errors = [ServiceError(first_error)]

    def describe_table(self, **kwargs):
        attributes = [{"AttributeName": name} for name in ("pk", "sk", "index_key")]
        return {
            "Table": {"KeySchema": attributes[:2], "AttributeDefinitions": attributes}
        }

    def batch_write_item(self, **kwargs):
        if self.errors:
            raise self.errors.pop()
        batch = kwargs["RequestItems"]["items"]
        for request in batch[:2]:
            if "PutRequest" in request:
                self.items[request["PutRequest"]["Item"]["sk"]["S"]] = request[
                    "PutRequest"
                ]["Item"]
            else:
                del self.items[request["DeleteRequest"]["Key"]["sk"]["S"]]
        return {"UnprocessedItems": {"items": batch[2:]}}

    def scan(self, **kwargs):
        keys = [
            key
            for key in sorted(self.items)
            if key > kwargs.get("ExclusiveStartKey", "")
        ]
        cursor = {"LastEvaluatedKey": keys[1]} if len(keys) > 2 else {}
        return {"Items": [self.items[key] for key in keys[:2]], **cursor}


def test_dynamodb_store_retries_unprocessed_items_and_paginates_scans():
    client = FakeDynamoDb()
    store = DynamoDbStore("items", lambda: client, segments=1)
    items = pa.record_batch(
        {"pk": ["p"] * 6, "sk": list("abcdef"), "payload": [b"1", None] * 3}
    )
    NO_BACKOFF.send(store.put, items)
    NO_BACKOFF.send(store.delete, items.select(["pk", "sk"]).slice(0, 1))
    pages = list(store.scan(0, items.schema))
    assert list(map(len, pages)) == [2, 2, 1]
    assert pa.Table.from_batches(pages).to_pylist() == items.slice(1).to_pylist()


def test_dynamodb_store_preserves_attribute_types():
    client = FakeDynamoDb()
    store = DynamoDbStore("items", lambda: client, segments=1)
    cases = {
        "pk": ("", {"S": ""}),
        "sk": ("5", {"S": "5"}),
        "count": (2**62 + 1, {"N": "4611686018427387905"}),
        "price": (Decimal("7.50"), {"N": "7.50"}),
        "active": (False, {"BOOL": False}),
        "note": (None, {"NULL": True}),
        "seen": (
            datetime(2025, 7, 1, microsecond=5),
            {"S": "2025-07-01T00:00:00.000005"},
        ),
    }
    item = {name: value for name, (value, _) in cases.items()} | {"index_key": None}
    items = pa.RecordBatch.from_pylist([item])
    NO_BACKOFF.send(store.put, items)
    assert client.items["5"] == {
        name: serialized for name, (_, serialized) in cases.items()
    }
    assert list(store.scan(0, items.schema)) == [items]
    assert store.key_names == ["pk", "sk"]


def test_dynamodb_store_does_not_retry_non_throttling_errors():
    store = DynamoDbStore("items", lambda: FakeDynamoDb("ValidationException"))
    with pytest.raises(ServiceError):
        NO_BACKOFF.send(store.put, pa.record_batch({"pk": ["p"], "sk": ["s"]}))
