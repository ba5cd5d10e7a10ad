"""DynamoDB-backed key-value store. The caller supplies the client, so no SDK is imported."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import cached_property, partial
from typing import Any

import pyarrow as pa

from millrace.keyvalue.store import ExponentialBackoff, ThrottledError
from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Error codes that DynamoDB returns when it throttles a request.
THROTTLING_CODES = (
    "ThrottlingException",
    "ProvisionedThroughputExceededException",
    "RequestLimitExceeded",
)


@dataclass
class DynamoDbStore:
    """Each task creates its client with ``connect``, e.g. ``partial(boto3.client, "dynamodb")``."""

    table: str
    connect: Callable[[], Any]
    segments: int = 64
    batch_size: int = 25
    scan_backoff: ExponentialBackoff = field(default_factory=ExponentialBackoff)

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    @cached_property
    def _description(self) -> dict:
        # Bypass ``_client``: once it is cached, the store can no longer be pickled for tasks.
        return self.connect().describe_table(TableName=self.table)["Table"]

    @property
    def key_names(self) -> list[str]:
        """The names of the table's partition key and, if it has one, its sort key."""
        return [key["AttributeName"] for key in self._description["KeySchema"]]

    def put(self, items: pa.RecordBatch) -> None:
        """Upsert items, fully replacing any existing item with the same key."""
        self._write(items, "PutRequest", "Item")

    def delete(self, keys: pa.RecordBatch) -> None:
        """Delete items by key, ignoring keys that do not exist."""
        self._write(keys, "DeleteRequest", "Key")

    def scan(self, segment: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Scan one segment, yielding one batch per page with the attributes in ``schema``."""
        aliases = {f"#a{index}": name for index, name in enumerate(schema.names)}
        request = {
            "TableName": self.table,
            "Segment": segment,
            "TotalSegments": self.segments,
            "ConsistentRead": True,
            "ProjectionExpression": ", ".join(aliases),
            "ExpressionAttributeNames": aliases,
        }
        while request:
            page = self.scan_backoff.send(
                partial(_call_api, self._client.scan), request
            )
            yield _decoded(page["Items"], schema)
            cursor = page.get("LastEvaluatedKey")
            request = {**request, "ExclusiveStartKey": cursor} if cursor else None

    def _write(self, batch: pa.RecordBatch, request_type: str, item_field: str) -> None:
        # DynamoDB rejects NULL values for index keys, so omit those attributes when null.
        key_attributes = {
            attr["AttributeName"] for attr in self._description["AttributeDefinitions"]
        }
        items = (
            {
                name: _to_attribute_value(v)
                for name, v in item.items()
                if v is not None or name not in key_attributes
            }
            for item in batch.to_pylist()
        )
        requests = {self.table: [{request_type: {item_field: item}} for item in items]}
        response = _call_api(self._client.batch_write_item, {"RequestItems": requests})
        if unprocessed := response.get("UnprocessedItems", {}).get(self.table):
            raise ThrottledError(
                _decoded(
                    [request[request_type][item_field] for request in unprocessed],
                    batch.schema,
                )
            )


def _call_api(operation: Callable[..., dict], request: dict) -> dict:
    try:
        return operation(**request)
    except Exception as error:
        error_response = getattr(error, "response", None) or {}
        if error_response.get("Error", {}).get("Code") in THROTTLING_CODES:
            raise ThrottledError from error
        raise


def _to_attribute_value(value: object) -> dict:
    """Serialize to an AttributeValue, with numbers as exact strings and dates/times as ISO 8601."""
    match value:
        case None:
            return {"NULL": True}
        case bool():
            return {"BOOL": value}
        case int() | float() | Decimal():
            return {"N": str(value)}
        case bytes():
            return {"B": value}
        case date():
            return {"S": value.isoformat()}
        case str():
            return {"S": value}
    raise TypeError(f"cannot store a {type(value).__name__} as an attribute")


def _decoded(items: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def decode_column(attribute: pa.Field) -> pa.Array:
        attribute_values = (item.get(attribute.name, {"NULL": True}) for item in items)
        values = [
            None if "NULL" in value else next(iter(value.values()))
            for value in attribute_values
        ]
        return pa.array(values).cast(attribute.type)

    return pa.record_batch(list(map(decode_column, schema)), schema=schema)
