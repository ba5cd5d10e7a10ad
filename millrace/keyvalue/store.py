"""What the loader needs from a key-value store, and how it waits when the store pushes back."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import pyarrow as pa

from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)
Request = TypeVar("Request")
Answer = TypeVar("Answer")

ITEM_KEY = ("pk", "sk")


class ThrottledError(Exception):
    """The store refused a request for now. ``remainder`` is the part it did not take, if known."""

    def __init__(self, remainder: object = None):
        super().__init__("the store is throttling requests")
        self.remainder = remainder


class KeyValueStore(Protocol):
    """A store that tasks can use directly. It is pickled, so it should connect lazily."""

    key_names: Sequence[str]
    """The attributes that the store's table declares as its partition key and its sort key."""

    batch_size: int
    """The most items that one put or delete may carry."""

    segments: int
    """Into how many disjoint parts a scan divides, and how many tasks write at once."""

    def put(self, items: pa.RecordBatch) -> None:
        """Replace whole items, keeping the type of each value. May raise ``Throttled``."""

    def delete(self, keys: pa.RecordBatch) -> None:
        """Remove the items that are present. May raise ``Throttled``."""

    def scan(self, segment: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The attributes named in ``schema`` of one segment's items, page by page."""


@dataclass(frozen=True)
class ExponentialBackoff:
    """Retries throttled requests with doubling waits, and gives up by raising."""

    attempts: int = 6
    first_wait_seconds: float = 5
    sleep: Callable[[float], None] = time.sleep

    def send(self, operation: Callable[[Request], Answer], request: Request) -> Answer:
        """Call ``operation`` until the store has taken the whole request."""
        for attempt in range(self.attempts - 1):
            try:
                return operation(request)
            except ThrottledError as refusal:
                request = request if refusal.remainder is None else refusal.remainder
                self.sleep(self.first_wait_seconds * 2**attempt)
        return operation(request)
