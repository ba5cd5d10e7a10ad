"""Payload compression and item size checks for the key-value store."""

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ITEM_BYTES = 389_120
PAYLOAD_COLUMN = "payload"
_GZIP_LEVEL = 9
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNPACKED_PAGE_BYTES = 2 * 1024 * 1024


def _compress(values: pa.Array) -> pa.Array:
    compressed = [
        None if value is None else zlib.compress(value, _GZIP_LEVEL, _GZIP_WBITS)
        for value in values.to_pylist()
    ]
    return pa.array(compressed, pa.binary())


def _gunzip(value: bytes | None) -> bytes | None:
    return None if value is None else zlib.decompress(value, _GZIP_WBITS)


def _decompress(values: pa.Array) -> pa.Array:
    return pa.array([_gunzip(value) for value in values.to_pylist()], pa.binary())


def gzip_text(text: Column) -> Column:
    """Gzip the text's UTF-8 bytes. The output is deterministic, and nulls are preserved."""
    return F.arrow_udf(_compress, BinaryType())(text.cast("binary"))


def gunzip_text(compressed: Column) -> Column:
    """Decompress the output of ``gzip_text`` back to a string."""
    return F.arrow_udf(_decompress, BinaryType())(compressed).cast("string")


def pack_items(
    df: DataFrame, attributes: Sequence[str], payload: str = PAYLOAD_COLUMN
) -> DataFrame:
    """Gzip the payload and add ``item_bytes``, the size of non-null attributes' names and values."""
    attribute_sizes = [
        F.coalesce(F.octet_length(name).cast("long") + len(name.encode()), F.lit(0))
        for name in attributes
    ]
    if payload in attributes:
        df = df.withColumn(payload, gzip_text(F.col(payload)))
    return df.withColumn("item_bytes", sum(attribute_sizes, F.lit(0)))


def unpack_items(
    page: pa.RecordBatch, payload: str = PAYLOAD_COLUMN
) -> Iterator[pa.RecordBatch]:
    """Decompress the payload column, if present, yielding batches of a few megabytes each.

    A payload can expand to 1000x its compressed size, so even a small page must be split.
    """
    if payload not in page.schema.names:
        yield page
        return
    payload_index = page.schema.get_field_index(payload)
    values = []
    buffered_bytes = 0
    for end, compressed in enumerate(page[payload], 1):
        values.append(_gunzip(compressed.as_py()))
        buffered_bytes += len(values[-1] or b"")
        if buffered_bytes >= _UNPACKED_PAGE_BYTES or end == len(page):
            items = page.slice(end - len(values), len(values))
            yield items.set_column(
                payload_index, payload, pa.array(values, pa.binary())
            )
            values, buffered_bytes = [], 0


def is_within_size_limit(max_bytes: int = MAX_ITEM_BYTES) -> Column:
    """Check whether an item from ``pack_items`` is within the size limit."""
    return F.col("item_bytes") <= max_bytes
