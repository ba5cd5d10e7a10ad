"""Parse records from JSON pages, preserving the original text of every number.

Spark's JSON functions parse decimals as doubles, which turns 7.50 into 7.5 and 1e999 into
Infinity. To avoid this, each page is parsed once in Python, with numbers kept as text.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Numbers are parsed as raw bytes, which distinguishes them from every other JSON type.
_JSON_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def extract_record_values(body: Column, fields: Sequence[str]) -> Column:
    """Extract ``fields`` as a struct of strings for each element of the page's ``data`` array.

    Strings are decoded and other values are serialized as compact JSON. JSON nulls, missing
    fields and all fields of non-object elements are returned as null.
    """

    def extract_values(records: list) -> list[tuple]:
        objects = (record if type(record) is dict else {} for record in records)
        return [tuple(map(_to_text, map(record.get, fields))) for record in objects]

    return _apply_page_udf(body, extract_values, dict.fromkeys(fields, pa.string()))


def field_type_counts(body: Column, declared_fields: Sequence[str]) -> Column:
    """Count the objects in ``data`` by field and JSON type, including missing declared fields."""
    default_types = dict.fromkeys(declared_fields, "absent")

    def count_types(records: list) -> list[tuple]:
        objects = (record for record in records if type(record) is dict)
        schema_counts = Counter(
            (tuple(record), tuple(map(type, record.values()))) for record in objects
        )
        type_counts = Counter()
        for (names, types), count in schema_counts.items():
            field_types = default_types | dict(
                zip(names, map(_JSON_TYPES.get, types), strict=True)
            )
            type_counts.update(dict.fromkeys(field_types.items(), count))
        return [
            (_to_text(name), json_type, count)
            for (name, json_type), count in type_counts.items()
        ]

    fields = {
        "field_name": pa.string(),
        "json_type": pa.string(),
        "records": pa.int64(),
    }
    return _apply_page_udf(body, count_types, fields)


def _apply_page_udf(
    body: Column, transform: Callable[[list], list[tuple]], fields: dict
) -> Column:
    result_type = pa.list_(pa.struct(fields))

    def parse_pages(bodies: pa.Array) -> pa.Array:
        pages = (
            pa.array([transform(_records(text.as_py()))], result_type)
            for text in bodies
        )
        return pa.concat_arrays([pa.array([], result_type), *pages])

    return F.arrow_udf(parse_pages, from_arrow_type(result_type))(
        F.make_valid_utf8(body)
    )


def _records(body: str | None) -> list:
    try:
        page = json.loads(body or "", parse_int=str.encode, parse_float=str.encode)
    except ValueError:
        return []
    records = page.get("data") if type(page) is dict else None
    return records if type(records) is list else []


def _to_text(value: object) -> bytes | None:
    if type(value) is str:
        return value.encode(errors="replace")
    return None if value is None else _to_json_text(value)


def _to_json_text(value: object) -> bytes:
    if type(value) is bytes:
        return value
    if type(value) is list:
        return b"[%s]" % b",".join(map(_to_json_text, value))
    if type(value) is dict:
        members = zip(
            map(_to_json_text, value), map(_to_json_text, value.values()), strict=True
        )
        return b"{%s}" % b",".join(map(b":".join, members))
    return json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace")
