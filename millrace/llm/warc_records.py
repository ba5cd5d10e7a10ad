"""Serialization and parsing of WARC 1.1 response and revisit records for web pages."""

import base64
import re
import uuid
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)
# The version line, and the standard profile URI for revisit records with an identical payload.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID that is stable across runs."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} {url!r}").urn


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a revisit record (no payload) if it has an ``original``, else as a response.

    Two extension fields store the IDs of the page and of the original it refers to.
    """
    original = page["original"]
    digest = page["payload_digest"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id(page['page_id'], page['url'], digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(original['page_id'], original['url'], digest)}>",
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(_WARC_VERSION, warc_headers) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a record into ``RECORD_SCHEMA`` fields. Raises ``ValueError`` unless it is one complete record."""
    version, warc_headers, body = _parse_headers(record)
    content_length = int(warc_headers.get("Content-Length", -1))
    if version != _WARC_VERSION or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError("not one whole WARC record")
    _, http_headers, payload = _parse_headers(body[:content_length])
    url = warc_headers["WARC-Target-URI"]
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "page_id": _parse_optional_int(warc_headers.get("WARC-Page-ID")),
        "url": None if url == _DEFAULT_TARGET_URI else url,
        "payload": payload if warc_headers["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(digest).hex(),
        "refers_to_record": warc_headers.get("WARC-Refers-To", "").strip("<>") or None,
        "refers_to": _parse_optional_int(warc_headers.get("WARC-Refers-To-Page-ID")),
    }


def _format_target_uri(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or _DEFAULT_TARGET_URI
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
    start_line, *lines = header_bytes.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body
