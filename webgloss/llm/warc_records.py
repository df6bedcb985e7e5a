"""Serialise and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since the format requires a target URI.
UNKNOWN_TARGET = "urn:webgloss:unknown"

_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A response or revisit record. The size and SHA-256 digest describe the full payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: webgloss\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    record: Record, date: str, original_url: str | None = None
) -> bytes:
    """Serialise a page's record as a gzip member. A revisit has HTTP headers but no payload."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(record.url),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == "revisit":
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, original_url, record.payload_digest
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    return _build_gzip_member(
        headers,
        _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b""),
    )


def parse_member(member: bytes) -> Record:
    """Parse the output of ``build_page_member``. A corrupt member fails gzip's integrity check."""
    headers, body = _parse_headers(gzip.decompress(member))
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    target_uri = headers["WARC-Target-URI"]
    record_type = headers["WARC-Type"]
    return Record(
        page_id,
        None if target_uri == UNKNOWN_TARGET else target_uri,
        record_type,
        refers_to,
        int(http_headers["Content-Length"]),
        headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload if record_type == "response" else None,
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are unsafe in a header."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_TARGET


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = _format_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(
        header_bytes + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
