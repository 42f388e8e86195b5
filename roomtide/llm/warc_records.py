"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"


class Capture(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self)))}>"

    @property
    def target_uri(self) -> str:
        return quote(self.url or UNKNOWN_URL, safe=string.punctuation)


class WarcRecord(NamedTuple):
    """A parsed WARC record. ``payload`` is None for a revisit."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes | None


def format_record(
    capture: Capture, date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Serialize a response with its payload or, given ``original``, a revisit referring to it."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR


def parse_record(content: bytes) -> WarcRecord:
    """Parse a record, validating the payload digest if it is a response."""
    raw_headers, _, body = content.partition(_HEADER_TERMINATOR)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(_HEADER_TERMINATOR)[
            2
        ]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = headers["WARC-Target-URI"]
    return WarcRecord(page_id, url, headers["WARC-Type"], refers_to, digest, payload)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR
