"""Build and parse WARC 1.1 records. Each is a separate gzip member to allow byte-range reads."""

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Mapping

# The placeholder for a missing URL, and the WARC profile for revisits with a duplicate payload.
NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tillcast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a page's response record, or a payload-free revisit record referencing its ``original``."""
    digest = b32encode(page["digest"]).decode()
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + _HEADER_TERMINATOR
    if page["record_type"] == "response":
        return _build_gzip_member(headers, http_header + page["payload"])
    original = page["original"]
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers, http_header)


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse a record from ``build_page_record``. Raise ``ValueError`` on a payload digest mismatch."""
    warc_header, _, body = gzip.decompress(gzip_member).partition(_HEADER_TERMINATOR)
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _HEADER_TERMINATOR
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if headers["WARC-Target-URI"] == NO_URL else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: Mapping, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        warc_header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compresslevel=4,
        mtime=0,
    )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])


def _make_record_id(*key_parts) -> str:
    """Return a deterministic id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or NO_URL
    )
