"""Serialize and parse WARC 1.1 response and revisit records. A record is a dict with the fields of ``SCHEMA``."""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": _TIMESTAMP_TYPE,
        "http_head": pa.binary(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "original_id": pa.string(),
        "original_url": pa.string(),
        "original_fetched_at": _TIMESTAMP_TYPE,
    }
)

# Standard WARC profile URI for revisits with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since the WARC specification requires a target URI.
NO_URL = "about:invalid"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload digest mismatch."""


def serialize_record(record: dict) -> bytes:
    """Serialize a record, regenerating its WARC headers. Percent-encode whitespace and control characters in URLs."""
    is_revisit = record["record_type"] == "revisit"
    block = record["http_head"] + (b"" if is_revisit else record["payload"])
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": _format_date(record["fetched_at"]),
        "WARC-Target-URI": _format_target_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
    if is_revisit and record["original_id"]:
        headers["WARC-Refers-To"] = f"<{record['original_id']}>"
    if is_revisit and record["original_fetched_at"]:
        headers["WARC-Refers-To-Target-URI"] = _format_target_uri(
            record["original_url"]
        )
        headers["WARC-Refers-To-Date"] = _format_date(record["original_fetched_at"])
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed archive, skipping other record types."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(f"A record starts with {version[:20]!r}.")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdigit():
            raise MalformedArchiveError("A record does not state its length.")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise MalformedArchiveError("The last record is cut off.")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_record(headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            field, _, value = line.partition(":")
            name = field.lower()
            headers[name] = value.strip()
    return headers


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    if not {"warc-record-id", "warc-date"} <= headers.keys():
        raise MalformedArchiveError("A record lacks its id or its date.")
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    original_date = headers.get("warc-refers-to-date")
    record = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"].strip("<>"),
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": _parse_target_uri(headers.get("warc-target-uri")),
        "fetched_at": datetime.fromisoformat(headers["warc-date"]),
        "http_head": block,
        "payload_digest": expected_digest,
        "original_id": headers.get("warc-refers-to", "").strip("<>") or None,
        "original_url": _parse_target_uri(headers.get("warc-refers-to-target-uri")),
        "original_fetched_at": (
            datetime.fromisoformat(original_date) if original_date else None
        ),
    }
    if record["record_type"] == "revisit":
        return record
    blank_line = block.startswith(b"HTTP/") and _BLANK_LINE.search(block)
    head, payload = (
        (block[: blank_line.end()], block[blank_line.end() :])
        if blank_line
        else (b"", block)
    )
    digest = _sha1_base32(payload)
    if expected_digest not in (None, digest):
        raise MalformedArchiveError(
            f"The payload of {record['record_id']} does not match its digest."
        )
    return record | {
        "http_head": head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_date(timestamp: datetime) -> str:
    return (timestamp - timestamp.utcoffset()).replace(tzinfo=None).isoformat() + "Z"


def _format_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
    )


def _parse_target_uri(target_uri: str | None) -> str | None:
    return None if target_uri == NO_URL else target_uri
