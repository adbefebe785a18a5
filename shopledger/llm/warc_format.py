"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2

_RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK",
    b"Content-Type: text/html; charset=utf-8",
    b"Transfer-Encoding: chunked",
)
_RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block or parse error."""

    fields: dict[str, str]
    block: bytes | None
    problem: str | None = None


class FramingError(ValueError):
    """Raised when an HTTP message has an unterminated header or invalid chunk framing."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_non_negative_int(value: str | None) -> int | None:
    """Parse a non-negative integer of up to 18 digits (to fit int64). Return None if invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return BLANK_LINE.join([header.encode(), block, b""])


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    header = LINE_END.join(_RESPONSE_HEAD)
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return (
        header
        + BLANK_LINE
        + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with any chunk framing removed. Content-Encoding is not decoded."""
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise FramingError("broken HTTP header")
    if (
        not _parse_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + len(LINE_END)] != LINE_END:
            break
        chunks.append(body[start:end])
        offset = end + len(LINE_END)
    raise FramingError("broken chunk framing")


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a file split on blank lines, holding one record in memory at a time.

    Blocks are reassembled using Content-Length, so they may contain blank lines or nested records.
    Malformed input yields a record with ``problem`` set, and parsing resumes at the next record.
    """
    source, pushback = iter(chunks), []

    def next_chunk() -> bytes | None:
        return pushback.pop() if pushback else next(source, None)

    out_of_sync = False
    while (chunk := next_chunk()) is not None:
        header = chunk.lstrip(LINE_END)
        if not _RECORD_START.match(header):
            if header and not out_of_sync:
                out_of_sync = True
                yield Record({}, None, "not a record")
            continue
        fields = _parse_fields(header)
        length = parse_non_negative_int(fields.get("content-length"))
        parts, size = [], 0
        while (
            length is not None
            and size <= length
            and (chunk := next_chunk()) is not None
        ):
            parts.append(chunk)
            size += len(chunk) + len(BLANK_LINE)
        data = BLANK_LINE.join([*parts, b""])
        # If a block ends with CRLF, half of the record terminator falls in the next chunk.
        out_of_sync = length is None or data[length:] not in (BLANK_LINE, LINE_END)
        if out_of_sync:
            pushback += reversed(parts)
            yield Record(fields, None, "wrong content length")
        else:
            yield Record(fields, data[:length])


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` header fields after the start line, lowercasing the names."""
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
