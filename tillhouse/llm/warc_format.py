"""Serialization and parsing of individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CRLF = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised when a record violates the expected format; the message gives the reason."""


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunked framing, extensions and trailers."""
    head, separator, body = block.partition(CRLF + CRLF)
    if not separator:
        raise MalformedRecordError("unfinished HTTP head")
    if not _IS_CHUNKED.search(head):
        return body
    chunks, position = [], 0
    while match := _CHUNK_HEAD.match(body, position):
        start = match.end()
        end = match.end() + int(match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[start:end])
        position = end + 2
    raise MalformedRecordError("broken chunked framing")


def joined_segments(segments: Sequence[Mapping]) -> bytes:
    """Validate and reassemble ordered segments, each with ``number``, ``total_length`` and ``block``."""
    if [segment["number"] for segment in segments] != list(range(1, len(segments) + 1)):
        raise MalformedRecordError("missing or conflicting segments")
    if segments[-1]["total_length"] is None:
        raise MalformedRecordError("missing last segment")
    block = b"".join(segment["block"] for segment in segments)
    if len(block) != segments[-1]["total_length"]:
        raise MalformedRecordError("wrong total length")
    return block


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + CRLF + CRLF, compresslevel=1, mtime=0)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, lowercasing header names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_next_record(stream)
            elif line.strip():
                raise MalformedRecordError("not the start of a record")
    except (EOFError, OSError, zlib.error) as error:
        raise MalformedRecordError("broken compression") from error


def _read_next_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    lines = []
    while (line := stream.readline()).rstrip(CRLF):
        lines.append(line)
    fields = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(
            " ", b"".join(lines).decode(errors="replace")
        ).split("\n")
    )
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    length = number(headers.get("content-length"))
    if length is None or not 0 <= length < 2**31:
        raise MalformedRecordError("no usable content length")
    block = stream.read(length)
    if len(block) < length:
        raise MalformedRecordError("truncated record")
    return headers, block


def number(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None
