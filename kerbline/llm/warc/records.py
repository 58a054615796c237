"""Serialize and parse individual WARC records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = b"WARC/1.1"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t\r]*$")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of the content in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding header control characters."""
    lines = [
        _CONTROL_CHAR_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}"
        )
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"\r\n".join([_VERSION, "\r\n".join(lines).encode(), b"", block, b"", b""])


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record in a file."""
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a plain or gzipped archive.

    Field names are lowercased. Raises ValueError at the first corrupt record, since no later
    record boundary can be trusted.
    """
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
    except (EOFError, OSError, OverflowError, zlib.error) as error:
        raise ValueError(f"unreadable data: {error}") from error


def _parse_record(first_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a version line")
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    remaining_bytes = int(fields.get("content-length", "-1"))
    if remaining_bytes < 0:
        raise ValueError("a record has no length")
    # Read incrementally so that a corrupt Content-Length cannot trigger a huge allocation.
    parts = []
    while remaining_bytes and (part := stream.read(min(remaining_bytes, 2**24))):
        parts.append(part)
        remaining_bytes -= len(part)
    if remaining_bytes:
        raise ValueError("the last record is cut short")
    return fields, b"".join(parts)


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize an HTML payload as an HTTP response with chunked transfer encoding."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes) -> tuple[int, bytes]:
    """Return an HTTP response's status and dechunked payload. Raises ValueError if malformed."""
    status_match = _STATUS_LINE_PATTERN.match(block)
    header_end = _HEADER_END_PATTERN.search(block)
    if not status_match or not header_end:
        raise ValueError("not an HTTP response")
    if _CHUNKED_ENCODING_PATTERN.search(block, 0, header_end.start()):
        return int(status_match[1]), b"".join(
            _iter_http_chunks(block, header_end.end())
        )
    return int(status_match[1]), block[header_end.end() :]


def _iter_http_chunks(block: bytes, offset: int) -> Iterator[bytes]:
    """Yield chunk data up to the terminating empty chunk, skipping extensions and trailers."""
    while size_line := _CHUNK_SIZE_PATTERN.match(block, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return
        if end > len(block) or not (line_end := _LINE_END_PATTERN.match(block, end)):
            break
        yield block[size_line.end() : end]
        offset = line_end.end()
    raise ValueError("broken chunked framing")
