"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_MAX_HEADER_LINE = 2**20
_READ_BYTES = 2**24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised when a WARC record or chunked HTTP body is malformed."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + 2 * CRLF + block + 2 * CRLF


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` with lowercase header names, buffering one record at a time."""
    while line := stream.readline(_MAX_HEADER_LINE):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("expected the start of a record")
        headers, name = {}, None
        while (
            line := stream.readline(_MAX_HEADER_LINE).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                field, _, value = line.partition(":")
                headers[name := field.lower()] = value.strip()
        yield headers, _read_block(
            stream, parse_numeric_header(headers.get("content-length"))
        )


def parse_numeric_header(value: str | None) -> int | None:
    """Parse a header as an integer, or return None if it is invalid or could overflow 64 bits."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + 2 * CRLF
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        terminator = size < len(body) and _LINE_END.match(
            body, chunk_header.end() + size
        )
        if not terminator:
            break
        chunks.append(body[chunk_header.end() : terminator.start()])
        position = terminator.end()
    raise FramingError("broken chunk")


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body with any chunked encoding removed. Content-Encoding is not decoded."""
    headers, *rest = _HEADER_END.split(block, maxsplit=1)
    body = b"".join(rest)
    return decode_chunked(body) if body and _CHUNKED.search(headers) else body


def _read_block(stream: BinaryIO, size: int | None) -> bytes:
    if size is None:
        raise FramingError("a record without a length")
    chunks = []
    while size and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise FramingError("the archive ends inside a record")
    return b"".join(chunks)
