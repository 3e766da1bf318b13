"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ (\d{3})")
_MAX_LINE_BYTES = 1 << 20


class WarcFormatError(ValueError):
    """Raised for malformed WARC data. The message describes the problem."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _CRLF, _CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records one at a time as ``(fields, block)`` pairs with lowercase field names."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record starts here")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(_CRLF):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        if (length := parse_int64(fields.get("content-length"))) is None or length < 0:
            raise WarcFormatError("a record states no length")
        yield fields, _read_exactly(stream, length)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    parts = []
    while length:
        parts.append(stream.read(min(length, 1 << 24)))
        if not parts[-1]:
            raise WarcFormatError("the file ends inside a record")
        length -= len(parts[-1])
    return b"".join(parts)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Indented continuation lines are unfolded."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing or invalid."""
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding. Chunk extensions and trailers are ignored."""
    chunks, pos = [], 0
    while header := _CHUNK_HEADER.match(body, pos):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        pos = header.end() + size + len(_CRLF)
        if body[pos - len(_CRLF) : pos] != _CRLF:
            break
        chunks.append(body[header.end() : pos - len(_CRLF)])
    raise WarcFormatError("broken chunk framing")


def parse_response(block: bytes) -> tuple[int, bytes]:
    """Return the status code and payload of an HTTP response, decoding the body if chunked."""
    header, _, body = block.partition(_CRLF * 2)
    if not (status := _STATUS_LINE.match(header)):
        raise WarcFormatError("no HTTP status line")
    is_chunked = (
        parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return int(status[1]), decode_chunked(body) if is_chunked and body else body


def check_digest(payload: bytes, declared_digest: str | None) -> None:
    """Verify a payload against its hex or Base32 digest. Unknown algorithms are skipped."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcFormatError("the payload does not match its digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
