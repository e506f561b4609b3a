"""Serialize and parse WARC 1.1 (ISO 28500) records. Each is a separate gzip member, so it can be read by offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**14


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header fields, and the HTTP headers and payload from its content block."""

    fields: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def escape_uri(url: str) -> str:
    """Percent-encode the characters that are not allowed in a URI, making it safe to use in a header line."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record and compress it as a gzip member."""
    record = (
        header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lowercase name, and the bytes following the header."""
    raw_header, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in raw_header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(data: bytes) -> WarcRecord:
    fields, body = _split_header(data)
    length = int(fields.get("content-length", -1))
    if not data.startswith(b"WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(
        fields, *(_split_header(body[:length]) if is_http else ({}, body[:length]))
    )


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield (offset, compressed length, record) for each record. Offsets are relative to the initial file position."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_READ_CHUNK_BYTES)):
                raise EOFError("the archive ends inside a record")
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, _parse_record(b"".join(parts))
        offset += length
