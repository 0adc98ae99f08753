"""Serialize and parse WARC 1.1 records of HTTP captures, with one gzip member per record."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
READ_BYTES = 1 << 14
BLANK_LINE = b"\r\n\r\n"


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    record = build_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
    return zlib.compress(record + BLANK_LINE, GZIP_LEVEL, GZIP_WBITS)


def unpack_records(
    archive: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, headers and block. Raise on corrupt data."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := archive.read(READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        length -= len(buffer)

        headers, body = parse_message(b"".join(parts))
        content_length = int(headers["content-length"])
        if body[content_length:] != BLANK_LINE:
            raise ValueError(
                f"the gzip member at offset {offset} is not exactly one record"
            )
        yield offset, length, headers, body[:content_length]
        offset += length
