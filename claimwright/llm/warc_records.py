"""Serialize and parse WARC records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

from claimwright.llm.zip_directory import CHUNK_BYTES, GZIP

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 4
MAX_HEAD_BYTES = 64 * 1024
READ_AHEAD_BYTES = 8 * 1024**2

# Extension header field that links a record to its source row.
PAGE_ID_FIELD = "Page-ID"


class _ReadAheadBuffer:
    """Coalesces small, forward-only reads into a few large ones, since each file read may be a remote request."""

    def __init__(self, file: pa.NativeFile, end: int):
        self._file, self._end = file, end
        self._start, self._buffer = 0, b""

    def at(self, position: int) -> bytes:
        """Read up to ``MAX_HEAD_BYTES`` from ``position``, stopping at the end of the range."""
        stop = min(position + MAX_HEAD_BYTES, self._end)
        if stop > self._start + len(self._buffer):
            self._start = position
            self._buffer = self._file.read_at(
                min(READ_AHEAD_BYTES, self._end - position), position
            )
        return self._buffer[position - self._start : stop - self._start]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Fields set to None are omitted."""
    fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzipped or plain record into its fields (keyed by lowercase name) and payload (without HTTP headers)."""
    if data.startswith(GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP)
        except zlib.error as error:
            raise ValueError(f"the record cannot be decompressed: {error}") from error
    fields, start, end = _parse_header(data)
    if end > len(data):
        raise ValueError("the range holds no whole WARC record")
    block = data[start:end]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def scan_records(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the offset, length and fields of each record in a byte range, retaining only each record's leading bytes.

    A corrupt record raises an error, because the records after it cannot be located.
    """
    reader = _ReadAheadBuffer(file, end)
    while start < end:
        data = reader.at(start)
        if padding := len(data) - len(data.lstrip(b"\r\n")):
            start += padding
            continue
        if data.startswith(GZIP_MAGIC):
            prefix, uncompressed_size, length = _measure_gzip(reader, start)
            fields, _, record_size = _parse_header(prefix)
            if uncompressed_size > record_size + len(BLANK_LINE):
                raise ValueError(
                    "several of its records are gzipped together, so none can be read alone"
                )
        else:
            fields, _, length = _parse_header(data)
            if start + length > end:
                raise ValueError(f"the record at byte {start} is cut short")
        yield start, length, fields
        start += length


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return an uncompressed record's header fields and the start and end offsets of its content block."""
    header_size = data.find(BLANK_LINE)
    header = data[: max(header_size, 0)].decode(errors="replace")
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not content_length.isdecimal():
        raise ValueError("the range does not start with a WARC record")
    start = header_size + len(BLANK_LINE)
    return fields, start, start + int(content_length)


def _measure_gzip(reader: _ReadAheadBuffer, start: int) -> tuple[bytes, int, int]:
    """Return the decompressed prefix, uncompressed size and compressed size of the gzip member at ``start``."""
    decompressor = zlib.decompressobj(GZIP)
    prefix = b""
    uncompressed_size = 0
    position = start
    while not decompressor.eof:
        chunk = reader.at(position)
        data = decompressor.decompress(chunk, CHUNK_BYTES)
        if not (chunk or data or decompressor.eof):
            raise ValueError(f"the record at byte {start} is cut short")
        prefix += data[: MAX_HEAD_BYTES - len(prefix)]
        uncompressed_size += len(data)
        position += len(chunk) - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    return prefix, uncompressed_size, position - start
