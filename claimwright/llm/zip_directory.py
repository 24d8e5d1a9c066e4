"""List the members of a ZIP or ZIP64 archive by reading only its central directory.

Record layouts follow the ZIP specification (APPNOTE), with unused fields skipped.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


END = _RecordFormat(b"PK\x05\x06", "<4xH6xIIH")
ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
ZIP64_END = _RecordFormat(b"PK\x06\x06", "<16xI20xQQ")
DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

ZIP64_FIELD = 1
SEE_ZIP64 = 0xFFFFFFFF
ENCRYPTED, UTF8_NAME = 0x1, 0x800
MAX_COMMENT_BYTES = 0xFFFF

CHUNK_BYTES = 1024**2
RAW_DEFLATE, GZIP = -15, 31


class ZipMember(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_size: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members in the central directory. Raise unless the file is a complete, unencrypted ZIP archive."""
    size, offset = _locate_central_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = []
    while position < size:
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _unpack_fields(DIRECTORY_ENTRY, directory, position)
        )
        name_start = position + DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, stored_size, header_offset], extra
        )
        members.append(ZipMember(name, method, header_offset, stored_size))
        position = name_start + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, which may differ in length from its directory entry."""
    header = file.read_at(LOCAL_HEADER.size, member.header_offset)
    return (
        member.header_offset + len(header) + sum(_unpack_fields(LOCAL_HEADER, header))
    )


def read_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a text member, reading in chunks. The member may be deflated, gzipped or both."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} has the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, RAW_DEFLATE)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _unpack_fields(record: _RecordFormat, data: bytes, position: int = 0) -> tuple:
    if not data.startswith(record.signature, position) or position + record.size > len(
        data
    ):
        raise ValueError(f"the ZIP record {record.signature!r} is missing or cut short")
    return struct.unpack_from(record.layout, data, position)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(file.size(), ZIP64_LOCATOR.size + END.size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so look for the end record whose comment ends at EOF.
    search_end = max(0, len(tail) - END.size + len(END.signature))
    while (position := tail.rfind(END.signature, 0, search_end)) >= 0:
        disk_number, size, offset, comment_size = _unpack_fields(END, tail, position)
        if position + END.size + comment_size == len(tail):
            break
        search_end = position
    else:
        raise ValueError("it has no ZIP directory")
    locator = position - ZIP64_LOCATOR.size
    if locator >= 0 and tail.startswith(ZIP64_LOCATOR.signature, locator):
        disk_number, size, offset = _unpack_fields(
            ZIP64_END,
            file.read_at(ZIP64_END.size, *_unpack_fields(ZIP64_LOCATOR, tail, locator)),
        )
    if disk_number or offset + size > file.size():
        raise ValueError("it is only a part of a ZIP file")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    n_overflows, position = values.count(SEE_ZIP64), 0
    while n_overflows and position + 4 + 8 * n_overflows <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, position)
        if header_id == ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{n_overflows}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
        position += 4 + length
    return values


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("a compressed member is cut short")
