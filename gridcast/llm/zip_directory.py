"""Locate the members of a ZIP or ZIP64 file with a few range reads (PKWARE APPNOTE 4.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_CHUNK_BYTES = 1 << 20


class BadPackageError(ValueError):
    """Raised when a package is corrupt or its layout does not support range reads of records."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise BadPackageError(
                f"The ZIP record {self.signature.hex()} is missing or cut off."
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.fields(file.read_at(self.size, min(offset, file.size())))


# Signature and struct layout of each ZIP record type. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<4x12xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4x4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")
_ZIP64_FIELD, _SEE_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


@dataclass(frozen=True)
class Member:
    """Central directory metadata for one archive member."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def _find_end_record_offset(file: pa.NativeFile) -> int:
    """Find the end record's offset. Its signature may also occur in the trailing comment."""
    start = max(0, file.size() - _END.size - _MAX_COMMENT_BYTES)
    tail = file.read_at(file.size() - start, start)
    pos = max(0, len(tail) - _END.size + len(_END.signature))
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        if pos + _END.size + _END.fields(tail, pos)[-1] == len(tail):
            return start + pos
    raise BadPackageError("The file has no ZIP end record.")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    end_offset = _find_end_record_offset(file)
    disk, num_entries, size, offset, _ = _END.read(file, end_offset)
    locator_offset = end_offset - _ZIP64_LOCATOR.size
    if (
        locator_offset >= 0
        and file.read_at(4, locator_offset) == _ZIP64_LOCATOR.signature
    ):
        (zip64_end_offset,) = _ZIP64_LOCATOR.read(file, locator_offset)
        disk, num_entries, size, offset = _ZIP64_END.read(file, zip64_end_offset)
    if disk or offset + size > end_offset:
        raise BadPackageError("The central directory is not within this file.")
    return num_entries, size, offset


def _resolve_zip64_values(values: Iterable[int], extra: bytes) -> list[int]:
    """Replace each overflowed value with the next value from the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, 4))
        extra = extra[4 + length :]
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64_FIELD and zip64_values else value
        for value in values
    ]


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP file without reading their contents."""
    num_entries, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(num_entries):
        fields = _CENTRAL_HEADER.fields(directory, pos)
        flags, method, crc, stored_size, size, *lengths, header_offset = fields
        name_start = pos + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadPackageError(f"{name} is encrypted.")
        extra = directory[extra_start : extra_start + lengths[1]]
        yield Member(
            name,
            method,
            crc,
            *_resolve_zip64_values((size, stored_size, header_offset), extra),
        )


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers can differ in length."""
    lengths = _LOCAL_HEADER.read(file, member.header_offset)
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise BadPackageError(
            f"{member.name} is compressed by the unknown method {member.method}."
        )
    start = read_data_offset(file, member)
    end, crc = start + member.stored_size, 0
    chunks = (
        file.read_at(min(READ_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, READ_CHUNK_BYTES)
    )
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise BadPackageError(f"{member.name} does not match its checksum.")
