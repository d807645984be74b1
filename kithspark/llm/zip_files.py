"""Byte-range reads and single-pass writes of ZIP files on any Arrow filesystem, for use inside Spark tasks."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

READ_BYTES = 4 << 20

# ZIP format constants: compression methods, general purpose flags, the minimum version for ZIP64, the ZIP64
# extra field tag, the sentinel for a value stored in that field, and the DOS date for 1980-01-01.
STORED, DEFLATED = 0, 8
ENCRYPTED = 0x1
SIZES_FOLLOW = 0x8
UTF8_NAME = 0x800
VERSION = 45
ZIP64_TAG = 1
MOVED = 0xFFFFFFFF
FIRST_DAY = 0x21


class ArchiveError(ValueError):
    """Raised when an archive, or part of one, is corrupt or does not support byte-range reads."""


class _RecordLayout:
    """The binary layout of the fixed-size part of a ZIP record type."""

    def __init__(self, name: str, signature: bytes, field_format: str):
        self.name = name
        self.signature = signature
        self._format = f"<4s{field_format}"
        self.size = struct.calcsize(self._format)

    def pack(self, *values: int) -> bytes:
        return struct.pack(self._format, self.signature, *values)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ArchiveError(f"no {self.name} where one should be")
        return struct.unpack_from(self._format, data, offset)[1:]


LOCAL_HEADER = _RecordLayout("local header", b"PK\3\4", "5H3L2H")
DATA_DESCRIPTOR = _RecordLayout("data descriptor", b"PK\7\10", "L2Q")
DIRECTORY_ENTRY = _RecordLayout("central directory entry", b"PK\1\2", "6H3L5H2L")
ZIP64_END_RECORD = _RecordLayout("ZIP64 end record", b"PK\6\6", "Q2H2L4Q")
ZIP64_LOCATOR = _RecordLayout("ZIP64 locator", b"PK\6\7", "LQL")
END_RECORD = _RecordLayout("end record", b"PK\5\6", "4H2LH")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri_path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for :func:`read_range`."""
    arrow_fs, fs_path = resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if not 0 <= offset <= offset + length <= file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding blocks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block, READ_BYTES)
            block = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ArchiveError("compressed data ends early")


class ZipMember(NamedTuple):
    """Central directory metadata for one member."""

    name: str
    flags: int
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's offset and size. A comment of up to 64 KB may follow the end record."""
    for comment_bytes in (0, 0xFFFF):
        start = max(
            file.size() - ZIP64_LOCATOR.size - END_RECORD.size - comment_bytes, 0
        )
        tail = read_range(file, start, file.size() - start)
        for pos in range(
            len(tail) - END_RECORD.size,
            max(len(tail) - END_RECORD.size - comment_bytes, 0) - 1,
            -1,
        ):
            if (
                tail.startswith(END_RECORD.signature, pos)
                and END_RECORD.unpack(tail, pos)[-1]
                == len(tail) - pos - END_RECORD.size
            ):
                *_, size, offset, _ = END_RECORD.unpack(tail, pos)
                if pos >= ZIP64_LOCATOR.size and tail.startswith(
                    ZIP64_LOCATOR.signature, pos - ZIP64_LOCATOR.size
                ):
                    _, zip64_end_offset, _ = ZIP64_LOCATOR.unpack(
                        tail, pos - ZIP64_LOCATOR.size
                    )
                    *_, size, offset = ZIP64_END_RECORD.unpack(
                        read_range(file, zip64_end_offset, ZIP64_END_RECORD.size)
                    )
                return offset, size
    raise ArchiveError("no ZIP end record")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<2H", extra)
        content = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if tag == ZIP64_TAG:
            zip64_values = list(struct.unpack_from(f"<{len(content) // 8}Q", content))
    if len(zip64_values) < values.count(MOVED):
        raise ArchiveError("a ZIP64 extra field is missing or too short")
    return [zip64_values.pop(0) if value == MOVED else value for value in values]


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return a ZIP file's members by name, reading only the central directory and end records."""
    directory = read_range(file, *_find_central_directory(file))
    members = {}
    pos = 0
    while pos < len(directory):
        _, _, flags, method, _, _, crc, stored_size, size, *rest = (
            DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_bytes, extra_bytes, comment_bytes, *_, header_offset = rest
        pos += DIRECTORY_ENTRY.size + name_bytes
        name = directory[pos - name_bytes : pos].decode(
            "utf-8" if flags & UTF8_NAME else "cp437", "replace"
        )
        values = _apply_zip64_extra(
            [size, stored_size, header_offset], directory[pos : pos + extra_bytes]
        )
        members[name] = ZipMember(name, flags, method, crc, *values)
        pos += extra_bytes + comment_bytes
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. This needs the local header, whose extra field has variable length."""
    header = read_range(file, member.header_offset, LOCAL_HEADER.size)
    *_, name_bytes, extra_bytes = LOCAL_HEADER.unpack(header)
    return member.header_offset + LOCAL_HEADER.size + name_bytes + extra_bytes


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's content in blocks. A CRC mismatch raises only after the last block is yielded."""
    if member.flags & ENCRYPTED or member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} is encrypted or compressed in an unknown way"
        )
    start = read_data_offset(file, member)
    end, crc = start + member.stored_size, 0
    blocks = (
        read_range(file, pos, min(READ_BYTES, end - pos))
        for pos in range(start, end, READ_BYTES)
    )
    for block in (
        blocks
        if member.method == STORED
        else decompress_blocks(blocks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(block, crc)
        yield block
    if crc != member.crc:
        raise ArchiveError(f"{member.name} fails its checksum")


class ZipWriter:
    """Writes uncompressed members to a non-seekable stream. Always uses ZIP64, as sizes are unknown upfront."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._entries = []
        self._written = 0

    def _write(self, data: bytes) -> None:
        self._stream.write(data)
        self._written += len(data)

    def add(self, name: str, blocks: Iterable[bytes]) -> int:
        """Write one member and return its size."""
        encoded_name = name.encode()
        offset = self._written
        crc = 0
        size = 0
        common_fields = VERSION, SIZES_FOLLOW | UTF8_NAME, STORED, 0, FIRST_DAY
        extra = struct.pack("<2H2Q", ZIP64_TAG, 16, 0, 0)
        self._write(
            LOCAL_HEADER.pack(
                *common_fields, 0, MOVED, MOVED, len(encoded_name), len(extra)
            )
            + encoded_name
            + extra
        )
        for block in blocks:
            crc = zlib.crc32(block, crc)
            size = size + len(block)
            self._write(block)
        self._write(DATA_DESCRIPTOR.pack(crc, size, size))
        extra = struct.pack("<2H3Q", ZIP64_TAG, 24, size, size, offset)
        fields = (
            VERSION,
            *common_fields,
            crc,
            MOVED,
            MOVED,
            len(encoded_name),
            len(extra),
            0,
            0,
            0,
            0,
            MOVED,
        )
        self._entries.append(DIRECTORY_ENTRY.pack(*fields) + encoded_name + extra)
        return size

    def finish(self) -> None:
        """Write the central directory and the end records."""
        directory = b"".join(self._entries)
        n = len(self._entries)
        offset = self._written
        self._write(directory)
        self._write(
            ZIP64_END_RECORD.pack(
                ZIP64_END_RECORD.size - 12,
                VERSION,
                VERSION,
                0,
                0,
                n,
                n,
                len(directory),
                offset,
            )
        )
        self._write(ZIP64_LOCATOR.pack(0, offset + len(directory), 1))
        self._write(END_RECORD.pack(0, 0, 0xFFFF, 0xFFFF, MOVED, MOVED, 0))
