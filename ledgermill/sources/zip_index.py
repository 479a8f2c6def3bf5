"""Index of ZIP entry offsets, so tasks can read selected entries without the central directory or other entries."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import IO, NamedTuple

from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Exceptions raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported data.
ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Local file header fields: signature, flags, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s2xH18xHH"
_UTF8_NAME_FLAG = 0x800
_ENCRYPTED_OR_PATCHED_FLAGS = 0x61


class EntryInfo(NamedTuple):
    """Entry metadata. ``room`` is the byte count from ``offset`` to the next entry or the central directory."""

    offset: int
    room: int
    method: int
    packed_size: int
    size: int
    crc: int
    name_crc: int


class Chunk(NamedTuple):
    """Adjacent entries in the byte range from ``start`` to ``end``, with offsets relative to ``start``."""

    start: int
    end: int
    entries: list[tuple[str, EntryInfo]]


def read_index(file: IO[bytes], suffix: str) -> list[tuple[str, EntryInfo]]:
    """Return the entries whose names end in ``suffix``, sorted by offset. For duplicate names, keep the last."""
    archive = zipfile.ZipFile(file)
    end = archive.start_dir
    boundaries = sorted({end, *(entry.header_offset for entry in archive.infolist())})

    def to_entry_info(entry: zipfile.ZipInfo) -> EntryInfo:
        """Build entry metadata. Unreadable entries get ``room=0``; forged sizes are capped to fit a BIGINT column."""
        start = entry.header_offset
        is_readable = (
            0 <= start < end and not entry.flag_bits & _ENCRYPTED_OR_PATCHED_FLAGS
        )
        offset, span = (
            (start, boundaries[bisect_right(boundaries, start)] - start)
            if is_readable
            else (0, 0)
        )
        sizes = (min(size, 2**62) for size in (entry.compress_size, entry.file_size))
        return EntryInfo(
            offset,
            span,
            entry.compress_type,
            *sizes,
            entry.CRC,
            zlib.crc32(entry.orig_filename.encode()),
        )

    index = {
        entry.filename: to_entry_info(entry)
        for entry in archive.infolist()
        if entry.filename.endswith(suffix)
    }
    return sorted(index.items(), key=lambda entry: entry[1].offset)


def split_into_chunks(
    entries: Iterable[tuple[str, EntryInfo]], max_bytes: int
) -> Iterator[Chunk]:
    """Split an index into chunks whose byte range and uncompressed size are both at most ``max_bytes``.

    An entry that exceeds the limit gets its own chunk.
    """
    start = end = uncompressed_size = 0
    chunk_entries = []
    for name, info in entries:
        if (
            chunk_entries
            and max(info.offset + info.room - start, uncompressed_size + info.size)
            > max_bytes
        ):
            yield Chunk(start, end, chunk_entries)
            chunk_entries = []
        if not chunk_entries:
            start, uncompressed_size = info.offset, 0
        end = info.offset + info.room
        uncompressed_size = uncompressed_size + info.size
        chunk_entries.append((name, info._replace(offset=info.offset - start)))
    if chunk_entries:
        yield Chunk(start, end, chunk_entries)


def open_entry(file: IO[bytes], info: EntryInfo) -> IO[bytes]:
    """Open an entry as a decompressed, CRC-checked stream. Leaves ``file`` at the start of the compressed data."""
    entry = zipfile.ZipInfo()
    (
        offset,
        span,
        entry.compress_type,
        entry.compress_size,
        entry.file_size,
        entry.CRC,
        name_crc,
    ) = info
    file.seek(offset)
    header = file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, flags, name_length, extra_length = struct.unpack(
        _LOCAL_HEADER_FORMAT, header
    )
    name = file.read(name_length).decode(
        "utf-8" if flags & _UTF8_NAME_FLAG else "cp437"
    )
    if signature != b"PK\x03\x04" or zlib.crc32(name.encode()) != name_crc:
        raise zipfile.BadZipFile("The entry does not start where the directory says")
    if file.seek(extra_length, io.SEEK_CUR) + entry.compress_size > offset + span:
        raise zipfile.BadZipFile("The entry runs into what follows it")
    return zipfile.ZipExtFile(file, "r", entry)
