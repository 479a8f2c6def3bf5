"""File I/O inside Spark tasks, for formats that need random access or have no Spark writer."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``storage.qualify_path`` to an Arrow file system and the path within it."""
    scheme, host, fs_path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return file_system, root.rstrip("/") + fs_path


class StorageError(Exception):
    """A storage I/O failure. Not an ``OSError``, so that format readers do not mistake it for corrupt data."""


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"Tasks cannot use {path}: {error}") from error


def can_open(path: str) -> bool:
    """Return whether Arrow can find the path. Arrow supports fewer file systems and lacks Spark's credentials."""
    try:
        file_system, fs_path = resolve_filesystem(path)
        return file_system.get_file_info(fs_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


class _RandomAccessReader(io.RawIOBase):
    def __init__(self, path: str, start: int, size: int | None) -> None:
        with _wrap_storage_errors(path):
            file_system, fs_path = resolve_filesystem(path)
            self._file = file_system.open_input_file(fs_path)
            self._start = min(start, self._file.size())
            remaining = self._file.size() - self._start
        self._path = path
        self._size = remaining if size is None else min(size, remaining)
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if position < 0:
            raise OSError("Seek before the start of the file")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        position = min(self._place, self._size)
        with _wrap_storage_errors(self._path):
            data = self._file.read_at(
                min(len(buffer), self._size - position), self._start + position
            )
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file = None
        super().close()


def open_seekable(
    path: str, start: int = 0, size: int | None = None
) -> io.BufferedReader:
    """Open a file of any size, or a range of ``size`` bytes at offset ``start``, for buffered random access."""
    return io.BufferedReader(_RandomAccessReader(path, start, size), 1 << 20)


def write_chunks(path: str, chunks: Iterable[bytes]) -> int:
    """Write a new file, creating parent directories, and return its size. Errors from ``chunks`` are not wrapped."""
    with _wrap_storage_errors(path):
        file_system, fs_path = resolve_filesystem(path)
        file_system.create_dir(fs_path.rpartition("/")[0])
        file, size = file_system.open_output_stream(fs_path, compression=None), 0
    try:
        for chunk in chunks:
            with _wrap_storage_errors(path):
                size += file.write(chunk)
    finally:
        with _wrap_storage_errors(path):
            file.close()
    return size
