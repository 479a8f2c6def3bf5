"""Extract XML filings from delivery archives, which are nested ZIPs (outer ZIP, inner ZIPs, XML members).

The data is skewed: one full-snapshot delivery, or one of its inner ZIPs, may contain a large share of all filings.
Only the ZIP central directories are therefore read by a single task. The entries of a landed archive are partitioned
by byte range, and many tasks open the file to fetch them. A small inner ZIP is then shuffled whole. A large one is
indexed and split into chunks of still-compressed members, which are distributed round-robin:

- If it is stored uncompressed in a landed file, each chunk is just a byte range of that file.
- Otherwise one task has to decompress it, because a deflate stream is not seekable. The chunks carry their bytes
  inline, unless the ZIP is too large to buffer; then they are byte ranges of a spill file in the shared folder.

Nothing is decompressed twice. The trade-off is that one task may find an inner ZIP corrupt after others have emitted
its members, so anything derived from the members must go through :func:`collapse_corrupt_zips` before it is used.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, groupby, pairwise
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill import storage
from ledgermill.functions.keys import ORIGIN_COLUMNS
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.sources.zip_index import (
    ZIP_READ_ERRORS,
    EntryInfo,
    split_into_chunks,
    open_entry,
    read_index,
)
from ledgermill.task_files import open_seekable, write_chunks
from ledgermill.workers import batches_of, register_pickle_by_value
from ledgermill.workspace import checkpoint_with_metrics, new_run_path

register_pickle_by_value(__name__)

BAD_ARCHIVE = "bad_archive"

# Columns that must be preserved between ``read_entries`` and ``collapse_corrupt_zips``.
ENTRY_COLUMNS = (*ORIGIN_COLUMNS, "holds", "spoils")

# Uncompressed bytes that a task buffers before emitting a batch. Building the batch takes several times as much
# memory, which the worker then retains for its lifetime.
_BATCH_BYTES = 1 << 18

# Per-task buffer limits for one inner ZIP, and for its uncompressed members until all of them have been validated.
_HELD_BYTES = 64 << 20
_HELD_MEMBER_BYTES = 1 << 20
_LONGEST_SPARK_VALUE = 2**31 - 2**20

# Bytes of archives or members that Spark sends to Python per batch. A larger row is still sent whole.
_HANDED_BYTES = 2 << 20


class _ArchiveRow(NamedTuple):
    """An archive, inner ZIP or member, or pending ``entries`` to be read from ``content`` or ``span``."""

    file_path: str
    modified_at: datetime | None
    inner_name: str = ""
    member_name: str = ""
    content: bytes | pa.Buffer | None = None
    size_bytes: int | None = None
    sha256: str | None = None
    holds: int | None = None
    spoils: bool = False
    entries: list[tuple[str, EntryInfo]] | None = None
    span: dict | None = None
    turn: int = 0


_ROWS = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "inner_name": pa.string(),
        "member_name": pa.string(),
        "content": pa.binary(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "holds": pa.int64(),
        "spoils": pa.bool_(),
        "entries": pa.map_(pa.string(), pa.list_(pa.int64())),
        "span": pa.struct(
            {"path": pa.string(), "start": pa.int64(), "size": pa.int64()}
        ),
        "turn": pa.int64(),
    }
)


def _read_chunks(stream: IO[bytes]) -> Iterator[bytes]:
    return iter(partial(stream.read, _BATCH_BYTES), b"")


def _catch_zip_errors(
    inner_zip: _ArchiveRow, rows: Iterable[_ArchiveRow]
) -> Iterator[_ArchiveRow]:
    """Yield the readable rows of an inner ZIP, followed by a corruption marker row if reading fails."""
    try:
        yield from rows
    except ZIP_READ_ERRORS:
        yield inner_zip._replace(spoils=True)


@dataclass(frozen=True)
class _ArchiveSplitter:
    """Opens outer ZIPs and splits their contents into work items of bounded size."""

    split_above: int
    spill_folder: str

    def _chunks(
        self,
        inner_zip: _ArchiveRow,
        index: list,
        content: bytes | None,
        span: dict | None,
    ) -> Iterator[_ArchiveRow]:
        yield inner_zip._replace(holds=len(index))
        for partition_key, (start, end, entries) in enumerate(
            split_into_chunks(index, self.split_above), inner_zip.turn
        ):
            chunk_span = span and span | {
                "start": span["start"] + start,
                "size": end - start,
            }
            yield inner_zip._replace(
                entries=entries,
                content=None if span else content[start:end],
                span=chunk_span,
                turn=partition_key,
            )

    def _inner(
        self,
        archive: _ArchiveRow,
        file: IO[bytes],
        name: str,
        place: EntryInfo,
        is_landed: bool,
    ) -> Iterable[_ArchiveRow]:
        inner_zip = archive._replace(
            inner_name=name, turn=zlib.crc32(f"{archive.file_path}/{name}".encode())
        )
        try:
            stream, content, span = open_entry(file, place), None, None
            if (
                is_landed
                and place.method == zipfile.ZIP_STORED
                and place.packed_size > self.split_above
            ):
                span = {
                    "path": archive.file_path,
                    "start": file.tell(),
                    "size": place.packed_size,
                }
            elif len(content := stream.read(_HELD_BYTES + 1)) > _HELD_BYTES:
                spill_path = f"{self.spill_folder}/{uuid.uuid4().hex}"
                span = {
                    "path": spill_path,
                    "start": 0,
                    "size": write_chunks(
                        spill_path, chain([content], _read_chunks(stream))
                    ),
                }
            elif len(content) <= self.split_above:
                return [inner_zip._replace(content=content)]
            with open_seekable(**span) if span else io.BytesIO(content) as inner_file:
                return _catch_zip_errors(
                    inner_zip,
                    self._chunks(
                        inner_zip, read_index(inner_file, ".xml"), content, span
                    ),
                )
        except ZIP_READ_ERRORS:
            return [inner_zip]

    def open_outer(self, rows: Iterable[_ArchiveRow]) -> Iterator[_ArchiveRow]:
        """Split packed archives immediately. For landed ones, which have a ``span``, yield a row per entry to fetch."""
        for row in rows:
            archive = _ArchiveRow(
                row.file_path, row.modified_at, turn=zlib.crc32(row.file_path.encode())
            )
            with (
                open_seekable(**row.span)
                if row.span
                else pa.BufferReader(row.content or b"")
            ) as file:
                try:
                    entries = read_index(file, ".zip")
                except ZIP_READ_ERRORS:
                    yield archive
                    continue
                yield archive._replace(holds=len(entries))
                for entry in entries:
                    if row.span:
                        yield archive._replace(entries=[entry])
                    else:
                        yield from self._inner(archive, file, *entry, is_landed=False)

    def fetch(self, rows: Iterable[_ArchiveRow]) -> Iterator[_ArchiveRow]:
        """Read and split the entries of landed archives, opening each file once."""
        for (path, has_entries), group in groupby(
            rows, lambda row: (row.file_path, bool(row.entries))
        ):
            if not has_entries:
                yield from group
                continue
            with open_seekable(path) as file:
                for row in group:
                    ((name, entry_info),) = row.entries
                    yield from self._inner(
                        row._replace(entries=None),
                        file,
                        name,
                        EntryInfo(*entry_info),
                        is_landed=True,
                    )


def _read_member(
    inner_zip: _ArchiveRow, file: IO[bytes], name: str, place: EntryInfo
) -> _ArchiveRow:
    """Read a member. If it is declared too large for Spark, only size and hash it, then reread it if it does fit."""
    digest, size, chunks = hashlib.sha256(), 0, []
    for chunk in _read_chunks(open_entry(file, place)):
        digest.update(chunk)
        size += len(chunk)
        if place.size <= _LONGEST_SPARK_VALUE:
            chunks.append(chunk)
    if size <= _LONGEST_SPARK_VALUE < place.size:
        return _read_member(inner_zip, file, name, place._replace(size=size))
    content = b"".join(chunks) if size <= _LONGEST_SPARK_VALUE else None
    return inner_zip._replace(
        member_name=name, content=content, size_bytes=size, sha256=digest.hexdigest()
    )


def _read_small_zip(inner_zip: _ArchiveRow, file: IO[bytes]) -> Iterable[_ArchiveRow]:
    """Buffer the members until all have been read, or stream them if their uncompressed size exceeds the limit."""
    try:
        entries = read_index(file, ".xml")
        rows = chain(
            [inner_zip._replace(holds=len(entries))],
            (_read_member(inner_zip, file, *entry) for entry in entries),
        )
        return (
            list(rows)
            if sum(entry_info.size for _, entry_info in entries) <= _HELD_MEMBER_BYTES
            else _catch_zip_errors(inner_zip, rows)
        )
    except ZIP_READ_ERRORS:
        return [inner_zip]


def _inflate(rows: Iterable[_ArchiveRow]) -> Iterator[_ArchiveRow]:
    for row in rows:
        inner_zip = _ArchiveRow(row.file_path, row.modified_at, row.inner_name)
        if row.entries:
            with (
                open_seekable(**row.span) if row.span else io.BytesIO(row.content)
            ) as file:
                yield from _catch_zip_errors(
                    inner_zip,
                    (
                        _read_member(inner_zip, file, name, EntryInfo(*entry_info))
                        for name, entry_info in row.entries
                    ),
                )
        elif row.content is not None:
            yield from _read_small_zip(inner_zip, io.BytesIO(row.content))
        else:
            yield row


def _iter_binary_views(values: pa.Array) -> Iterator[pa.Buffer | None]:
    """Yield zero-copy views of binary values. Extracting them as scalars would copy whole archives twice."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = pa.Array.from_buffers(
        pa.int64(), len(values) + 1, [None, offsets_buffer], offset=values.offset
    )
    for is_valid, (start, end) in zip(
        values.is_valid().to_pylist(), pairwise(offsets.to_pylist())
    ):
        yield data[start:end] if is_valid else None


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[_ArchiveRow]:
    names = batch.schema.names
    columns = [
        (
            _iter_binary_views(batch[name])
            if name == "content"
            else (value.as_py() for value in batch[name])
        )
        for name in names
    ]
    return (_ArchiveRow(**dict(zip(names, row))) for row in zip(*columns))


def _flat_map_partitions(
    table: DataFrame, func: Callable[[Iterable[_ArchiveRow]], Iterator[_ArchiveRow]]
) -> DataFrame:
    """Apply ``func`` to the rows of each partition and emit the results in Arrow batches of bounded size."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in func(chain.from_iterable(map(_iter_batch_rows, batches))):
            row_bytes = len(row.content or b"") + 256 * (1 + len(row.entries or ()))
            if buffered_rows and buffered_bytes + row_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), _ROWS)
                buffered_rows, buffered_bytes = [], 0
            buffered_rows.append(row)
            buffered_bytes += row_bytes
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), _ROWS)

    return table.mapInArrow(
        map_batches, from_arrow_schema(_ROWS, prefer_timestamp_ntz=True)
    )


def read_entries(
    archives_df: DataFrame,
    *,
    refused: Column | bool = False,
    split_above: int = 1 << 20,
    range_bytes: int = 8 << 20,
) -> DataFrame:
    """Return a row per archive, inner ZIP and XML member, keyed by ``file_path``, ``inner_name`` and ``member_name``.

    Names below a row's nesting level are empty. ``holds`` is the number of inner ZIPs or members in a ZIP's directory,
    or null if the ZIP is unreadable, or ``refused`` and therefore not opened. Member rows have ``content``,
    ``size_bytes`` and ``sha256``; the content is null if it exceeds Spark's 2 GiB limit for a single value. Every row
    has its file's ``modified_at``. A row with ``spoils`` set marks its inner ZIP as corrupt and invalidates that ZIP's
    other rows; see :func:`collapse_corrupt_zips`.

    An inner ZIP larger than ``split_above`` bytes is distributed across tasks in chunks of that size, and a landed
    file in ranges of ``range_bytes``.
    """
    spark = archives_df.sparkSession
    should_open = ~F.lit(refused)
    splitter = _ArchiveSplitter(
        split_above, storage.qualify_path(spark, new_run_path(spark, "inner-zips"))
    )
    # A tiny row can represent a lot of work, so set the partition count explicitly instead of relying on data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    modified_at = (
        F.col("modified_at") if "modified_at" in archives_df.columns else F.lit(None)
    )
    file_columns = ("file_path", modified_at.cast("timestamp_ntz").alias("modified_at"))
    if "file_bytes" in archives_df.columns:
        packed_df = archives_df.select(
            *file_columns, F.when(should_open, F.col("file_bytes")).alias("content")
        )
        work_items_df = _flat_map_partitions(packed_df, splitter.open_outer)
    else:
        landed_df = archives_df.select(
            *file_columns,
            F.when(should_open, F.struct(F.col("file_path").alias("path"))).alias(
                "span"
            ),
        )
        entries_df = _flat_map_partitions(
            landed_df.repartition(num_partitions, "file_path"), splitter.open_outer
        )
        offset = F.expr("map_values(entries)[0][0]")
        ranges_df = entries_df.repartition(
            num_partitions, "file_path", F.floor(offset / range_bytes)
        )
        work_items_df = _flat_map_partitions(
            ranges_df.sortWithinPartitions("file_path", offset), splitter.fetch
        )
    repartitioned_df = work_items_df.repartitionById(
        num_partitions, (F.col("turn") % num_partitions).cast("int")
    )
    return _flat_map_partitions(repartitioned_df, _inflate).select(
        *ENTRY_COLUMNS, "modified_at", "content", "size_bytes", "sha256"
    )


def collapse_corrupt_zips(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint rows derived from :func:`read_entries` and collapse each corrupt inner ZIP to one marker row.

    ``rows`` must still have the ``ENTRY_COLUMNS``. The aggregates in ``measures`` are computed while checkpointing.
    """
    # Limit the batch size: each task runs a chain of Python workers, each of which keeps its input batches in memory.
    with batches_of(rows.sparkSession, _HANDED_BYTES):
        result_df, metrics = checkpoint_with_metrics(
            rows, spoilt=F.count_if("spoils"), **measures
        )
    if metrics.pop("spoilt"):
        inner_zip_keys = list(ORIGIN_COLUMNS[:2])
        corrupt_df = result_df.where("spoils").dropDuplicates(inner_zip_keys)
        valid_df = result_df.join(
            broadcast_if_small(corrupt_df.select(inner_zip_keys)),
            inner_zip_keys,
            "left_anti",
        )
        result_df, metrics = checkpoint_with_metrics(
            corrupt_df.unionByName(valid_df), **measures
        )
    return result_df.drop("spoils"), metrics


def unpack(archives_df: DataFrame, **options) -> DataFrame:
    """Return a row per XML member with its origin and ``content``, and a row with null content per unreadable ZIP.

    ``options`` are passed to :func:`read_entries`. All contents are checkpointed to the shared folder. To reduce them
    first, apply the transformation between :func:`read_entries` and :func:`collapse_corrupt_zips` instead.
    """
    entries_df, _ = collapse_corrupt_zips(
        read_entries(archives_df, **options).where("holds IS NULL")
    )
    return entries_df.select(*ORIGIN_COLUMNS, "content")
