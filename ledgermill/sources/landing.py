"""List the landing area, where deliveries arrive, as one row of ``file_path`` and ``modified_at`` per file.

The landing area is either a directory tree, whose files tasks open by path, or a *packed* table that also contains
their ``file_bytes``. A packed table is cheaper for millions of small files, while a directory supports any file size.

Folders are listed in tasks rather than by Spark's file sources, which skip empty files and names that start with
``_`` or ``.``. A folder on storage that only Spark's own connectors can access is read as a packed table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.sources.files import scan_files
from ledgermill.task_files import can_open, resolve_filesystem, open_seekable
from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_SCHEMA = "file_path string, modified_ns long, is_folder boolean"

# Listing is distributed across the cluster from the first tree level that has at least this many folders.
_FAN_OUT = 16

_PACKED_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"


def is_archive() -> Column:
    """Return whether a landed file is a delivery archive. The extension check is case-sensitive."""
    return F.col("file_path").endswith(".zip")


def children(path: str) -> pa.RecordBatch:
    """List a folder's direct children, or the file itself if ``path`` is a file."""
    file_system, fs_path = resolve_filesystem(path)
    info_by_path = {path: file_system.get_file_info(fs_path)}
    if not info_by_path[path].is_file:
        entries = file_system.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        info_by_path = {
            f"{path.rstrip('/')}/{entry.base_name}": entry for entry in entries
        }
    return pa.record_batch(
        {
            "file_path": pa.array(list(info_by_path), pa.string()),
            "modified_ns": pa.array(
                [entry.mtime_ns for entry in info_by_path.values()], pa.int64()
            ),
            "is_folder": pa.array(
                [not entry.is_file for entry in info_by_path.values()], pa.bool_()
            ),
        }
    )


def _expand_folders(
    enough_folders: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand folders breadth-first until none remain or a level has ``enough_folders`` to distribute."""
    while True:
        folder_batches = []
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            folder_batches.append(batch.filter(batch["is_folder"]))
        paths = [
            path for batch in folder_batches for path in batch["file_path"].to_pylist()
        ]
        if not 0 < len(paths) < enough_folders:
            yield from folder_batches
            return
        batches = map(children, paths)


def to_landing_schema(listing_df: DataFrame) -> DataFrame:
    """Convert the rows returned by :func:`children` to the landing area schema."""
    modified_at = (
        "CAST(timestamp_micros(modified_ns div 1000) AS TIMESTAMP_NTZ) AS modified_at"
    )
    return listing_df.selectExpr("file_path", modified_at)


def _read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    files = storage.list_files(spark, path)
    max_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    if oversized_paths := [
        file.path
        for file in files
        if file.size > max_bytes and file.path.endswith(".zip")
    ]:
        raise OSError(
            f"Cannot open {oversized_paths[0]}: a file of over {max_bytes} bytes must lie where Arrow can reach it"
        )
    non_empty_files_df = scan_files(
        spark, [file for file in files if file.size], "binaryFile"
    ).selectExpr(
        "url_decode(replace(file_uri, '+', '%2B'))", "modificationTime", "content"
    )
    empty_files = [(file.path, file.modified_ms) for file in files if not file.size]
    empty_files_df = spark.createDataFrame(
        empty_files, "path string, time long"
    ).selectExpr("path", "timestamp_millis(time)", "X''")
    packed_df = non_empty_files_df.union(empty_files_df).toDF(
        "file_path", "modified_at", "file_bytes"
    )
    return packed_df.withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz")
    )


def list_landing(spark: SparkSession, path: str) -> DataFrame:
    """List a folder's files recursively, or a single file, on any file system that the session supports."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"Nothing has landed at {path}")
    if not can_open(root := storage.qualify_path(spark, path)):
        return _read_packed_files(spark, path)
    return to_landing_schema(
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(
            lambda batches: _expand_folders(
                _FAN_OUT, [children(root) for _ in batches]
            ),
            LISTING_SCHEMA,
        )
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(partial(_expand_folders, float("inf")), LISTING_SCHEMA)
    )


def _with_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            with open_seekable(path) as file:
                yield batch.slice(row_index, 1).append_column(
                    "file_bytes", pa.array([file.read()], pa.binary())
                )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory tree of small files into a packed table."""
    files_df = list_landing(spark, path)
    return (
        files_df
        if "file_bytes" in files_df.columns
        else files_df.mapInArrow(_with_contents, _PACKED_SCHEMA)
    )


def find_files(
    spark: SparkSession,
    folder: str | None = None,
    archive: str | None = None,
    *,
    packed: DataFrame | None = None,
) -> DataFrame:
    """Find the files under ``folder`` recursively or, if no folder is given, the single file ``archive``.

    If ``packed`` is given, paths are looked up in that table instead of a file system, and ``/`` matches every row.
    """
    if folder is None and archive is None:
        raise ValueError("Name an archive folder or one archive")
    if packed is None:
        files_df = list_landing(spark, archive if folder is None else folder)
    elif folder is None:
        files_df = packed.where(F.col("file_path") == archive)
    elif folder.rstrip("/"):
        files_df = packed.where(F.col("file_path").startswith(folder.rstrip("/") + "/"))
    else:
        files_df = packed
    return files_df


def find_archives(
    spark: SparkSession,
    folder: str | None = None,
    archive: str | None = None,
    *,
    packed: DataFrame | None = None,
) -> DataFrame:
    """Filter the results of :func:`find_files` to delivery archives."""
    return find_files(spark, folder, archive, packed=packed).where(is_archive())
