"""Streaming file source for a landing directory, with offsets that track which subdirectories changed.

An offset stores a hash of the file names in each directory. If no files arrive, the offset is unchanged and Spark
starts no micro-batch. Otherwise, tasks list only the directories whose hash changed. File modification times are
never used, so a late-arriving file with an old timestamp is processed like any other.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ledgermill import storage
from ledgermill.sources.landing import LISTING_SCHEMA, to_landing_schema, children
from ledgermill.task_files import can_open, resolve_filesystem
from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_LISTING_THREADS = 16
_FOLDERS_PER_TASK = 8
# Directory mtime resolution can be two seconds, so a file added within that window may leave the mtime unchanged.
_SETTLED_AFTER = 3.0


class _FolderState(NamedTuple):
    """Cached listing state of a directory, including when its current mtime was first observed."""

    modified_ns: int | None
    first_seen: float
    is_settled: bool
    digest: str | None
    folders: list[str]


class FolderWatcher(DataSourceStreamReader):
    """Stream reader that keeps a small amount of state per directory and none per file.

    On file systems with directory mtimes, only directories whose mtime changed are listed again. Object stores have
    no directory mtimes, so every trigger does a full listing, though still without running a Spark job.
    """

    def __init__(self, root: str) -> None:
        self._root = root
        self._known: dict[str, _FolderState] = {}

    def _look_at(self, path: str) -> _FolderState:
        (file_system, fs_path), cached = resolve_filesystem(path), self._known.get(path)
        modified_ns = file_system.get_file_info(fs_path).mtime_ns
        now = time.monotonic()
        is_unchanged = (
            cached is not None
            and bool(modified_ns)
            and cached.modified_ns == modified_ns
        )
        if is_unchanged and cached.is_settled:
            return cached
        listing = children(path)
        first_seen = cached.first_seen if is_unchanged else now
        paths = listing["file_path"]
        is_folder = listing["is_folder"]
        names = "\0".join(
            sorted(paths.filter(pc.invert(is_folder)).to_pylist())
        ).encode()
        digest = hashlib.blake2b(names, digest_size=16).hexdigest() if names else None
        is_settled = (
            file_system.type_name in ("local", "hdfs")
            and now - first_seen >= _SETTLED_AFTER
        )
        return _FolderState(
            modified_ns,
            first_seen,
            is_settled,
            digest,
            paths.filter(is_folder).to_pylist(),
        )

    def initialOffset(self) -> dict:
        """Return an empty offset with no known directories."""
        return {"folders": {}}

    def latestOffset(self) -> dict:
        """Return an offset with the hash of every directory that contains files."""
        states, level = {}, [self._root]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while level:
                states |= zip(level, pool.map(self._look_at, level))
                level = [subdir for path in level for subdir in states[path].folders]
        self._known = states
        return {
            "folders": {
                path: states[path].digest
                for path in sorted(states)
                if states[path].digest
            }
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Group the directories that changed between two offsets into input partitions."""
        changed = [
            path
            for path, digest in end["folders"].items()
            if start["folders"].get(path) != digest
        ]
        return [
            InputPartition(paths) for paths in batched(changed, _FOLDERS_PER_TASK)
        ] or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """List the direct children of each directory in the partition."""
        return map(children, partition.value)


class _LandingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "ledgermill_landing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> FolderWatcher:
        return FolderWatcher(self.options["root"])


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each file in a directory tree once as it arrives, regardless of its timestamp.

    New files in a changed directory are identified by deduplicating on path in Spark's distributed state store.
    """
    storage.check_reachable(spark, folder, must_exist=True)
    if not can_open(root := storage.qualify_path(spark, folder)):
        raise OSError(
            f"Cannot open {folder}: a folder is watched through Arrow, which does not reach it"
        )
    spark.dataSource.register(_LandingSource)
    listing_df = spark.readStream.load(format=_LandingSource.name(), root=root)
    return to_landing_schema(listing_df.where("NOT is_folder")).dropDuplicates(
        ["file_path"]
    )
