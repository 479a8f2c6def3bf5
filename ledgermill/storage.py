"""File operations that Spark's readers and writers lack, for any file system Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StoredFile(NamedTuple):
    """File metadata. ``path`` is fully qualified and ``uri`` is its percent-encoded form."""

    path: str
    uri: str
    size: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def check_reachable(spark: SparkSession, path: str, must_exist: bool) -> None:
    """Check that storage is reachable and that the path exists or, unless ``must_exist`` is set, can be created.

    Raises an ``OSError`` that includes the path on failure.
    """
    try:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path) or must_exist and fs.globStatus(hadoop_path):
            return
        ancestor = fs.makeQualified(hadoop_path).getParent()
        while ancestor is not None and not fs.exists(ancestor):
            ancestor = ancestor.getParent()
        ancestor_is_file = ancestor is not None and fs.getFileStatus(ancestor).isFile()
    except (Py4JJavaError, PySparkException) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise OSError(f"Cannot open {path}: {cause}") from error
    if must_exist:
        raise FileNotFoundError(f"Cannot open {path}: nothing is there")
    if ancestor_is_file:
        raise NotADirectoryError(f"Cannot open {path}: {ancestor.toString()} is a file")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(
    spark: SparkSession, path: str, skip: Callable[[str], object] = lambda name: False
) -> list[StoredFile]:
    """Recursively list the files at a path or glob pattern. ``skip`` excludes directory entries by name."""
    (fs, hadoop_path), path_cls, files = (
        _resolve_hadoop_path(spark, path),
        spark._jvm.org.apache.hadoop.fs.Path,
        [],
    )
    matches = (
        [fs.getFileStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else fs.globStatus(hadoop_path)
    )
    pending = list(matches or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                entry for entry in children if not skip(entry.getPath().getName())
            ]
        else:
            file_path = status.getPath().toString()
            size = status.getLen()
            modified_ms = status.getModificationTime()
            files.append(
                StoredFile(
                    file_path, path_cls(file_path).toUri().toString(), size, modified_ms
                )
            )
    return sorted(files)


def last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or ``None`` if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories as needed. The target must not exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


class RunOutputFiles:
    """Tracks the paths this run wrote in a directory, so that cleanup cannot delete anything else."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._names = set()

    def record(self, *names: str) -> None:
        """Track newly created files or directories whose names were not already in use."""
        self._names.update(names)

    def remove_all_but(self, retained_names: set[str]) -> None:
        """Delete the tracked paths that are not in ``retained_names``."""
        for name in sorted(self._names - retained_names):
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self._folder}/{name}"
            )
            fs.delete(hadoop_path, True)
            self._names.remove(name)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_backup_versions(spark: SparkSession, path: str) -> list[str]:
    """List the backups of ``path`` created by :func:`replacing`, oldest first."""
    return sorted(glob_paths(spark, f"{path.rstrip('/')}.before-*"))


@contextmanager
def replacing(
    spark: SparkSession, path: str, always_aside: bool = False
) -> Iterator[str]:
    """Yield a write location for a new version of ``path``, and swap it in once the write succeeds.

    Spark's overwrite mode clears the target before the job starts, so a failure would leave no output.
    Here the previous version stays readable during the write and is then kept as ``<path>.before-<time>``
    for rollback. The first version is written directly to ``path`` unless ``always_aside`` is set.
    """
    path = path.rstrip("/")
    if not exists(spark, path) and not always_aside:
        yield path
        return
    suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield f"{path}.next-{suffix}"
    if exists(spark, path):
        rename(spark, path, f"{path}.before-{suffix}")
    rename(spark, f"{path}.next-{suffix}", path)
