"""A partitioned Parquet table that commits every change as a numbered version.

Data files are never modified, moved or deleted. Each version is a small commit file in the ``_versions`` directory
that stores the schema and references two kinds of Parquet metadata tables in the same directory:

- *Manifests* have one row per data file, with its row count and zone maps (min/max statistics for selected keys).
  Readers open only the files that can match, and never list the table directory or merge footers.
- *Deletion vectors* mark the deleted rows of those files as bitmaps of 64-bit words, applied with an anti-join on read.

The commit file is written last, after all data and metadata. Commits are therefore atomic, readers get snapshot
isolation, and an interrupted write leaves only unreferenced files.
"""

from __future__ import annotations

import json
import uuid
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ledgermill import storage
from ledgermill.balance import check_counts_match
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.workspace import checkpointed

# Columns that identify a row's physical position: its file and row index.
FILE, ROW = POSITION = ("#file", "#row")

_MOST_MANIFESTS = 16
_VECTORS = "file string, word bigint, bits bigint, marked_in int"


@dataclass(frozen=True)
class Version:
    """The contents of a commit file. ``notes`` holds arbitrary writer-defined metadata.

    If ``only_moves`` is set, the version has exactly the same rows as the previous one, rewritten to different files.
    """

    number: int
    operation: str
    columns: list[dict]
    manifests: list[str]
    deletions: str | None = None
    notes: dict = field(default_factory=dict)
    only_moves: bool = False

    @property
    def types(self) -> dict[str, DataType]:
        """The data type of every column that may appear in this version's files."""
        return {
            column.name: column.dataType
            for column in map(StructField.fromJson, self.columns)
        }


class ChangeSet(NamedTuple):
    """Rows added and removed between two versions. A row that was both added and removed may appear in both."""

    added: DataFrame
    removed: DataFrame


class CommitConflictError(OSError):
    """Raised when another writer committed first and this change cannot be rebased onto the new version."""


def columns_in_files(spark: SparkSession, path: str) -> dict[str, DataType]:
    """Infer the column types of a plain Parquet dataset by merging the schemas in all its file footers."""
    if not storage.exists(spark, path):
        return {}
    try:
        df = spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    return {column.name: column.dataType for column in df.schema}


def _fields_to_json(types: dict[str, DataType]) -> list[dict]:
    return [StructField(*column).jsonValue() for column in types.items()]


def _isolated_write_options(name: str) -> dict:
    """Return write options that give a job its own temporary directory.

    By default, jobs writing to the same path share one, and the first job to finish clears it.
    """
    return {
        "mapreduce.output.basename": name,
        "mapreduce.job.application.attempt.id": zlib.crc32(name.encode()) >> 1,
        "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }


def _folder() -> Column:
    return F.regexp_replace("file", "/[^/]*$", "")


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _word_and_bit() -> tuple[Column, Column]:
    return F.shiftright(ROW, 6), F.expr(f"shiftleft(1L, int(`{ROW}` & 63))")


@dataclass(frozen=True)
class Snapshot:
    """A table version, optionally restricted to a subset of its data files. ``files`` holds their manifest entries."""

    table: VersionedTable
    version: Version
    files: DataFrame

    def where_file(self, condition: Column | str) -> Snapshot:
        """Filter files by their manifest entries. Each zone map is a struct of ``low``, ``high`` and ``nulls``."""
        return replace(self, files=self.files.where(condition))

    def among(self, files: DataFrame) -> Snapshot:
        """Restrict the snapshot to the files listed in the ``file`` column of ``files``."""
        return replace(
            self,
            files=checkpointed(
                self.files.join(files.hint("merge"), "file", "left_semi")
            ),
        )

    def between(self, zone: str, low: Column | str, high: Column | str) -> Snapshot:
        """Prune to the files that may contain a value between ``low`` and ``high``, inclusive."""
        return self.where_file(
            (F.col(f"{zone}.high") >= low) & (F.col(f"{zone}.low") <= high)
        )

    def holding(self, zone: str, values_df: DataFrame) -> Snapshot:
        """Prune to the files that may contain any value from a single-column DataFrame of any size.

        The values are sorted together with the zone map bounds. A file is kept if any value falls within its bounds.
        """
        bounds_df = self.files.selectExpr(
            "file", f"stack(2, {zone}.low, -1, {zone}.high, 1) AS (value, side)"
        )
        lookup_df = (
            values_df.toDF("value")
            .distinct()
            .selectExpr("string(NULL) AS file", "value", "0 AS side")
        )
        events_df = (
            bounds_df.union(lookup_df)
            .where("value IS NOT NULL")
            .withColumn("sought", F.expr("int(side = 0)"))
        )
        counts_df = with_ordered_window(
            events_df, [], ["value", "side", "file"], cumulate=["sought"]
        ).where("side <> 0")
        return self.among(
            counts_df.groupBy("file")
            .agg(F.expr("sum(side * running_sought) > 0 AS due"))
            .where("due")
        )

    def overlaps(self, zone: str) -> DataFrame:
        """Return the ``overlap`` per partition ``folder``: the maximum number of files whose ranges span one value.

        This is how many files a lookup may open without finding a match. Ranges that only share an endpoint or
        contain a single value do not count as overlapping.
        """
        ranges_df = self.files.where(f"{zone}.low < {zone}.high").withColumn(
            "folder", _folder()
        )
        bounds_df = ranges_df.selectExpr(
            "folder",
            "file",
            f"stack(2, {zone}.low, 1, {zone}.high, -1) AS (value, opens)",
        )
        depth_df = with_ordered_window(
            bounds_df, [], ["folder", "value", "opens", "file"], cumulate=["opens"]
        )
        return depth_df.groupBy("folder").agg(F.max("running_opens").alias("overlap"))

    def in_folders(self, folders: DataFrame) -> Snapshot:
        """Restrict the snapshot to the partitions listed in the ``folder`` column of ``folders``."""
        files_df = self.files.select("file", _folder().alias("folder"))
        return self.among(files_df.join(folders.hint("merge"), "folder", "left_semi"))

    def count(self) -> int:
        """Return the row count using only the manifests."""
        return self.files.agg(F.expr("sum(rows - deleted)")).first()[0] or 0

    def without_rows(self) -> DataFrame:
        """Return an empty DataFrame with the same schema as :meth:`read`, without opening any files."""
        return self.table.scan(
            [], self.table.schema(self.version.types), positions=False
        )

    def deletion_vectors(self) -> DataFrame:
        """Return the deletion vectors: a ``bits`` mask of deleted rows per ``file`` and 64-row ``word``."""
        vectors_df = self.table.read_log(
            [self.version.deletions] if self.version.deletions else [], _VECTORS
        )
        return vectors_df.join(
            self.files.select("file").hint("merge"), "file", "left_semi"
        )

    def read(self, positions: bool = False) -> DataFrame:
        """Read the rows, with position columns if ``positions`` is set. Files without deletions skip the anti-join."""
        # Collecting is safe: Spark already holds a scan's full file list on the driver to plan it.
        entries = self.files.select("file", "deleted").collect()
        schema = self.table.schema(self.version.types)
        df = self.table.scan(
            [name for name, deleted in entries if not deleted], schema, positions
        )
        if files_with_deletes := [name for name, deleted in entries if deleted]:
            vectors_df = self.deletion_vectors().selectExpr(
                "file AS `#of`", "word AS `#word`", "bits AS `#bits`"
            )
            word, bit = _word_and_bit()
            is_deleted = [
                F.col(FILE) == F.col("#of"),
                word == F.col("#word"),
                bit.bitwiseAND(F.col("#bits")) != 0,
            ]
            live_df = self.table.scan(files_with_deletes, schema, True).join(
                broadcast_if_small(vectors_df), is_deleted, "left_anti"
            )
            df = df.union(live_df if positions else live_df.drop(*POSITION))
        return df

    def differing_from(self, other: Snapshot) -> Snapshot:
        """Restrict the snapshot to files that are missing from ``other`` or have different deletion vectors there."""
        other_files_df = other.files.select("file", "marked_in").hint("merge")
        return replace(
            self,
            files=checkpointed(
                self.files.join(other_files_df, ["file", "marked_in"], "left_anti")
            ),
        )

    def without(self, other: Snapshot) -> DataFrame:
        """Return the rows missing from ``other``, compared by position. Only files that differ are opened."""
        changed = self.differing_from(other)
        shared = other.among(changed.files.select("file"))
        if shared.files.isEmpty():
            return changed.read()
        other_positions_df = shared.read(positions=True).select(*POSITION).hint("merge")
        return (
            changed.read(positions=True)
            .join(other_positions_df, list(POSITION), "left_anti")
            .drop(*POSITION)
        )

    def _stretches_since(self, earlier: Snapshot) -> list[tuple[Snapshot, Snapshot]]:
        """Split the history since ``earlier`` into (before, after) snapshot pairs, skipping rewrite-only versions."""
        ranges, start = [], earlier
        for number in range(earlier.version.number + 1, self.version.number + 1):
            if (snapshot := self.table.snapshot(number)).version.only_moves:
                if start.version.number < number - 1:
                    ranges.append((start, self.table.snapshot(number - 1)))
                start = snapshot
        return [*ranges, (start, self)]

    def has_only_grown_since(self, earlier: Snapshot) -> bool:
        """Return True if the table has been append-only since ``earlier``, using only the manifests."""
        return all(
            before.differing_from(after).files.isEmpty()
            for before, after in self._stretches_since(earlier)
        )

    def added_since(self, earlier: Snapshot) -> DataFrame:
        """Return only the ``added`` rows of :meth:`changes_since`."""
        return _union_by_name(
            [
                after.without(before)
                for before, after in reversed(self._stretches_since(earlier))
            ]
        )

    def changes_since(self, earlier: Snapshot) -> ChangeSet:
        """Return the rows added and removed since ``earlier``, which must be an unfiltered snapshot.

        Rows that were only rewritten to other files are neither read nor reported.
        """
        removed_dfs = [
            before.without(after)
            for before, after in reversed(self._stretches_since(earlier))
        ]
        return ChangeSet(self.added_since(earlier), _union_by_name(removed_dfs))


class VersionedTable(ABC):
    """Base class for a versioned table at ``path`` with optimistic concurrency control.

    If another writer commits first, an append retries its commit, as does a rewrite-only change whose input files
    are unaffected; neither writes its data again. Any other change raises :class:`CommitConflictError`. Simultaneous
    commits are detected only on file systems that reject renaming onto an existing file, such as HDFS.

    Subclasses define the string partition columns, the zone maps and the source columns of those zone maps.
    """

    partition_by: tuple[str, ...]
    zone_columns: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._log = f"{self.path}/_versions"

    @abstractmethod
    def zones(self) -> dict[str, Column]:
        """Return the expressions over ``zone_columns`` whose min/max statistics are tracked per file."""

    def schema(self, stored_types: dict[str, DataType]) -> StructType:
        """Build the read schema from ``stored_types``. Partition columns stay strings to preserve leading zeros."""
        columns = stored_types | dict.fromkeys(self.partition_by, StringType())
        return StructType([StructField(*column) for column in columns.items()])

    def _file_name(self) -> Column:
        return F.substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        )

    def scan(
        self, files: Sequence[str], schema: StructType, positions: bool
    ) -> DataFrame:
        """Read all rows of the given files without applying deletion vectors."""
        paths = (storage.escape_glob(f"{self.path}/{unquote(name)}") for name in files)
        df = (
            self.spark.read.schema(schema)
            .options(**({"basePath": self.path} if files else {}))
            .parquet(*paths)
        )
        return (
            df.withColumns({FILE: self._file_name(), ROW: F.col("_metadata.row_index")})
            if positions
            else df
        )

    def read_log(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read manifests or deletion vectors by name."""
        return self.spark.read.schema(schema).parquet(
            *(storage.escape_glob(f"{self._log}/{name}") for name in names)
        )

    def _write_log(self, rows: DataFrame, kind: str) -> str:
        name = f"{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._log}/{name}")
        return name

    def _manifest_of(self, pattern: str | None) -> DataFrame:
        """Build manifest entries by scanning the data files whose names match a glob pattern."""
        reader = self.spark.read.schema(self.zone_columns).options(
            recursiveFileLookup=True
        )
        df = (
            reader.parquet(storage.escape_glob(self.path), pathGlobFilter=pattern)
            if pattern
            else reader.parquet()
        )
        zone_stats = (
            F.struct(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count_if(key.isNull()).alias("nulls"),
            )
            for key in self.zones().values()
        )
        files_df = (
            df.groupBy(self._file_name())
            .agg(F.count("*"), *zone_stats)
            .toDF("file", "rows", *self.zones())
        )
        return files_df.selectExpr("*", "0L AS deleted", "0 AS marked_in")

    @cached_property
    def _manifest_schema(self) -> StructType:
        return self._manifest_of(None).schema

    def _note(self, number: int) -> str:
        return f"{self._log}/version-{number:012d}.json"

    def _opened(self, version: Version) -> Snapshot:
        return Snapshot(
            self, version, self.read_log(version.manifests, self._manifest_schema)
        )

    def _commit(self, version: Version) -> Snapshot:
        try:
            storage.write_note(
                self.spark, self._note(version.number), json.dumps(asdict(version))
            )
        except OSError as error:
            if storage.exists(self.spark, self._note(version.number)):
                raise CommitConflictError(
                    f"Another writer has made {self._note(version.number)}"
                ) from error
            raise
        return self._opened(version)

    def exists(self) -> bool:
        """Return True if the table has a committed version."""
        return storage.exists(self.spark, self._note(0))

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot for the given version number, or the latest by default."""
        pattern = f"{storage.escape_glob(self._log)}/version-*.json"
        commit_path = (
            storage.last_matching_path(self.spark, pattern)
            if number is None
            else self._note(number)
        )
        if commit_path is None or not storage.exists(self.spark, commit_path):
            raise FileNotFoundError(
                f"The table at {self.path} has no version {'yet' if number is None else number}"
            )
        return self._opened(
            Version(**json.loads(storage.read_text(self.spark, commit_path)))
        )

    def history(self) -> DataFrame:
        """Return the ``number`` and ``operation`` of every version."""
        return self.spark.read.json(
            f"{storage.escape_glob(self._log)}/version-*.json",
            "number int, operation string",
        )

    def start(self) -> Snapshot:
        """Return the latest snapshot, initializing the table if it has no versions.

        Version 0 registers any plain Parquet files already at the path, and is otherwise empty.
        """
        if self.exists():
            return self.snapshot()
        manifests = []
        if types := columns_in_files(self.spark, self.path):
            files_df = checkpointed(self._manifest_of("*"))
            if not files_df.where(
                ~F.col("file").startswith(f"{self.partition_by[0]}=")
            ).isEmpty():
                raise ValueError(
                    f"The files at {self.path} are not partitioned by {', '.join(self.partition_by)}"
                )
            manifests.append(self._write_log(files_df, "manifest"))
        return self._commit(Version(0, "start", _fields_to_json(types), manifests))

    def _widened(self, version: Version, rows: DataFrame) -> list[dict]:
        types = version.types
        for column in rows.drop(*self.partition_by).schema:
            if (
                types.setdefault(column.name, column.dataType).simpleString()
                != column.dataType.simpleString()
            ):
                raise TypeError(
                    f"Column {column.name} at {self.path} is {types[column.name].simpleString()}"
                )
        if len({name.lower() for name in types}) < len(types):
            raise TypeError(
                f"A new column differs only in case from one at {self.path}"
            )
        return _fields_to_json(types)

    def write(
        self,
        rows: DataFrame,
        operation: str,
        *,
        replacing: Snapshot | None = None,
        expected_rows: int | None = None,
        rows_per_file: int = 0,
        notes: dict | None = None,
        only_moves: bool = False,
    ) -> Snapshot:
        """Commit ``rows`` as a new version, preserving their partitioning and sort order.

        ``replacing`` is an optional subset of the latest snapshot whose files the new data replaces. New columns are
        added to the schema, and type changes are rejected. Nothing is committed if the written row count differs from
        ``expected_rows``. If ``only_moves`` is set, ``rows`` must be exactly the rows of ``replacing``.
        """
        base = self.start() if replacing is None else self._opened(replacing.version)
        columns = self._widened(base.version, rows)
        prefix = f"part-{uuid.uuid4().hex}"
        writer = rows.write.options(
            maxRecordsPerFile=rows_per_file, **_isolated_write_options(prefix)
        )
        writer.parquet(self.path, mode="append", partitionBy=self.partition_by)
        metrics = Observation()
        new_manifest = self._write_log(
            self._manifest_of(f"{prefix}-*").observe(
                metrics, F.sum("rows").alias("rows")
            ),
            "manifest",
        )
        if expected_rows is not None:
            check_counts_match(
                f"rows written to {self.path}", expected_rows, metrics.get["rows"] or 0
            )

        while True:
            number = base.version.number + 1
            manifests = [*self._manifests_kept(base, replacing), new_manifest]
            version = Version(
                number,
                operation,
                columns,
                manifests,
                base.version.deletions,
                notes or {},
                only_moves,
            )
            try:
                return self._commit(version)
            except CommitConflictError:
                base = self.snapshot()
                if replacing is not None and not (
                    only_moves and replacing.differing_from(base).files.isEmpty()
                ):
                    raise
                columns = self._widened(base.version, rows)

    def _manifests_kept(self, base: Snapshot, replacing: Snapshot | None) -> list[str]:
        if replacing is not None:
            retained_df = base.files.join(
                replacing.files.select("file").hint("merge"), "file", "left_anti"
            )
            return [self._write_log(retained_df, "manifest")]
        if len(base.version.manifests) >= _MOST_MANIFESTS:
            return [self._write_log(base.files.hint("rebalance"), "manifest")]
        return base.version.manifests

    def delete(
        self, select_rows: Callable[[Snapshot], DataFrame], operation: str
    ) -> Snapshot:
        """Soft-delete rows using deletion vectors, leaving data files unchanged.

        ``select_rows`` receives the latest snapshot and returns the positions of the rows to delete.
        """
        base = self.start()
        number, (word, bit) = base.version.number + 1, _word_and_bit()
        deletes_df = base.deletion_vectors().union(
            select_rows(base).select(FILE, word, bit, F.lit(number))
        )
        last_delete_version = F.max("marked_in").alias("marked_in")
        merged_df = deletes_df.groupBy("file", "word").agg(
            F.bit_or("bits").alias("bits"), last_delete_version
        )
        vectors_name = self._write_log(merged_df, "deleted")

        vectors_df = self.read_log([vectors_name], _VECTORS)
        counts_df = vectors_df.groupBy("file").agg(
            F.sum(F.bit_count("bits")).alias("deleted"), last_delete_version
        )
        files_df = (
            base.files.drop("deleted", "marked_in")
            .join(counts_df.hint("merge"), "file", "left")
            .fillna(0)
        )
        manifest = self._write_log(files_df.where("deleted < rows"), "manifest")
        return self._commit(
            Version(number, operation, base.version.columns, [manifest], vectors_name)
        )

    def restore(self, number: int) -> Snapshot:
        """Restore an earlier version by committing it under a new version number. Only a commit file is written."""
        next_number = self.snapshot().version.number + 1
        return self._commit(
            replace(
                self.snapshot(number).version, number=next_number, operation="restore"
            )
        )

    def unused_files(self, versions: int = 1) -> DataFrame:
        """Return the ``path`` of each data file not referenced by the last ``versions`` versions.

        Deleting the files is left to the storage owner.
        """
        if versions < 1:
            raise ValueError("The latest version is always needed")
        latest = self.snapshot().version.number
        retained = (
            self.snapshot(number).version
            for number in range(max(latest - versions + 1, 0), latest + 1)
        )
        referenced_df = self.read_log(
            sorted({name for version in retained for name in version.manifests}),
            "file string",
        )
        listing_df = self.spark.read.load(
            storage.escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select("path", self._file_name().alias("file"))
        return files_df.join(referenced_df.hint("merge"), "file", "left_anti").select(
            "path"
        )
