"""A keyed table on plain Parquet with batch upserts that touch only the buckets containing the batch's keys."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill import storage
from ledgermill.operators.joins import prefilter_by_bitmap


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version: directories per bucket, the schema and the committed batch ID ranges."""

    buckets: int
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    columns: dict[str, dict] = field(default_factory=dict)
    batches: list[list[int]] = field(default_factory=list)

    @property
    def name(self) -> str:
        return f"commit-{self.version:012d}.json"

    @property
    def needs(self) -> set[str]:
        return {self.name}.union(*self.folders.values())

    def with_batch(self, batch_id: int) -> _Commit:
        ranges: list[list[int]] = []
        for first, last in sorted([*self.batches, [batch_id, batch_id]]):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        return replace(self, version=self.version + 1, batches=ranges)


class BatchTable:
    """A table with one directory per batch, bucketed by the first key column. Reads return each key's latest rows.

    Batches are atomic: a batch becomes visible only once a commit file references its directories, so readers never
    see a partial write. A bucket with more than ``compact_above`` directories is compacted independently.
    The number of ``buckets`` is fixed by the first batch. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int = 32,
        compact_above: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_above = compact_above
        self._known = _Commit(buckets)
        self._own = storage.RunOutputFiles(spark, self.path)

    def _names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to the table directory."""
        matches = storage.glob_paths(self.spark, f"{self.path}/{pattern}")
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        )

    def _load(self, name: str) -> _Commit:
        return _Commit(
            **json.loads(storage.read_text(self.spark, f"{self.path}/{name}"))
        )

    def _latest(self) -> _Commit:
        """Return the latest commit, listing the directory only if the cached commit is stale or missing."""
        next_commit = replace(self._known, version=self._known.version + 1)
        has_cached, has_next = (
            storage.exists(self.spark, f"{self.path}/{c.name}")
            for c in (self._known, next_commit)
        )
        if (has_next or not has_cached) and (
            commit_files := self._names("commit-*.json")
        ):
            self._known = self._load(commit_files[-1])
        return self._known

    def is_empty(self) -> bool:
        """Return True if no batch has been committed."""
        return not self._latest().batches

    def has_batch(self, batch_id: int) -> bool:
        """Return True if the given batch has been committed."""
        return any(first <= batch_id <= last for first, last in self._latest().batches)

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there is none."""
        return max((last + 1 for _, last in self._latest().batches), default=0)

    def _bucket(self, commit: _Commit) -> Column:
        return (
            F.pmod(F.xxhash64(self.keys[0]), F.lit(commit.buckets))
            .cast("string")
            .alias("bucket")
        )

    def _read(
        self, commit: _Commit, buckets: Iterable[str], covering: DataFrame | None = None
    ) -> DataFrame:
        bucket_dirs = [commit.folders.get(bucket, []) for bucket in buckets]
        schema = StructType.fromJson({"fields": list(commit.columns.values())})
        paths = [f"{self.path}/{name}" for dirs in bucket_dirs for name in dirs]
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if covering is not None:
            df = prefilter_by_bitmap(df, covering, self.keys)
        if any(len(dirs) > 1 for dirs in bucket_dirs):
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("stored_in_version"))
            )
            df = df.withColumn("age", version_rank).where("age = 1").drop("age")
        return df.drop("stored_in_version")

    def read(self, covering: DataFrame | None = None) -> DataFrame:
        """Read the current rows.

        If ``covering`` is given, scan only the buckets for its keys and return the matching rows. The key filter is
        approximate, so the result may include a few other keys.
        """
        commit = self._latest()
        if not commit.batches:
            raise FileNotFoundError(f"No batch is stored at {self.path}")
        if covering is None:
            return self._read(commit, commit.folders)
        bucket_rows = covering.select(self._bucket(commit)).distinct().collect()
        return self._read(commit, [row.bucket for row in bucket_rows], covering)

    def _write(
        self, df: DataFrame, commit: _Commit, replacing: Iterable[str] = ()
    ) -> _Commit:
        batch_dir = f"rows-{commit.version:012d}-{uuid.uuid4().hex}"
        versioned_df = df.withColumn(
            "stored_in_version", F.lit(commit.version).cast("bigint")
        )
        bucketed_df = versioned_df.select("*", self._bucket(commit)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/{batch_dir}")
        written_dirs = self._names(f"{batch_dir}/bucket=*")
        self._own.record(batch_dir, *written_dirs)
        dirs_by_bucket = {
            bucket: commit.folders[bucket]
            for bucket in commit.folders.keys() - set(replacing)
        }
        for bucket_dir in written_dirs:
            bucket = bucket_dir.rpartition("=")[2]
            dirs_by_bucket[bucket] = [*dirs_by_bucket.get(bucket, []), bucket_dir]
        columns = commit.columns | {
            column.name: column.jsonValue() for column in versioned_df.schema
        }
        return replace(commit, folders=dirs_by_bucket, columns=columns)

    def _commit(self, commit: _Commit) -> None:
        storage.write_note(
            self.spark, f"{self.path}/{commit.name}", json.dumps(asdict(commit))
        )
        self._known = commit
        self._own.record(commit.name)

    def store_snapshot(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``df``."""
        commit = self._latest().with_batch(batch_id)
        self._commit(self._write(df, commit, replacing=commit.folders))

    def store_changes(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, replacing all rows for the keys it contains and leaving other keys unchanged."""
        commit = self._write(df, self._latest().with_batch(batch_id))
        if buckets_to_compact := [
            bucket
            for bucket, dirs in commit.folders.items()
            if len(dirs) > self.compact_above
        ]:
            commit = self._write(
                self._read(commit, buckets_to_compact),
                commit,
                replacing=buckets_to_compact,
            )
        self._commit(commit)

    def _needed(self, num_versions: int) -> set[str]:
        if num_versions < 1:
            raise ValueError("The latest version is always needed")
        referenced = set().union(
            *(
                self._load(name).needs
                for name in self._names("commit-*.json")[-num_versions:]
            )
        )
        return referenced | {name.partition("/")[0] for name in referenced}

    def superseded(self, num_versions: int = 1) -> list[str]:
        """Return the paths not referenced by the last ``num_versions`` versions.

        They are safe to delete while no batch is being written.
        """
        names = {*self._names("{rows,commit}-*"), *self._names("rows-*/bucket=*")}
        return [
            f"{self.path}/{name}" for name in sorted(names - self._needed(num_versions))
        ]

    def retire(self, num_versions: int = 1) -> None:
        """Delete the superseded paths written by this instance. Output from earlier runs is never deleted."""
        self._own.remove_all_but(self._needed(num_versions))
