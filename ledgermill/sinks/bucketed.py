"""Parquet bucketed and sorted by a key, so that joins and windows on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. A directory is registered as an external table just long enough to write
or open it, so no persistent metastore is required and no catalog entries are left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill import storage
from ledgermill.functions.text import literal, quoted

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedFolder:
    """A directory of named parts, each bucketed by ``key`` into the same number of ``buckets``."""

    spark: SparkSession
    path: str
    key: str
    buckets: int

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        name = f"bucketed_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def write(self, rows: DataFrame, label: str) -> str:
        """Write a new part with one sorted file per bucket and return its name, which is also its directory name."""
        part = f"{label}-{uuid.uuid4().hex}"
        writer = (
            rows.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        with self._table_name() as name:
            location = storage.qualify_path(self.spark, f"{self.path}/{part}")
            writer.option("mapreduce.output.basename", part).saveAsTable(
                name, format="parquet", path=location
            )
        return part

    def read(self, parts: Sequence[str], schema: str) -> DataFrame:
        """Read the given parts in a single scan.

        Do not read them separately and union them: Spark 4.1 treats the union as bucketed but may split each bucket
        across several tasks, which produces incorrect groups.
        """
        if not parts:
            return self.spark.createDataFrame([], schema)
        options = f"OPTIONS (recursiveFileLookup true, pathGlobFilter {literal('{' + ','.join(parts) + '}-*')})"
        bucket_spec = f"CLUSTERED BY ({quoted(self.key)}) SORTED BY ({quoted(self.key)}) INTO {self.buckets} BUCKETS"
        location = literal(storage.qualify_path(self.spark, self.path))
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {options} {bucket_spec} LOCATION {location}"
            )
            return self.spark.table(name)
