"""Rename-free publishing for object stores, where a rename copies all the data."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill import storage


@dataclass(frozen=True)
class ReleaseFolder:
    """Stores each release in a new numbered directory, committed by writing a ``_SUCCESS`` marker."""

    spark: SparkSession
    path: str

    def releases(self) -> list[str]:
        """Return the paths of committed releases, oldest first."""
        markers = storage.glob_paths(self.spark, f"{self.path}/release-*/_SUCCESS")
        return sorted(marker.removesuffix("/_SUCCESS") for marker in markers)

    def publish(
        self, table: DataFrame, validate: Callable[[], None] | None = None
    ) -> DataFrame:
        """Publish ``table`` as the latest release, preserving row order, and return the stored table.

        ``validate`` is called after the rows are written. If it raises, the release is not committed.
        """
        next_number = (
            max(
                (int(release.rsplit("-", 2)[1]) for release in self.releases()),
                default=0,
            )
            + 1
        )
        release_dir = f"{self.path}/release-{next_number:08d}-{uuid.uuid4().hex[:8]}"
        table.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(release_dir)
        if validate is not None:
            validate()
        storage.write_note(self.spark, f"{release_dir}/_SUCCESS", "")
        return self.spark.read.schema(table.schema).parquet(release_dir)

    def read(self) -> DataFrame:
        """Read the latest release."""
        if not (releases := self.releases()):
            raise FileNotFoundError(f"Nothing is published at {self.path}")
        return self.spark.read.parquet(releases[-1])
