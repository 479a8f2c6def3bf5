"""Checkpoint and trigger configuration for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval. A job restarted with the same ``path`` resumes from its checkpoint.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes all
    available data and exits, which suits scheduled runs.
    """

    path: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger configured."""
        writer = stream_df.writeStream.option("checkpointLocation", self.path)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
