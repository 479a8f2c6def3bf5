"""Streaming ingestion of delivery archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermill.plans.ingest import ingest
from ledgermill.sources.landing import is_archive
from ledgermill.sources.mapping import CodeMapping
from ledgermill.streaming.progress import StreamConfig


def start_ingest(
    landing_df: DataFrame,
    mapping: CodeMapping,
    staging_path: str,
    rejects_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Stage each archive in the landing stream exactly once, and quarantine invalid input.

    Only the first micro-batch after startup can be a replay of an interrupted batch, so it is the only one
    checked against the existing outputs.
    """
    may_be_replay = True

    def ingest_batch(archives_df: DataFrame, _: int) -> None:
        nonlocal may_be_replay
        ingest(
            archives_df, mapping, staging_path, rejects_path, skip_known=may_be_replay
        )
        may_be_replay = False

    return (
        config.writer(landing_df.where(is_archive())).foreachBatch(ingest_batch).start()
    )
