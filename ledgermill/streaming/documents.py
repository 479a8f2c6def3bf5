"""Streaming deduplication and data quality monitoring for standalone XML filings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.accounts import filing_status
from ledgermill.sinks.batch_table import BatchTable
from ledgermill.sources.filings import parse_filings
from ledgermill.sources.mapping import CodeMapping
from ledgermill.streaming.progress import StreamConfig
from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_WEEKLY_KEY = ("week_start", "status")


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["sha256"]), batch["sha256"]))


def start_new_documents(
    documents_df: DataFrame, output_path: str, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate documents by ``xml_text`` and append them to a Parquet table with ``sha256`` and ``size_bytes``.

    Duplicates can arrive at any time, so the state keeps one hash per distinct text indefinitely; use RocksDB at
    scale. Spark's streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, a frequently resent document would cause partition skew.
    """
    hashed_df = documents_df.selectExpr(
        "*",
        "sha2(xml_text, 256) AS sha256",
        "bigint(octet_length(xml_text)) AS size_bytes",
    )
    deduplicated_df = hashed_df.mapInArrow(
        _deduplicate_within_batches, hashed_df.schema
    ).dropDuplicates(["sha256"])
    return config.writer(deduplicated_df).format("parquet").start(output_path)


def start_delivery_monitor(
    documents_df: DataFrame,
    mapping: CodeMapping,
    table_path: str,
    config: StreamConfig,
    retained_versions: int = 16,
) -> StreamingQuery:
    """Maintain a table of weekly document counts by status; see ``read_weekly_counts``.

    Late documents are counted in their delivery week. The state is only a few rows per week, so it is never evicted.
    The last ``retained_versions`` table versions written by this run are kept.
    """
    week_start = F.trunc(F.to_date("delivered_at"), "week").alias("week_start")
    parsed_df = parse_filings(
        documents_df, [week_start, F.octet_length("xml_text").alias("size_bytes")]
    )
    counts_df = (
        parsed_df.withColumn("status", filing_status(mapping))
        .groupBy(*_WEEKLY_KEY)
        .agg(F.count("*").alias("documents"), F.sum("size_bytes").alias("total_bytes"))
    )
    table = BatchTable(documents_df.sparkSession, table_path, _WEEKLY_KEY, buckets=1)

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        share = F.col("documents") / F.sum("documents").over(
            Window.partitionBy("week_start")
        )
        table.store_snapshot(batch_df.withColumn("share", share), table.next_batch())
        table.retire(retained_versions)

    return (
        config.writer(counts_df)
        .outputMode("complete")
        .foreachBatch(write_snapshot)
        .start()
    )


def read_weekly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the monitor's latest ``documents``, ``total_bytes`` and ``share`` for each week and status."""
    return BatchTable(spark, table_path, _WEEKLY_KEY).read()
