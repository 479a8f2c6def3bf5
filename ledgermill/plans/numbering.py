"""Assign IDs to newly ingested filings so that the per-filing reports can identify them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.keys import ORIGIN_COLUMNS
from ledgermill.operators.joins import salted_join
from ledgermill.operators.ordering import with_ordered_window


def with_filing_ids(staging: DataFrame, landing: DataFrame) -> DataFrame:
    """Assign a ``filing_id`` and ``delivered_at`` to staged rows identified only by their origin columns.

    IDs continue from the current maximum and follow the origin tie-break order, so deduplication selects the same
    filings as before. A missing timestamp defaults to the archive's modification time or, if the archive is no longer
    in ``landing``, the start of the delivery month. Write the result to staging to keep IDs stable across deliveries.
    """
    if "filing_id" not in staging.columns:
        staging = staging.withColumn("filing_id", F.lit(None).cast("bigint"))
    max_id = staging.agg(F.max("filing_id")).first()[0] or 0
    new_filings = staging.where("filing_id IS NULL").drop("filing_id")
    ids = with_ordered_window(
        new_filings.select(*ORIGIN_COLUMNS).distinct(), [], ORIGIN_COLUMNS
    )
    ids = ids.select(*ORIGIN_COLUMNS, (F.col("position") + max_id).alias("filing_id"))
    timestamped_ids = salted_join(
        ids,
        landing.select("file_path", "modified_at"),
        ["file_path"],
        "filing_id",
        "left",
    )
    month_start = F.concat_ws(
        "-", "delivery_year", "delivery_month", F.lit("01")
    ).try_cast("timestamp_ntz")
    with_ids = new_filings.join(timestamped_ids.hint("merge"), list(ORIGIN_COLUMNS))
    timestamp_cols = [
        name for name in ("delivered_at", "modified_at") if name in with_ids.columns
    ]
    with_timestamps = with_ids.withColumn(
        "delivered_at", F.coalesce(*timestamp_cols, month_start)
    ).drop("modified_at")
    return staging.where("filing_id IS NOT NULL").unionByName(
        with_timestamps, allowMissingColumns=True
    )
