"""Staging maintenance: remove duplicates left by reruns and redeliveries, and optimize the file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.functions.amounts import staged_keys, staged_name
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, DELIVERY_COLUMNS
from ledgermill.functions.text import quoted
from ledgermill.operators.selection import (
    read_order_key,
    get_identity_columns,
    lineage,
    deduplicate_by_key,
)
from ledgermill.sinks.parquet import append_staging
from ledgermill.sinks.staging import MAX_OVERLAP, StagingTable
from ledgermill.sinks.versioned import POSITION, Snapshot
from ledgermill.workspace import checkpointed

MAX_DELETED_FRACTION = 0.2


def content_digest(staging: DataFrame) -> Column:
    """Return the SHA-256 of a staged row's identity and amounts, for use as a compact deduplication key.

    Strings are compared exactly, null differs from 0, and NaN equals NaN.
    """
    amount_exprs = (
        f"{quoted(staged_name(key))} + 0D AS {quoted(key)}"
        for key in staged_keys(staging)
    )
    content = F.expr(
        f"struct({', '.join([*map(quoted, get_identity_columns(staging)), *amount_exprs])})"
    )
    return F.unhex(F.sha2(F.to_json(content), 256))


def compact(staging: DataFrame, new_staging_path: str) -> DataFrame:
    """Write the first-read row of each distinct filing to a new staging table, and return a summary of those rows.

    The summary counts the original rows (``copies``) and distinct ``deliveries`` of each filing. Read order is
    also the tie-breaker in record selection, so the new staging table publishes the same output as the old one.
    """
    if storage.exists(staging.sparkSession, new_staging_path):
        raise FileExistsError(
            f"Compacted staging needs a new folder, and {new_staging_path} exists"
        )
    lineage_columns = lineage(staging)
    summary_columns = [
        *lineage_columns,
        "siren",
        CLOSING_DATE_COLUMN,
        *DELIVERY_COLUMNS,
    ]
    deliveries = staging.groupBy(
        content_digest(staging).alias("content"), *summary_columns
    ).count()
    filings = deliveries.groupBy("content").agg(
        F.min_by(F.struct(*summary_columns), read_order_key(staging)).alias("first"),
        F.sum("count").alias("copies"),
        F.count("*").alias("deliveries"),
    )
    retained = checkpointed(filings.select("first.*", "copies", "deliveries"))

    # A single null-safe key over all lineage columns lets the deduplication and the join share one shuffle.
    join_key = F.to_json(F.struct(*lineage_columns)).alias("origin")
    deduplicated = deduplicate_by_key(staging.select("*", join_key), "origin")
    append_staging(
        deduplicated.join(
            retained.select(join_key).hint("merge"), "origin", "left_semi"
        ).drop("origin"),
        new_staging_path,
    )
    return retained


def _find_duplicates(snapshot: Snapshot) -> DataFrame:
    df = snapshot.read(positions=True)
    digest = content_digest(df.drop(*POSITION))
    sort_key = F.struct(read_order_key(df), *POSITION)
    digests = checkpointed(df.select(digest.alias("content"), sort_key.alias("claim")))
    first_occurrences = digests.groupBy("content").agg(F.min("claim").alias("claim"))
    positions = [F.col("claim")[name].alias(name) for name in POSITION]
    return digests.select(positions).join(
        first_occurrences.select(positions).hint("merge"), list(POSITION), "left_anti"
    )


def compact_in_place(staging: StagingTable) -> Snapshot:
    """Commit a staging version with only the rows that :func:`compact` retains. Shuffles digests, not full rows."""
    return staging.delete(_find_duplicates, "compact")


def optimize_staging(
    staging: StagingTable,
    most_overlap: int = MAX_OVERLAP,
    most_deleted: float = MAX_DELETED_FRACTION,
) -> Snapshot:
    """Cluster fragmented months by company, and rewrite files whose deleted-row fraction exceeds ``most_deleted``.

    No row changes, so this adds no work to the next refresh, and deliveries may be appended concurrently.
    """
    storage.check_reachable(staging.spark, staging.path, must_exist=True)
    staging.cluster(most_overlap)
    return staging.purge(most_deleted)
