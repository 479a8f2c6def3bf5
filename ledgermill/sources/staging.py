"""Reader for the staging table, the Parquet table of ingested filings that every run appends to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermill import storage
from ledgermill.sinks.staging import StagingTable
from ledgermill.sinks.versioned import columns_in_files


def read_staging(
    spark: SparkSession, path: str, keys: Sequence[str] = (), version: int | None = None
) -> DataFrame:
    """Read the latest or a given staging version, merging schemas across runs and filling missing columns with null.

    Accounts in ``keys`` always get a column, even if no file contains it, so a staging table with no data reads as
    an empty DataFrame. Unversioned Parquet is also supported, with columns inferred from the file footers.
    """
    table = StagingTable(spark, path, keys)
    if version is not None or table.exists():
        return table.snapshot(version).read()
    return storage.read_or_empty(
        spark, path, table.schema(columns_in_files(spark, path))
    )
