"""Parquet sinks: the staging table, which each run appends to, and tables that each run overwrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermill import storage
from ledgermill.sinks.staging import StagingTable


def append_staging(
    filings: DataFrame, path: str, expected_rows: int | None = None
) -> None:
    """Append filings to the staging table as a single version, partitioned by delivery year and month."""
    StagingTable(filings.sparkSession, path).append(filings, expected_rows)


def replace_table(
    df: DataFrame, path: str, validate: Callable[[], None] | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as unpartitioned Parquet, preserving row order, and return the stored table.

    ``validate`` is called after the rows are written. If it raises, the existing data at ``path`` is left intact.
    """
    spark = df.sparkSession
    with storage.replacing(
        spark, path, always_aside=validate is not None
    ) as target_path:
        df.write.parquet(target_path)
        if validate is not None:
            validate()
    return spark.read.schema(df.schema).parquet(path)
