"""The versioned staging table, partitioned by delivery month, with zone maps for common lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgermill.functions.amounts import staged_name
from ledgermill.functions.keys import (
    DELIVERY_COLUMNS,
    IDENTITY_COLUMNS,
    ORIGIN_COLUMNS,
    parse_closing_date,
    normalize_company_id,
)
from ledgermill.operators.selection import lineage
from ledgermill.sinks.versioned import Snapshot, VersionedTable

ROWS_PER_FILE = 1_000_000
MAX_OVERLAP = 4


class StagingTable(VersionedTable):
    """A table of ingested filings. Every account in ``account_keys`` gets a column, even if no file contains it."""

    partition_by = DELIVERY_COLUMNS
    zone_columns = "siren string, date_cloture_exercice string, file_path string, delivered_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        account_keys: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(spark, path)
        self._keys = account_keys
        self._rows_per_file = rows_per_file

    def zones(self) -> dict[str, Column]:
        """Return the zone map expressions: padded company ID, closing year, archive path and delivery timestamp."""
        return {
            "company": normalize_company_id("siren"),
            "year": F.year(parse_closing_date()),
            "file_path": F.col("file_path"),
            "delivered_at": F.col("delivered_at"),
        }

    def schema(self, stored_types: dict[str, DataType]) -> StructType:
        """Return the read schema. An empty staging table has the columns that ingestion would write."""
        amount_types = {staged_name(key): DoubleType() for key in self._keys}
        stored_types = stored_types or dict.fromkeys(ORIGIN_COLUMNS, StringType())
        return super().schema(
            dict.fromkeys(IDENTITY_COLUMNS, StringType()) | amount_types | stored_types
        )

    def _store(self, filings: DataFrame, operation: str, **options) -> Snapshot:
        """Write filings range-partitioned so that each file in a month covers a narrow range of company IDs.

        The lineage hash acts as a salt, allowing a skewed company to span multiple files.
        """
        range_keys = [
            *DELIVERY_COLUMNS,
            normalize_company_id("siren"),
            F.xxhash64("siren", *lineage(filings)),
        ]
        sorted_df = filings.repartitionByRange(*range_keys).sortWithinPartitions(
            *range_keys[:-1]
        )
        return self.write(
            sorted_df, operation, rows_per_file=self._rows_per_file, **options
        )

    def append(self, filings: DataFrame, expected_rows: int | None = None) -> Snapshot:
        """Append filings as a single version.

        ``delivered_at`` is cast to the table's existing timestamp type, with or without a time zone.
        """
        if "delivered_at" in filings.columns:
            timestamp_type = self.start().version.types.get(
                "delivered_at", TimestampNTZType()
            )
            filings = filings.withColumn(
                "delivered_at", F.col("delivered_at").cast(timestamp_type)
            )
        return self._store(filings, "append", expected_rows=expected_rows)

    def _move(self, subset: Snapshot, operation: str) -> Snapshot:
        if subset.files.isEmpty():
            return self.snapshot()
        return self._store(
            subset.read(),
            operation,
            replacing=subset,
            expected_rows=subset.count(),
            only_moves=True,
        )

    def purge(self, threshold: float = 0.0) -> Snapshot:
        """Rewrite files whose fraction of deleted rows exceeds ``threshold``, so reading them needs no anti-join."""
        return self._move(
            self.start().where_file(F.col("deleted") > threshold * F.col("rows")),
            "purge",
        )

    def cluster(self, most_overlap: int = MAX_OVERLAP) -> Snapshot:
        """Recluster the monthly partitions where a single-company lookup may open more than ``most_overlap`` files.

        A daily delivery spans the full range of company IDs, so its zone map allows no file pruning. Clustering gives
        a month's files disjoint company ranges; in exchange, their delivery time and archive zone maps span the month.
        Row contents are unchanged, and no version is committed if no partition needs clustering.
        """
        if most_overlap < 1:
            raise ValueError("A lookup must be allowed one file per month")
        latest = self.start()
        partitions_to_cluster = latest.overlaps("company").where(
            F.col("overlap") > most_overlap
        )
        return self._move(latest.in_folders(partitions_to_cluster), "cluster")
