"""Retract faulty deliveries from staging so that the filings they superseded take effect again."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, YEAR_KEY
from ledgermill.plans.changes import changed_years, files_for, years_of
from ledgermill.plans.financials import select_company_year_records
from ledgermill.sinks.staging import StagingTable
from ledgermill.sinks.versioned import Snapshot
from ledgermill.workspace import checkpointed

WITHDRAW = "withdraw"


def _add_column_if_missing(df: DataFrame, name: str, data_type: str) -> DataFrame:
    return (
        df if name in df.columns else df.withColumn(name, F.lit(None).cast(data_type))
    )


@dataclass(frozen=True)
class Retraction:
    """Moves staged rows with ``delivered_at`` from ``first_day`` to ``last_day`` inclusive to a quarantine table.

    Rows are deleted in a single version using deletion vectors, and zone maps prune files outside the date range.
    The quarantine has one directory per retraction version, populated by diffing that version against the previous
    one. After an interruption, the next retraction backfills the quarantine without losing or duplicating rows.

    Rows with a null ``delivered_at`` may also belong to the range, so they raise an error unless ``skip_undated``
    is set, which leaves them in staging.
    """

    staging_path: str
    quarantine_path: str
    first_day: date
    last_day: date
    skip_undated: bool = False

    def _of_these_days(self, df: DataFrame) -> DataFrame:
        with_timestamp = _add_column_if_missing(df, "delivered_at", "timestamp_ntz")
        return with_timestamp.where(
            F.to_date("delivered_at").between(self.first_day, self.last_day)
        )

    def _meets_zone(self) -> Column:
        """Return a predicate for files whose zone map overlaps the date range.

        The bounds are widened by one day on each side because zone maps store timezone-aware columns in UTC.
        """
        earliest = F.date_sub("delivered_at.low", 1)
        latest = F.date_add("delivered_at.high", 1)
        return (latest >= self.first_day) & (earliest <= self.last_day)

    def _faulty(self, staging: Snapshot) -> DataFrame:
        if not self.skip_undated and (
            null_count := staging.files.agg(F.sum("delivered_at.nulls")).first()[0]
        ):
            raise ValueError(
                f"{null_count} rows at {self.staging_path} have no delivered_at; skip_undated keeps them"
            )
        return self._of_these_days(
            staging.where_file(self._meets_zone()).read(positions=True)
        )

    def _fill_quarantine(self, table: StagingTable) -> None:
        for (version,) in (
            table.history()
            .where(F.col("operation") == WITHDRAW)
            .select("number")
            .collect()
        ):
            path = f"{self.quarantine_path}/version-{version}"
            tmp_path = f"{self.quarantine_path}/_{uuid.uuid4().hex}"
            if not storage.exists(table.spark, path):
                table.snapshot(version - 1).without(
                    table.snapshot(version)
                ).write.parquet(tmp_path)
                storage.rename(table.spark, tmp_path, path)

    def run(self, spark: SparkSession) -> DataFrame:
        """Retract the matching rows and return all quarantined rows in the date range."""
        storage.check_reachable(spark, self.staging_path, must_exist=True)
        table = StagingTable(spark, self.staging_path)
        table.delete(self._faulty, WITHDRAW)
        self._fill_quarantine(table)
        return self._of_these_days(
            spark.read.parquet(
                self.quarantine_path, mergeSchema=True, recursiveFileLookup=True
            )
        )


def retraction_effects(staging: Snapshot, retracted: DataFrame) -> DataFrame:
    """Report whether the filing of each pre-retraction company-year was ``kept``, ``replaced`` or ``removed``.

    Filing ids are null for rows identified only by their origin columns.
    """
    output_columns = [CLOSING_DATE_COLUMN, "C_IS_Sales", "C_IS_EBITDA"]
    years = checkpointed(years_of(retracted))
    remaining = _add_column_if_missing(staging.read(), "filing_id", "bigint")
    after = _add_column_if_missing(
        files_for(staging, years).read(), "filing_id", "bigint"
    )
    before = after.unionByName(retracted, allowMissingColumns=True)
    changes = changed_years(before, after, years, ["filing_id", "C_IS_Sales"])
    joined = select_company_year_records(remaining, columns=output_columns).join(
        changes, YEAR_KEY, "full"
    )
    return joined.selectExpr(
        *YEAR_KEY,
        "coalesce(change, 'kept') AS change",
        "if(change IS NULL, filing_id, old.filing_id) AS old_filing_id",
        "coalesce(old.C_IS_Sales, C_IS_Sales) AS old_sales",
        "filing_id",
        *output_columns,
    )
