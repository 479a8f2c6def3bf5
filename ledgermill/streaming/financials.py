"""Streaming upserts of filings and extract lines into the company-year table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.metrics import Assumptions
from ledgermill.plans.financials import (
    extract_candidates,
    filing_candidates,
    union_candidates,
)
from ledgermill.plans.upsert import CurrentFinancials
from ledgermill.streaming.progress import StreamConfig


def start_financials(
    filings_df: DataFrame,
    extract_df: DataFrame | None,
    table_path: str,
    config: StreamConfig,
    assumptions: Assumptions = Assumptions(),
    retained_versions: int = 16,
) -> StreamingQuery:
    """Upsert a stream of staged filings, and optionally a stream of parsed extract lines, into a table.

    The table is the job's only state, so there is no watermark and late rows are never dropped. Use
    ``CurrentFinancials`` to read it, even while the job runs, or to backfill it before the job starts.
    Files written by this run are deleted once the last ``retained_versions`` versions no longer need them.
    """
    candidates_df = filing_candidates(filings_df)
    if extract_df is not None:
        candidates_df = union_candidates(candidates_df, extract_candidates(extract_df))
    table = CurrentFinancials(filings_df.sparkSession, table_path, assumptions)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)
        table.stored.retire(retained_versions)

    return config.writer(candidates_df).foreachBatch(merge_batch).start()
