"""Incrementally upsert batches into the company-year table instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.amounts import published_keys, published_name
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, YEAR_KEY
from ledgermill.functions.metrics import METRICS, Assumptions, with_metrics
from ledgermill.functions.text import quoted
from ledgermill.operators.selection import (
    EXTRACT,
    FILING,
    top_n_per_group,
    read_order,
    year_precedence_order,
)
from ledgermill.plans.financials import filing_candidates, union_candidates
from ledgermill.sinks.batch_table import BatchTable


def _shortlist_candidates(candidates: DataFrame) -> DataFrame:
    """Keep each company's top-ranked filing per closing date and extract line per year; ties favour existing rows."""
    extract_sales = F.when(F.col("source") == EXTRACT, F.col("_FL"))
    order = [extract_sales.desc(), *read_order(candidates), "is_new"]
    if CLOSING_DATE_COLUMN not in candidates.columns:
        return top_n_per_group(candidates, YEAR_KEY, order)
    return top_n_per_group(
        candidates, [*YEAR_KEY, "source", CLOSING_DATE_COLUMN], ["code_rank", *order]
    )


def _merge_candidates(candidates: DataFrame, batch_id: int) -> DataFrame:
    """Re-rank existing and new candidates, keeping only company-years whose shortlist contains a new row."""
    year_window = Window.partitionBy(*YEAR_KEY)
    # Both sides are already deduplicated per closing date, so all windows below share one shuffle by company-year.
    first_batch = F.coalesce(
        F.min(F.when(~F.col("is_new"), F.col("first_batch"))).over(year_window),
        "first_batch",
    )
    shortlist = _shortlist_candidates(
        candidates.repartition(*YEAR_KEY).withColumn("first_batch", first_batch)
    )
    is_top_ranked = (
        F.row_number().over(year_window.orderBy(*year_precedence_order(shortlist))) == 1
    )
    ranked = shortlist.withColumns(
        {
            "last_batch": F.when(F.col("is_published"), F.col("last_batch")).otherwise(
                batch_id
            ),
            "is_published": is_top_ranked,
            "filing_sales": F.max(F.when(F.col("source") == FILING, F.col("_FL"))).over(
                year_window
            ),
            "is_new": F.max("is_new").over(year_window),
        }
    )
    return ranked.where("is_new").drop("is_new")


class CurrentFinancials:
    """An incrementally maintained company-year table, equivalent to a full rebuild over all merged batches.

    The other shortlisted candidates are stored alongside each published row, because a filing with a better code
    rank but lower sales can supersede that row and cause another closing date to be selected. Companies are split
    into ``buckets``, and a batch reads only the buckets containing its companies; use about one per gigabyte.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        assumptions: Assumptions = Assumptions(),
        buckets: int = 32,
    ) -> None:
        self.stored = BatchTable(spark, path, YEAR_KEY, buckets)
        self.assumptions = assumptions

    def merge_filings(self, staged: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of staged rows."""
        self.merge(filing_candidates(staged), batch_id)

    def merge(self, candidates: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of candidates, writing only the company-years that change.

        The merge is idempotent, so any batch can be safely replayed after an interruption.
        Passing ``batch_id`` avoids that reprocessing, as ids already stored are skipped. Ids may arrive in any order.
        """
        if batch_id is None:
            batch_id = self.stored.next_batch()
        elif self.stored.has_batch(batch_id):
            return
        metadata = {
            "is_new": True,
            "is_published": False,
            "first_batch": batch_id,
            "last_batch": batch_id,
        }
        shortlist = _shortlist_candidates(
            candidates.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
        )
        if not self.stored.is_empty():
            existing = (
                self.stored.read(covering=candidates)
                .drop(*METRICS)
                .withColumn("is_new", F.lit(False))
            )
            # Rows written before an account column was added have nulls in that column.
            amount_columns = [
                quoted(published_name(key)) for key in published_keys(existing)
            ]
            shortlist = union_candidates(
                shortlist, existing.fillna(0.0, amount_columns)
            )
        self.stored.store_changes(
            with_metrics(
                _merge_candidates(shortlist, batch_id), assumptions=self.assumptions
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per company-year with all published columns, lineage and three additional columns.

        ``first_batch`` is the batch that inserted the key, and ``last_batch`` is the batch in which this row became
        the published one. ``filing_sales`` holds the sales from the filings, even if the extract takes precedence.
        """
        return (
            self.stored.read().where("is_published").drop("is_published", "code_rank")
        )
