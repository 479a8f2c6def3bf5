"""Control totals: record the outcome of every file, filing and extract line in a run, and verify that none was lost.

A stage's input count is never derived from its outcomes. Actual output is observed during the writes. Expected output
is computed by repeating record selection with aggregates over a few columns, whereas publishing uses windows
over all of them. The two must agree on their counts and on a checksum of the published rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.balance import (
    PASSED,
    ReconciliationError,
    ControlTotal,
    check_counts_match,
)
from ledgermill.functions.amounts import finite_or_zero, round_to_thousands
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    PERIOD_KEY,
    YEAR_KEY,
    calendar_year,
    code_rank,
    normalize_company_id,
)
from ledgermill.operators.selection import (
    EXTRACT,
    FILING,
    read_order_key,
    has_valid_key,
)
from ledgermill.workspace import checkpoint_with_metrics

TOTALS_SCHEMA = "stage string, outcome string, records bigint, total_sales double"

_REJECT_REASONS = ("bad_record", "bad_key")


def checksum(sales_column: str) -> Column:
    """Return an order-independent checksum over the key, source and sales of all company-years."""
    return F.coalesce(
        F.bit_xor(F.xxhash64(*YEAR_KEY, "source", sales_column)), F.lit(0)
    )


@dataclass(frozen=True)
class WriteStats:
    """Metrics observed while publishing: ``rejects`` per source, and the table's row count and checksum."""

    rejects: Mapping[str, int]
    rows: int
    checksum: int


class Audit:
    """Collects the control totals for each stage of a run and writes them to ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._run_id = uuid.uuid4().hex
        self._totals: list[ControlTotal] = []
        self._inputs: dict[str, int] = {}
        self._checksum = 0

    def _records(self, stage: str, *outcomes: str) -> int:
        stage_totals = [total for total in self._totals if total.stage == stage]
        return sum(
            total.records
            for total in stage_totals
            if not outcomes or total.outcome in outcomes
        )

    def enter_ingest(
        self,
        landed_count: int,
        ignored_count: int,
        totals: Sequence[ControlTotal],
        staged_before: int,
    ) -> None:
        """Record the number of landed files, their outcomes, and the staging row count before ingestion."""
        self._totals += [ControlTotal("files", "ignored", ignored_count), *totals]
        self._inputs |= {
            "files": landed_count,
            "staging": staged_before + self._records("members", PASSED),
        }

    def _contest(
        self,
        candidates: DataFrame,
        keys: Sequence[str],
        order_by: Column,
        stage: str,
        drop_reason: str,
        is_last: bool = True,
    ) -> DataFrame:
        """Select the top valid row per key and record the rest in the totals. Needs ``fault``, ``source`` and ``sales``."""
        is_valid = F.col("fault").isNull()
        groups = candidates.groupBy(
            "fault", *(F.when(is_valid, F.col(key)).alias(key) for key in keys)
        ).agg(
            F.count("*").alias("entrants"),
            F.sum("sales").alias("all_sales"),
            F.min_by(F.struct("source", "sales"), order_by).alias("winner"),
        )
        groups = groups.select("*", "winner.*").drop("winner")
        outcome_exprs = {
            reason: (f"fault = '{reason}'", "entrants", "all_sales")
            for reason in _REJECT_REASONS
        }
        outcome_exprs[drop_reason] = (
            "fault IS NULL",
            "entrants - 1",
            "all_sales - sales",
        )
        if is_last:
            outcome_exprs[PASSED] = ("fault IS NULL", "1", "sales")
        metric_exprs = {"checksum": checksum("sales")} if is_last else {}
        for outcome, (condition, count_expr, sales_expr) in outcome_exprs.items():
            metric_exprs[outcome] = F.expr(f"sum(if({condition}, {count_expr}, 0))")
            metric_exprs[f"{outcome}_sales"] = F.expr(
                f"sum(if({condition}, {sales_expr}, 0))"
            )
        groups, metrics = checkpoint_with_metrics(groups, **metric_exprs)
        self._totals += [
            ControlTotal(
                stage, outcome, metrics[outcome] or 0, metrics[f"{outcome}_sales"]
            )
            for outcome in outcome_exprs
        ]
        self._checksum = metrics.get("checksum", 0)
        return groups.where(is_valid).select("fault", *keys, "source", "sales")

    def enter_contests(
        self,
        staging: DataFrame,
        extract: DataFrame | None = None,
        extract_count: int = 0,
    ) -> None:
        """Repeat record selection to count the staged rows and extract records dropped at each step or published."""
        filings = staging.select(
            F.when(~has_valid_key(), "bad_key").alias("fault"),
            normalize_company_id("siren").alias("SIREN"),
            CLOSING_DATE_COLUMN,
            F.lit(FILING).alias("source"),
            F.expr(
                round_to_thousands("amt_fl") if "amt_fl" in staging.columns else "0D"
            ).alias("sales"),
            F.struct(code_rank(), read_order_key(staging)).alias("claim"),
        )
        periods = self._contest(
            filings, PERIOD_KEY, F.col("claim"), "staging", "outranked", is_last=False
        )
        periods = periods.withColumn("year", calendar_year())
        sales_desc = -F.col("sales")
        years = self._contest(periods, YEAR_KEY, sales_desc, "staging", "other_closing")
        if extract is not None:
            sales_expr = finite_or_zero("_FL") if "_FL" in extract.columns else "0D"
            lines = extract.selectExpr(
                "nullif(status, 'ok')", *YEAR_KEY, f"'{EXTRACT}'", sales_expr
            ).toDF(*years.columns)
            years = years.union(
                self._contest(lines, YEAR_KEY, sales_desc, "extract", "outranked")
            )
        self._contest(years, YEAR_KEY, F.col("source") != EXTRACT, "merge", "displaced")
        merge_input_count = self._records("staging", PASSED) + self._records(
            "extract", PASSED
        )
        self._inputs |= {"extract": extract_count, "merge": merge_input_count}

    def _verify(self, write_stats: WriteStats) -> None:
        for stage, input_count in self._inputs.items():
            check_counts_match(
                f"items of stage '{stage}'", input_count, self._records(stage)
            )
        for source, stage in ((FILING, "staging"), (EXTRACT, "extract")):
            check_counts_match(
                f"rejects of stage '{stage}'",
                self._records(stage, *_REJECT_REASONS),
                write_stats.rejects.get(source, 0),
            )
        check_counts_match(
            "published rows", self._records("merge", PASSED), write_stats.rows
        )
        if write_stats.checksum != self._checksum:
            raise ReconciliationError(
                "The published rows are not those that won their contests"
            )

    def close(self, write_stats: WriteStats) -> None:
        """Write the totals, raising ``ReconciliationError`` unless they match the stage inputs and ``write_stats``."""
        is_balanced = False
        try:
            self._verify(write_stats)
            is_balanced = True
        finally:
            totals = self._spark.createDataFrame(
                [total for total in self._totals if total.records], TOTALS_SCHEMA
            )
            run_metadata = {
                "run_id": F.lit(self._run_id),
                "closed_at": F.current_timestamp(),
                "balanced": F.lit(is_balanced),
            }
            totals.withColumns(run_metadata).hint("rebalance").write.parquet(
                self._path, mode="append"
            )

    def stored_totals(self) -> DataFrame:
        """Read this run's stored totals: one row per stage and outcome that occurred."""
        return (
            self._spark.read.parquet(self._path)
            .where(F.col("run_id") == self._run_id)
            .select(*ControlTotal._fields)
        )
