"""Acquisition screening on current data, with a point-in-time backtest at each past year end."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.keys import PERIOD_KEY, YEAR_KEY
from ledgermill.functions.metrics import Assumptions
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.selection import (
    best_per_closing,
    select_best_per_year,
    top_n_per_group,
    read_order,
    year_precedence_order,
)
from ledgermill.plans.financials import company_years, filing_candidates
from ledgermill.workspace import checkpointed

_SCREEN_METRICS = ["C_IS_Sales", "C_IS_EBITDA", "C_BS_Net_Debt"]


@dataclass(frozen=True)
class ScreenCriteria:
    """Thresholds for a lead: a mid-sized company with modest debt that meets the minimum margin in each recent year."""

    sales_range: tuple[float, float] = (2_000, 50_000)
    min_margin: float = 0.1
    max_debt_to_ebitda: float = 3
    steady_years: int = 3

    @property
    def is_good_year(self) -> str:
        """SQL predicate for a company-year with positive sales and an EBITDA margin of at least ``min_margin``."""
        return f"C_IS_Sales > 0 AND try_divide(C_IS_EBITDA, C_IS_Sales) >= {self.min_margin}"

    def leads(
        self, financials: DataFrame, snapshot_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return each lead's latest row, with its ``mean_ebitda`` and its rank (``place``) within each snapshot."""
        history_window = Window.partitionBy("SIREN", *snapshot_keys).orderBy("year")
        trailing_window = history_window.rangeBetween(1 - self.steady_years, 0)
        with_metrics = financials.withColumns(
            {
                "good_years": F.count_if(F.expr(self.is_good_year)).over(
                    trailing_window
                ),
                "mean_ebitda": F.avg("C_IS_EBITDA").over(trailing_window),
                "is_latest": F.lead("year").over(history_window).isNull(),
            }
        )
        leads = with_metrics.where(
            F.col("is_latest")
            & (F.col("good_years") == self.steady_years)
            & F.col("C_IS_Sales").between(*self.sales_range)
            & (F.col("C_BS_Net_Debt") <= F.col("C_IS_EBITDA") * self.max_debt_to_ebitda)
        ).select(*financials.columns, "mean_ebitda")
        ranked = with_ordered_window(
            leads, snapshot_keys, [F.desc("year"), F.desc("mean_ebitda"), "SIREN"]
        )
        return ranked.select(*leads.columns, F.col("position").alias("place"))


def screen_acquisition_targets(
    staging: DataFrame,
    criteria: ScreenCriteria = ScreenCriteria(),
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return acquisition leads. ``place`` ranks them by most recent accounts, then by highest mean EBITDA."""
    output_columns = [
        "denomination",
        "code_activite",
        *_SCREEN_METRICS,
        "C_BS_Adj_ROCE",
    ]
    return criteria.leads(
        company_years(staging, columns=output_columns, assumptions=assumptions)
    )


def backtest_screen(
    staging: DataFrame, criteria: ScreenCriteria = ScreenCriteria()
) -> DataFrame:
    """Run the screen on filings delivered up to each ``cutoff_year`` and report each lead's outcome in the next year.

    The ``outcome`` is ``held`` or ``slipped`` based on that year's margin in current data, or ``no_sales``, or ``absent``.
    Staging is read once and deduplicated to the best filing per closing date and delivery year. This bounds the rows
    per company by the number of such dates and years, and all point-in-time snapshots are built after one more shuffle.
    """
    with_delivery_year = staging.withColumn("known_since", F.year("delivered_at"))
    cutoff_years = [
        row.known_since
        for row in with_delivery_year.select("known_since")
        .dropna()
        .distinct()
        .collect()
    ]
    candidates = filing_candidates(
        with_delivery_year, [*_SCREEN_METRICS, "known_since"]
    )
    order_by = ["code_rank", *read_order(candidates)]
    versions = checkpointed(
        top_n_per_group(candidates, [*PERIOD_KEY, "known_since"], order_by)
    ).repartition("SIREN")
    versions = versions.withColumn("year", F.col("year").try_cast("int"))

    with_cutoffs = versions.withColumn(
        "cutoff_year", F.explode(F.lit(cutoff_years).cast("array<int>"))
    )
    closings = top_n_per_group(
        with_cutoffs.where("known_since <= cutoff_year"),
        [*PERIOD_KEY, "cutoff_year"],
        order_by,
    )
    snapshots = top_n_per_group(
        closings, [*YEAR_KEY, "cutoff_year"], year_precedence_order(closings)
    )
    leads = criteria.leads(
        snapshots.select("cutoff_year", *YEAR_KEY, *_SCREEN_METRICS), ["cutoff_year"]
    )
    outcomes = select_best_per_year(best_per_closing(versions)).selectExpr(
        "year - 1 AS cutoff_year",
        "SIREN",
        "C_IS_Sales AS later_sales",
        "C_IS_EBITDA AS later_ebitda",
        f"if(C_IS_Sales <= 0, 'no_sales', if({criteria.is_good_year}, 'held', 'slipped')) AS outcome",
    )
    lead_outcomes = leads.join(
        outcomes.hint("merge"), ["cutoff_year", "SIREN"], "left"
    ).fillna("absent", ["outcome"])
    return lead_outcomes.select(
        "cutoff_year",
        *YEAR_KEY,
        "place",
        *_SCREEN_METRICS[:2],
        "later_sales",
        "later_ebitda",
        "outcome",
    )
