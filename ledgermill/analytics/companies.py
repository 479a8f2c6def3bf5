"""Per-company time series analysis.

Every window here is partitioned by company over a table with one row per year or per closing date, so its size is
bounded by the number of periods, regardless of how many filings the company has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    YEAR_KEY,
    calendar_year,
    closing_month,
    fiscal_year,
)
from ledgermill.functions.metrics import Assumptions
from ledgermill.operators.selection import (
    best_per_closing,
    top_n_per_group,
    year_precedence_order,
)
from ledgermill.plans.financials import (
    select_best_filings,
    company_years,
    filing_candidates,
)

# Inclusive upper bound on sales for each size class, in thousands. Anything above is large.
SIZE_CLASSES = {"none": 0, "micro": 2_000, "small": 10_000, "medium": 50_000}

MAX_PERIOD_MONTHS = 24


def _company_history_window() -> WindowSpec:
    return Window.partitionBy("SIREN").orderBy("year")


def lag_by_years(column: Column | str, years: int) -> Column:
    """Return the company's value ``years`` calendar years earlier (later if negative), or null if that year is missing."""
    return F.first(column).over(_company_history_window().rangeBetween(-years, -years))


def compute_fiscal_year_financials(staging: DataFrame) -> DataFrame:
    """Compute sales and EBITDA by fiscal year, flagging filings that are also selected for their calendar year."""
    metric_columns = ["C_IS_Sales", "C_IS_EBITDA"]
    closings = best_per_closing(filing_candidates(staging, metric_columns)).repartition(
        "SIREN"
    )
    order_by = year_precedence_order(closings)
    flagged_closings = closings.withColumn("fiscal_year", fiscal_year()).withColumns(
        {
            "closings": F.count("*").over(Window.partitionBy("SIREN", "fiscal_year")),
            "in_calendar_table": F.row_number().over(
                Window.partitionBy(*YEAR_KEY).orderBy(*order_by)
            )
            == 1,
        }
    )
    best_filings = top_n_per_group(flagged_closings, ["SIREN", "fiscal_year"], order_by)
    return best_filings.select(
        "SIREN",
        "fiscal_year",
        "filing_id",
        CLOSING_DATE_COLUMN,
        *metric_columns,
        "closings",
        "in_calendar_table",
    )


def calendarize_sales(staging: DataFrame) -> DataFrame:
    """Prorate each period's sales by month and sum them by calendar year, so that companies are comparable.

    Where periods overlap, a month is assigned to the one that closes last. Each period therefore retains one
    contiguous range of months, from its start up to the earliest start of any later period.
    """
    period_months = F.regexp_substr("duree_exercice", F.lit(r"^[0-9]{1,2}\z")).cast(
        "int"
    )
    end_month = calendar_year().try_cast("int") * 12 + closing_month() - 1
    periods = (
        select_best_filings(staging, ["FL"], ["duree_exercice"])
        .where(
            F.col("amt_fl").isNotNull() & period_months.between(1, MAX_PERIOD_MONTHS)
        )
        .withColumns({"length": period_months, "start": end_month - period_months + 1})
    )
    later_window = (
        Window.partitionBy("SIREN")
        .orderBy(F.desc(CLOSING_DATE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_periods = periods.withColumn(
        "stop", F.least(end_month, F.min("start").over(later_window) - 1)
    ).where("stop >= start")
    allocations = trimmed_periods.selectExpr(
        "*",
        "explode(sequence(int(floor(start / 12)), int(floor(stop / 12)))) AS calendar_year",
    ).selectExpr(
        "*",
        "least(stop, calendar_year * 12 + 11) - greatest(start, calendar_year * 12) + 1 AS months",
    )
    yearly_sales = allocations.groupBy("SIREN", "calendar_year").agg(
        F.sum("months").cast("int").alias("months"),
        F.count("*").cast("int").alias("periods"),
        F.sum(F.col("amt_fl") * F.col("months") / F.col("length")).alias(
            "calendar_sales"
        ),
    )
    return yearly_sales.withColumn(
        "annualized_sales", F.col("calendar_sales") * 12 / F.col("months")
    )


def get_latest_company_profile(staging: DataFrame) -> DataFrame:
    """Return one row per company with its latest non-null attributes and its latest year with non-zero sales."""

    def get_latest_value(column: str, condition: Column) -> Column:
        return F.max_by(column, F.when(condition, F.col("year")))

    attribute_columns = ["denomination", "code_activite", "code_postal"]
    metric_columns = ["C_IS_Sales", "C_IS_EBITDA"]
    has_sales = F.col("C_IS_Sales") != 0
    return (
        company_years(
            staging, columns=[*attribute_columns, *metric_columns, "BS_Equity"]
        )
        .groupBy("SIREN")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("years_filed"),
            *(
                get_latest_value(name, F.col(name).isNotNull()).alias(name)
                for name in attribute_columns
            ),
            get_latest_value("year", has_sales).alias("sales_year"),
            *(get_latest_value(name, has_sales).alias(name) for name in metric_columns),
            F.max_by("BS_Equity", "year").alias("BS_Equity"),
        )
    )


def compute_sales_growth(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Compute year-over-year growth, three-year CAGR and trailing three-year margin. Missing years are not filled."""
    has_sales = F.col("C_IS_Sales") > 0
    sales = F.when(has_sales, F.col("C_IS_Sales"))
    trailing_window = _company_history_window().rangeBetween(-2, 0)
    trailing_ebitda = F.sum(F.when(has_sales, F.col("C_IS_EBITDA"))).over(
        trailing_window
    )
    return company_years(
        staging, extract, columns=["C_IS_Sales", "C_IS_EBITDA"]
    ).select(
        *YEAR_KEY,
        "C_IS_Sales",
        ((sales - lag_by_years(sales, 1)) / lag_by_years(sales, 1)).alias("growth"),
        (F.cbrt(sales / lag_by_years(sales, 3)) - 1).alias("compound_growth"),
        (trailing_ebitda / F.sum(sales).over(trailing_window)).alias("trailing_margin"),
        F.count(sales).over(trailing_window).cast("int").alias("trailing_years"),
    )


def compute_free_cash_flow(
    staging: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute investment and free cash flow, in thousands, from the balance sheets of two consecutive years."""

    def yoy_change(column: str) -> Column:
        return F.col(column) - lag_by_years(column, 1)

    balance_columns = [
        "BS_Passif",
        "C_BS_Working_Capital",
        "C_BS_Net_Debt",
        "C_BS_Net_Fixed_Assets",
    ]
    financials = company_years(
        staging, columns=[*balance_columns, "C_IS_EBIT", "C_IS_EBITDA", "_GA", "_GB"]
    ).where("BS_Passif > 0")
    flow_columns = {
        "working_capital_change": yoy_change("C_BS_Working_Capital"),
        "net_debt_change": yoy_change("C_BS_Net_Debt"),
        "investment": yoy_change("C_BS_Net_Fixed_Assets") + F.col("_GA") + F.col("_GB"),
        "tax": F.round(F.col("C_IS_EBIT") * assumptions.tax_rate, 2),
    }
    return (
        financials.withColumns(flow_columns)
        .where("investment IS NOT NULL")
        .selectExpr(
            *YEAR_KEY,
            *flow_columns,
            "round(C_IS_EBITDA - tax - working_capital_change - investment, 2) AS free_cash_flow",
        )
    )


def find_loss_streaks(staging: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive loss years, with their closing equity and whether they are still ``ongoing``."""
    financials = company_years(staging, columns=["_DI", "BS_Equity"])
    losses = financials.withColumn(
        "is_latest", F.lead("year").over(_company_history_window()).isNull()
    ).where("_DI < 0")
    # Gaps and islands: year minus row number is constant within a streak.
    islands = losses.withColumn(
        "run", F.col("year") - F.row_number().over(_company_history_window())
    )
    streaks = islands.groupBy("SIREN", "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("_DI").alias("total_result"),
        F.max_by("BS_Equity", "year").alias("closing_equity"),
        F.max("is_latest").alias("ongoing"),
    )
    return streaks.where(
        F.col("last_year") - F.col("first_year") + 1 >= min_years
    ).drop("run")


def count_size_transitions(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Count year-to-year transitions between size classes. A company with no row in the next year is ``absent``."""
    when_clauses = " ".join(
        f"WHEN C_IS_Sales <= {max_sales} THEN '{name}'"
        for name, max_sales in SIZE_CLASSES.items()
    )
    classified = company_years(staging, extract, columns=["C_IS_Sales"]).selectExpr(
        *YEAR_KEY, f"CASE {when_clauses} ELSE 'large' END AS from_class"
    )
    transitions = classified.withColumn(
        "to_class", F.coalesce(lag_by_years("from_class", -1), F.lit("absent"))
    )
    counts = transitions.groupBy("year", "from_class", "to_class").agg(
        F.count("*").alias("companies")
    )
    from_class_total = F.sum("companies").over(Window.partitionBy("year", "from_class"))
    return counts.withColumn("share", F.col("companies") / from_class_total)
