"""Analysis by sector and year.

Sectors are heavily skewed (one may hold a third of all companies), so no window runs over a whole sector: sums
are aggregated before the shuffle, and ranks and quantiles go through ``operators.ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.analytics.companies import lag_by_years
from ledgermill.functions.keys import region, sector
from ledgermill.functions.metrics import RATIOS, Assumptions
from ledgermill.operators.clipping import sigma_clip
from ledgermill.operators.joins import broadcast_if_small, lookup_join
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.quantiles import QUARTILES, exact_quantiles
from ledgermill.plans.financials import company_years
from ledgermill.workspace import checkpointed

SECTOR_YEAR = ["sector", "year"]


def get_trading_years(staging: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return company-years with a non-null ``sector`` and positive ``C_IS_Sales``, plus any extra ``columns``."""
    years_df = company_years(staging, columns=["code_activite", "C_IS_Sales", *columns])
    return (
        years_df.withColumn("sector", sector())
        .where("sector IS NOT NULL AND C_IS_Sales > 0")
        .drop("code_activite")
    )


def _rank_by_sales(years_df: DataFrame) -> DataFrame:
    return with_ordered_window(
        years_df, SECTOR_YEAR, [F.desc("C_IS_Sales"), "SIREN"], cumulate=["C_IS_Sales"]
    )


def find_sector_leaders(staging: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies by sales per sector and year, with market share and prior-year rank.

    To avoid ranking every company, a leader's prior-year rank is computed by counting the rows that sort at or
    before it.
    """
    years_df = checkpointed(get_trading_years(staging, ["denomination"]))
    sales_rank = F.row_number().over(
        Window.partitionBy(*SECTOR_YEAR).orderBy(F.desc("C_IS_Sales"), "SIREN")
    )
    leaders_df = checkpointed(
        years_df.withColumn("place", sales_rank).where(F.col("place") <= top_n)
    )
    totals_df = years_df.groupBy(*SECTOR_YEAR).agg(F.sum("C_IS_Sales").alias("total"))

    join_keys = ["SIREN", *SECTOR_YEAR]
    sort_key = F.struct((-F.col("C_IS_Sales")).alias("behind"), "SIREN")
    prior_keys_df = broadcast_if_small(
        leaders_df.selectExpr("SIREN", "sector", "year - 1 AS year")
    )
    prior_year_df = years_df.join(prior_keys_df, join_keys, "left_semi")
    cutoffs_df = checkpointed(
        prior_year_df.groupBy(*SECTOR_YEAR).agg(F.collect_list(sort_key).alias("marks"))
    )
    leader_id = F.explode(
        F.filter("marks", lambda cutoff: sort_key <= cutoff)["SIREN"]
    ).alias("leader")
    ahead_df = lookup_join(
        years_df.drop("denomination"), cutoffs_df, SECTOR_YEAR, "SIREN"
    ).select(*SECTOR_YEAR, leader_id)
    prior_ranks_df = (
        ahead_df.groupBy("leader", "sector", F.col("year") + 1)
        .count()
        .toDF(*join_keys, "previous_place")
    )
    return (
        leaders_df.join(totals_df.hint("merge"), SECTOR_YEAR)
        .join(prior_ranks_df.hint("merge"), join_keys, "left")
        .selectExpr(
            *SECTOR_YEAR,
            "place",
            "SIREN",
            "denomination",
            "C_IS_Sales",
            "C_IS_Sales / total AS market_share",
            "int(previous_place) AS previous_place",
        )
    )


def compute_sector_concentration(staging: DataFrame) -> DataFrame:
    """Compute each sector-year's Herfindahl index, top-four share and number of companies covering half of sales."""
    sales = F.col("C_IS_Sales")
    total_sales = F.col("total_C_IS_Sales")
    return (
        _rank_by_sales(get_trading_years(staging))
        .groupBy(*SECTOR_YEAR)
        .agg(
            F.count("*").alias("companies"),
            F.sum(sales).alias("total_sales"),
            F.sum((sales / total_sales) ** 2).alias("herfindahl"),
            (F.sum(F.when(F.col("position") <= 4, sales)) / F.sum(sales)).alias(
                "top_four_share"
            ),
            F.min(
                F.when(
                    F.col("running_C_IS_Sales") * 2 >= total_sales, F.col("position")
                )
            ).alias("companies_for_half"),
        )
    )


def compute_sector_benchmarks(
    staging: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute exact quartiles of the seven financial ratios for each sector and year."""
    years_df = company_years(
        staging, columns=["code_activite", *RATIOS], assumptions=assumptions
    )
    with_sector_df = checkpointed(
        years_df.withColumn("sector", sector()).where("sector IS NOT NULL")
    )
    long_df = with_sector_df.unpivot(SECTOR_YEAR, list(RATIOS), "ratio", "value")
    return exact_quantiles(
        long_df, [*SECTOR_YEAR, "ratio"], "value", QUARTILES
    ).withColumnRenamed("count", "companies")


def compute_sector_region_totals(staging: DataFrame) -> DataFrame:
    """Aggregate yearly totals by sector and region, labelling subtotals ``all`` and null dimensions ``none``."""
    measures = {
        "total_sales": "C_IS_Sales",
        "total_ebitda": "C_IS_EBITDA",
        "total_personnel": "IS_Costs_Personnal",
        "total_net_debt": "C_BS_Net_Debt",
    }
    dimensions = {"sector": sector(), "region": region()}
    aggregated_df = (
        company_years(
            staging, columns=["code_activite", "code_postal", *measures.values()]
        )
        .groupBy(
            "year",
            *(
                F.coalesce(expr, F.lit("none")).alias(name)
                for name, expr in dimensions.items()
            ),
        )
        .agg(
            F.count("*").alias("companies"),
            *(F.sum(metric).alias(name) for name, metric in measures.items()),
        )
    )
    grouping_sets = [
        ["year", "sector", "region"],
        ["year", "sector"],
        ["year", "region"],
        ["year"],
    ]
    return (
        aggregated_df.groupingSets(grouping_sets, "year", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in ["companies", *measures]))
        .fillna("all", list(dimensions))
        .withColumn("ebitda_margin", F.try_divide("total_ebitda", "total_sales"))
    )


def compute_sector_sales_bridge(staging: DataFrame) -> DataFrame:
    """Break down each sector's year-over-year sales change into entrants, leavers and continuing companies."""

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0.0))

    sales = F.col("C_IS_Sales")
    prior_sales = F.col("sales_before")
    same_sector = lag_by_years("sector", 1) == F.col("sector")
    years_df = get_trading_years(staging).withColumn(
        "sales_before", F.when(same_sector, lag_by_years(sales, 1))
    )
    sums_df = years_df.groupBy(*SECTOR_YEAR).agg(
        sum_or_zero(F.when(prior_sales.isNull(), sales)).alias("entrant_sales"),
        sum_or_zero(prior_sales).alias("stayer_opening"),
        sum_or_zero(sales - prior_sales).alias("stayer_change"),
        sum_or_zero(sales).alias("closing_sales"),
        F.count(prior_sales).alias("stayers"),
    )
    prior_year = Window.partitionBy("sector").orderBy("year").rangeBetween(-1, -1)
    return sums_df.withColumn(
        "opening_sales", F.coalesce(F.sum("closing_sales").over(prior_year), F.lit(0.0))
    ).selectExpr(
        *SECTOR_YEAR,
        "opening_sales",
        "entrant_sales",
        "opening_sales - stayer_opening AS leaver_sales",
        "stayer_change",
        "closing_sales",
        "stayers",
    )


def compute_clipped_sector_margins(staging: DataFrame) -> DataFrame:
    """Compute the mean EBITDA margin per sector and year, with three-sigma clipping to exclude data entry errors."""
    margins_df = get_trading_years(staging, ["C_IS_EBITDA_Margin"])
    return sigma_clip(margins_df, SECTOR_YEAR, "C_IS_EBITDA_Margin").withColumnRenamed(
        "mean", "mean_margin"
    )
