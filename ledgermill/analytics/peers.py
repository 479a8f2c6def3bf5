"""Peer analysis: percentile ranks, comparable companies by sales, and business model similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.analytics.sectors import SECTOR_YEAR, get_trading_years
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.operators.joins import salted_join
from ledgermill.operators.neighbours import approx_nearest_neighbours
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.selection import top_n_per_group
from ledgermill.plans.financials import company_years
from ledgermill.workspace import checkpointed

# Features that describe a business model. Each metric is expressed as a share of sales.
PROFILE_FEATURES = {
    "purchases": "IS_Costs_Purchases",
    "services": "IS_Costs_External_Services",
    "personnel": "IS_Costs_Personnal",
    "margin": "C_IS_EBITDA",
    "working_capital": "C_BS_Working_Capital",
}


def get_latest_trading_years(staging: DataFrame, columns: list[str]) -> DataFrame:
    """Return each company's latest year with positive ``C_IS_Sales``, including the requested ``columns``."""
    trading_years = company_years(staging, columns=["C_IS_Sales", *columns]).where(
        "C_IS_Sales > 0"
    )
    return top_n_per_group(trading_years, ["SIREN"], [F.desc("year")])


def share_of_sales(column: str) -> str:
    """Build SQL for a column's ratio to sales, clipped to [-1, 1] so a data entry error cannot dominate a distance."""
    return f"greatest(-1D, least(1D, {column} / C_IS_Sales))"


def build_company_profiles(staging: DataFrame) -> DataFrame:
    """Compute each company's five profile features from its latest year with positive sales."""
    feature_exprs = (
        f"{share_of_sales(metric)} AS {name}"
        for name, metric in PROFILE_FEATURES.items()
    )
    return get_latest_trading_years(
        staging, list(PROFILE_FEATURES.values())
    ).selectExpr(*YEAR_KEY, *feature_exprs)


def find_similar_companies(staging: DataFrame, k: int = 5) -> DataFrame:
    """Find approximate nearest neighbours across all sectors. Distances are exact, but a closer match may be missed."""
    neighbours = approx_nearest_neighbours(
        build_company_profiles(staging), "SIREN", list(PROFILE_FEATURES), k
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_siren")


def compute_peer_percentiles(staging: DataFrame) -> DataFrame:
    """Compute the share of peers at or below each company-year: by sales and margin in its sector, and by sales overall.

    The three measures are unpivoted so their cumulative distributions are computed together, over distinct values
    rather than companies.
    """
    partition_keys = ["measure", "peer_group", "year"]
    unpivoted = checkpointed(
        get_trading_years(staging, ["C_IS_EBITDA_Margin"])
    ).selectExpr(
        *YEAR_KEY,
        "sector",
        "stack(3, 'sales', sector, C_IS_Sales, 'margin', sector, C_IS_EBITDA_Margin, 'market', '', C_IS_Sales)"
        " AS (measure, peer_group, value)",
    )
    value_counts = with_ordered_window(
        unpivoted.groupBy(*partition_keys, "value").count(),
        partition_keys,
        ["value"],
        cumulate=["count"],
    )
    percentiles = value_counts.selectExpr(
        *partition_keys,
        "value",
        "total_count AS peers",
        "running_count / total_count AS percentile",
    )

    def pivot_measure(measure: str, column: str, alias: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column))).alias(alias)

    return (
        salted_join(unpivoted, percentiles, [*partition_keys, "value"], "SIREN")
        .groupBy(*YEAR_KEY, "sector")
        .agg(
            pivot_measure("sales", "peers", "peers"),
            *(
                pivot_measure(measure, "percentile", f"{measure}_percentile")
                for measure in ("sales", "margin", "market")
            ),
        )
    )


def find_comparable_companies(
    staging: DataFrame, k: int = 5, levels_per_block: int = 10_000
) -> DataFrame:
    """Find the exact ``k`` nearest companies by sales in the same sector and year, breaking ties by lowest id.

    Companies with equal sales form a level. Only the first ``k + 1`` companies of a level can be selected as
    peers, and only the ``k`` levels on either side need to be searched, so one candidate list per level serves
    all its companies. Levels are split into blocks padded by ``k`` on each side, which bounds window partition size.
    """
    level_keys = [*SECTOR_YEAR, "C_IS_Sales"]
    trading_years = checkpointed(get_trading_years(staging, ["C_IS_EBITDA_Margin"]))
    peer_struct = F.expr(
        "struct(SIREN AS peer_siren, C_IS_Sales AS peer_sales, C_IS_EBITDA_Margin AS peer_margin)"
    )
    levels = (
        top_n_per_group(trading_years, level_keys, ["SIREN"], k + 1)
        .groupBy(*level_keys)
        .agg(F.collect_list(peer_struct).alias("members"))
    )

    def block_id_sql(position: str) -> str:
        return f"({position}) div {levels_per_block}"

    blocks = with_ordered_window(levels, SECTOR_YEAR, ["C_IS_Sales"]).selectExpr(
        "*",
        f"explode(sequence({block_id_sql(f'position - {k}')}, {block_id_sql(f'position + {k}')})) AS block",
    )
    neighbour_window = (
        Window.partitionBy(*SECTOR_YEAR, "block").orderBy("position").rowsBetween(-k, k)
    )
    sales_gaps_sql = "transform(nearby, peer -> struct(abs(peer.peer_sales - C_IS_Sales) AS sales_gap, peer))"
    candidates = (
        blocks.withColumn(
            "nearby", F.flatten(F.collect_list("members").over(neighbour_window))
        )
        .where(f"block = {block_id_sql('position')}")
        .selectExpr(
            *level_keys,
            f"slice(sort_array({sales_gaps_sql}), 1, {k + 1}) AS short_list",
        )
    )
    peers_sql = (
        f"slice(filter(short_list, entry -> entry.peer.peer_siren <> SIREN), 1, {k})"
    )
    return (
        salted_join(trading_years, candidates, level_keys, "SIREN")
        .selectExpr(
            *YEAR_KEY, "sector", f"posexplode({peers_sql}) AS (position, entry)"
        )
        .selectExpr(
            *YEAR_KEY,
            "position + 1 AS place",
            "sector",
            "entry.peer.peer_siren",
            "entry.peer.peer_sales",
            "entry.sales_gap",
            "entry.peer.peer_margin",
        )
    )
