"""Compute a yearly sales index per sector, controlling for changes in which companies file.

Log sales are modelled with company and year fixed effects, fitted by least squares. Demeaning within each
company removes the company effects and leaves one normal equation per year. Spark aggregates these
equations over all companies, so only one years-by-years linear system per sector has to be solved directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.analytics.sectors import SECTOR_YEAR, get_trading_years
from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _solve_sales_index(terms: pa.Table) -> pa.Table:
    years, row_indices = np.unique(terms["year"].to_numpy(), return_inverse=True)
    column_indices = np.searchsorted(years, terms["other_year"].to_numpy())
    overlap = np.zeros((len(years), len(years)))
    overlap[row_indices, column_indices] = terms["overlap"].to_numpy()
    diagonal = terms.filter(row_indices == column_indices).sort_by("year")

    connected = np.arange(len(years)) == 0
    while not np.array_equal(connected, reachable := overlap[connected].any(axis=0)):
        connected = reachable
    unknowns = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(diagonal["companies"].to_numpy()) - overlap
    year_effects = np.zeros(len(years))
    year_effects[unknowns] = np.linalg.solve(
        normal_matrix[np.ix_(unknowns, unknowns)],
        diagonal["excess"].to_numpy()[unknowns],
    )
    sales_index = pa.array(100 * np.exp(year_effects), mask=~connected)
    return diagonal.select([*SECTOR_YEAR, "companies"]).append_column(
        "sales_index", sales_index
    )


def like_for_like_index(staging: DataFrame) -> DataFrame:
    """Compute ``sales_index``: 100 in a sector's first year, and null for years not linked to it by shared companies."""
    company_window = Window.partitionBy("SIREN", "sector")
    log_sales = F.log("C_IS_Sales")
    demeaned = get_trading_years(staging).select(
        *SECTOR_YEAR,
        (log_sales - F.avg(log_sales).over(company_window)).alias("excess"),
        F.sort_array(F.collect_list("year").over(company_window)).alias("years_filed"),
    )
    # Companies with the same filing years have the same coefficients, so pre-aggregate before exploding year pairs.
    filing_patterns = demeaned.groupBy(*SECTOR_YEAR, "years_filed").agg(
        F.count("*").alias("companies"), F.sum("excess").alias("excess")
    )
    terms = (
        filing_patterns.withColumn("other_year", F.explode("years_filed"))
        .groupBy(*SECTOR_YEAR, "other_year")
        .agg(
            F.sum(F.col("companies") / F.size("years_filed")).alias("overlap"),
            F.sum("companies").alias("companies"),
            F.sum("excess").alias("excess"),
        )
    )
    return terms.groupBy("sector").applyInArrow(
        _solve_sales_index,
        "sector string, year int, companies bigint, sales_index double",
    )
