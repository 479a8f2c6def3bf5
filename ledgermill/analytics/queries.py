"""Company and sector analysis queries over a data directory (see ``sources.tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analytics import companies, identity, peers, screening, sectors
from ledgermill.sources import tables


def fiscal_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company financials by fiscal year, assigning January to June closings to the previous year."""
    return companies.compute_fiscal_year_financials(tables.staging(spark, data_dir))


def calendarized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of short, long and off-calendar periods, prorated to calendar years."""
    return companies.calendarize_sales(tables.staging(spark, data_dir))


def latest_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest known name, activity, postcode and sales."""
    return companies.get_latest_company_profile(tables.staging(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales growth and trailing margin per company-year, using both staging and the extract."""
    return companies.compute_sales_growth(*tables.read_both_sources(spark, data_dir))


def free_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investment and free cash flow derived from the balance sheets of consecutive years."""
    return companies.compute_free_cash_flow(tables.staging(spark, data_dir))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive loss years with their closing equity."""
    return companies.find_loss_streaks(tables.staging(spark, data_dir))


def size_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-year transition counts between company size classes."""
    return companies.count_size_transitions(*tables.read_both_sources(spark, data_dir))


def acquisition_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked acquisition leads: consistently profitable mid-sized companies with modest debt."""
    return screening.screen_acquisition_targets(tables.staging(spark, data_dir))


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads the screen would have selected at each past year end, with their outcomes."""
    return screening.backtest_screen(tables.staging(spark, data_dir))


def comparable_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five closest peers by sales in the same sector and year."""
    return peers.find_comparable_companies(tables.staging(spark, data_dir))


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company-year's sales and margin percentiles among its peers."""
    return peers.compute_peer_percentiles(tables.staging(spark, data_dir))


def approx_similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five approximate nearest neighbours by cost structure, margin and working capital."""
    return peers.find_similar_companies(tables.staging(spark, data_dir))


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by sales per sector and year."""
    return sectors.find_sector_leaders(tables.staging(spark, data_dir))


def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles of the financial ratios per sector and year."""
    return sectors.compute_sector_benchmarks(tables.staging(spark, data_dir))


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration metrics per sector and year."""
    return sectors.compute_sector_concentration(tables.staging(spark, data_dir))


def sector_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals by sector and region, with all subtotals."""
    return sectors.compute_sector_region_totals(tables.staging(spark, data_dir))


def sector_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's year-over-year sales change, split by entering, exiting and continuing companies."""
    return sectors.compute_sector_sales_bridge(tables.staging(spark, data_dir))


def clipped_sector_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean margin per sector and year, excluding outliers."""
    return sectors.compute_clipped_sector_margins(tables.staging(spark, data_dir))


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of company ids that filed under the same name and address."""
    return identity.cluster_company_identities(tables.staging(spark, data_dir))
