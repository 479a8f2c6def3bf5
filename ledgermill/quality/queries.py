"""Query entry points that run the data quality reports on a data directory (see ``sources.tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.quality import (
    company_ids,
    deliveries,
    documents,
    filings,
    keying,
    reconciliation,
    sketches,
)
from ledgermill.sinks.parquet import replace_table
from ledgermill.sources import tables
from ledgermill.workspace import new_run_path


def delivery_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its delivery month, size, first copy and checksum result."""
    return deliveries.delivery_inventory(tables.read_landing(spark, data_dir))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per XML member of the nested delivery archives."""
    return deliveries.member_inventory(tables.read_archives(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of weekdays with no delivery in staging."""
    return deliveries.delivery_gaps(tables.staging(spark, data_dir))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between closing date and first delivery, by closing year."""
    return deliveries.filing_delays(tables.staging(spark, data_dir))


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each standalone XML filing and report the rejection reason, if any."""
    return documents.validate_filings(
        tables.documents(spark, data_dir), tables.mapping(spark, data_dir)
    )


def identity_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the identity fields present in each delivery year to track schema drift."""
    return documents.identity_field_drift(tables.documents(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populated cells that are unmapped, and mapped cells that are never populated."""
    return documents.mapping_coverage(
        tables.documents(spark, data_dir), tables.read(spark, data_dir, "code_mapping")
    )


def asset_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset lines whose stated net amount does not equal gross minus write-downs."""
    return documents.asset_line_checks(tables.documents(spark, data_dir))


def comparative_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prior-year sales stated in each XML filing with the sales filed for that period."""
    return documents.comparative_restatements(
        tables.documents(spark, data_dir),
        tables.mapping(spark, data_dir),
        tables.staging(spark, data_dir),
    )


def filing_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged filing's selection outcome and the filing that superseded it, if any."""
    return filings.filing_outcomes(tables.staging(spark, data_dir))


def best_filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each filing was authoritative."""
    return filings.best_filing_history(tables.staging(spark, data_dir))


def filing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that changed between consecutive filings for the same period."""
    return filings.filing_corrections(tables.staging(spark, data_dir))


def copied_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical accounts filed under different company ids."""
    return filings.copied_accounts(tables.staging(spark, data_dir))


def unit_error_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that were probably entered in the wrong unit."""
    return filings.unit_error_suspects(tables.staging(spark, data_dir))


def period_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose stated previous closing date indicates a missing or overlapping period."""
    return filings.period_chain_breaks(tables.staging(spark, data_dir))


def invalid_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids that are malformed, mistyped or establishment ids, and suggest corrections."""
    return company_ids.invalid_company_ids(tables.staging(spark, data_dir))


def reassign_agent_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the client company for each filing that an agent submitted under its own id."""
    staging, extract = tables.read_both_sources(spark, data_dir)
    return company_ids.reassign_agent_filings(
        staging, extract, company_ids.find_filing_agents(staging)
    )


def locate_keying_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with unbalanced totals and the single mistyped amount that would explain each."""
    return keying.locate_keying_errors(tables.staging(spark, data_dir))


def extract_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract rows that appear to be in currency units instead of thousands, inflating the merged table."""
    return reconciliation.extract_unit_errors(
        *tables.read_both_sources(spark, data_dir)
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both versions of each company-year present in both the filings and the extract."""
    return reconciliation.source_conflicts(*tables.read_both_sources(spark, data_dir))


def conflict_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the sorted conflict report."""
    return reconciliation.conflict_preview(*tables.read_both_sources(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overlap and agreement between the two sources by year."""
    return reconciliation.source_reconciliation(
        *tables.read_both_sources(spark, data_dir)
    )


def missing_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources have each account, how often it is populated, and whether the merge keeps it."""
    return reconciliation.missing_code_report(
        *tables.read_both_sources(spark, data_dir)
    )


def match_unkeyed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company for each extract line with no company id."""
    return reconciliation.match_unkeyed_extract(
        *tables.read_both_sources(spark, data_dir)
    )


def missing_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each company's filing history and count the missing years that the extract covers."""
    return reconciliation.missing_year_gaps(*tables.read_both_sources(spark, data_dir))


def balance_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published balance sheets that fail the accounting checks, by source and year."""
    return reconciliation.balance_quality_report(
        *tables.read_both_sources(spark, data_dir)
    )


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per delivery month, then estimate monthly and cumulative distinct company counts."""
    monthly_sketches = sketches.monthly_company_sketches(
        tables.staging(spark, data_dir)
    )
    return sketches.estimate_company_counts(
        replace_table(monthly_sketches, new_run_path(spark, "company-sketches"))
    )


def approx_account_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for each account and closing year."""
    return sketches.account_quantiles(tables.staging(spark, data_dir))


def approx_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which company ids account for at least 0.1% of filings."""
    return sketches.heavy_filers(tables.staging(spark, data_dir))
