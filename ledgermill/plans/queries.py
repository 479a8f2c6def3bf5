"""Query entry points that run the jobs against a data folder (see ``sources.tables``).

Queries that publish write all columns to a new folder under ``spark.checkpoint.dir``, then read back and return
the summary columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions import metrics
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    DELIVERY_COLUMNS,
    ORIGIN_COLUMNS,
    YEAR_KEY,
)
from ledgermill.operators.accounts import (
    accepted_filings,
    explode_numeric_lines,
    build_wide_accounts,
)
from ledgermill.plans import cleaning, job, recovery
from ledgermill.plans.compaction import compact
from ledgermill.plans.financials import best_filing_report, filing_metrics, full_table
from ledgermill.plans.ingest import (
    parse_and_validate,
    quarantine,
    read_quarantine,
    select_rejects,
)
from ledgermill.plans.replay import replay_report
from ledgermill.plans.trial import job_settings, publish_to_new_folder
from ledgermill.sinks.bulk_csv import read_bulk_csv, write_bulk_csv
from ledgermill.sinks.parquet import replace_table
from ledgermill.sources import tables
from ledgermill.sources.filings import parse_filings
from ledgermill.sources.mapping import validate_mapping
from ledgermill.sources.staging import read_staging
from ledgermill.workspace import new_run_path

_KEY = (*YEAR_KEY, "source")
_FILING = (CLOSING_DATE_COLUMN, "code_type_bilan", "code_motif")
_MAIN_AMOUNTS = ("amt_co", "amt_1a", "amt_di", "amt_ee", "amt_fl", "amt_hj")
_FIGURES = (
    "C_IS_Sales",
    "C_IS_EBIT",
    "C_IS_EBITDA",
    "BS_Actif",
    "BS_Assets_Intangible",
)
_HEALTH = (
    "Check_Total_Assets",
    "Check_Total_L_E",
    "C_BS_Net_Debt",
    "C_IS_EBITDA_Margin",
    "C_BS_Adj_ROCE",
)

FILING_HEADLINES = (
    *_KEY,
    *_FILING,
    "denomination",
    "_1A",
    "_DI",
    "C_IS_Sales",
    "C_IS_EBITDA",
    *_HEALTH,
)
MERGED_HEADLINES = (*_KEY, "_AS", "_CO", "_DI", *_FIGURES, *_HEALTH)


def ingest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every accepted filing in the delivery archives, with its origin and delivery month."""
    staging = job.ingest_deliveries(spark, job_settings(spark, data_dir))
    return staging.select(
        *ORIGIN_COLUMNS,
        "siren",
        *_FILING,
        "denomination",
        *_MAIN_AMOUNTS,
        *DELIVERY_COLUMNS,
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archive and document rejected during ingestion, with the reject reason."""
    validated = parse_and_validate(
        tables.read_archives(spark, data_dir), tables.mapping(spark, data_dir)
    )
    path = new_run_path(spark, "quarantine")
    quarantine(select_rejects(validated.rows), path)
    return read_quarantine(spark, path)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries, repair and retry the rejects, and report the outcome of each retry."""
    settings = job_settings(spark, data_dir)
    job.ingest_deliveries(spark, settings)
    replays = job.replay_rejects(spark, settings)
    return replay_report(
        replays, read_staging(spark, settings.staging_path, ("FL", "DI", "EE"))
    )


def recover_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing company-years from prior-year figures in later filings and write them to a separate table."""
    sources = (tables.documents(spark, data_dir), tables.read_archives(spark, data_dir))
    prior_year = recovery.extract_prior_year_accounts(
        *sources, tables.mapping(spark, data_dir)
    )
    delivered = recovery.delivered_years(*tables.read_both_sources(spark, data_dir))
    table = replace_table(
        recovery.recover_missing_years(prior_year, delivered),
        new_run_path(spark, "recovered-years"),
    )
    metric_cols = (
        "_DI",
        *_FIGURES[:3],
        "BS_Equity",
        "BS_Debt",
        "BS_Passif",
        "C_IS_EBITDA_Margin",
    )
    return table.select(
        *YEAR_KEY, CLOSING_DATE_COLUMN, "witness_closing", "origin", *metric_cols
    )


def archives_to_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job end to end on one source: ingest the archives into a new staging table, then publish."""
    return job.run(spark, job_settings(spark, data_dir)).table.select(*FILING_HEADLINES)


def company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top-ranked staged filing per company and year, with amounts in thousands and all metrics."""
    return publish_to_new_folder(spark, tables.staging(spark, data_dir), None).select(
        *FILING_HEADLINES
    )


def cleaned_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged table with incorrect IDs and units repaired, and flag the affected rows."""
    cleaned = cleaning.clean_sources(*tables.read_both_sources(spark, data_dir))
    folder = new_run_path(spark, "cleaned")
    release = cleaning.publish_cleaned(
        cleaned, f"{folder}/financials", f"{folder}/records"
    )
    metric_cols = (
        "_DI",
        "C_IS_Sales",
        "C_IS_EBITDA",
        "BS_Passif",
        "C_BS_Net_Debt",
        "C_IS_EBITDA_Margin",
        "C_BS_Adj_ROCE",
    )
    return release.traced(metric_cols)


def load_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the code mapping and return the target staging column for each of its rows."""
    return validate_mapping(tables.read(spark, data_dir, "code_mapping"))


def extract_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per company and year from the extract alone, with all metrics."""
    table = publish_to_new_folder(spark, None, tables.extract(spark, data_dir))
    return table.select(*_KEY, "_CO", "_DI", "_YP", *_FIGURES, *_HEALTH)


def export_bulk_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the company-year table as CSV for a SQL bulk load, and read the files back."""
    table = full_table(tables.staging(spark, data_dir))
    path = new_run_path(spark, "export")
    write_bulk_csv(table, path)
    text_cols = ("denomination", "adresse", "code_postal")
    metric_cols = (
        "_DI",
        "C_IS_Sales",
        "C_IS_EBITDA",
        "C_BS_Net_Debt",
        "C_IS_EBITDA_Margin",
        "C_IS_NOPAT",
        "C_BS_Adj_ROCE",
    )
    return read_bulk_csv(spark, path, table.schema).select(
        *_KEY, *_FILING, *text_cols, *metric_cols
    )


def list_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all form lines of the standalone XML filings with numeric cells, including unmapped lines and annexes."""
    return explode_numeric_lines(
        parse_filings(tables.documents(spark, data_dir), ["document_id"]),
        ["document_id"],
    )


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide row of identity fields and account amounts per accepted standalone XML filing."""
    mapping = tables.mapping(spark, data_dir)
    filings = accepted_filings(
        parse_filings(tables.documents(spark, data_dir), ["document_id"]), mapping
    )
    table = replace_table(
        build_wide_accounts(filings, mapping, ["document_id"]),
        new_run_path(spark, "accounts"),
    )
    identity_cols = (
        "date_cloture_precedente",
        "code_activite",
        "denomination",
        "adresse",
        "code_postal",
    )
    return table.select(
        "document_id", "siren", *_FILING, *identity_cols, *_MAIN_AMOUNTS
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as typed columns named by account code, flagging invalid lines."""
    table = replace_table(
        tables.extract(spark, data_dir), new_run_path(spark, "extract")
    )
    amount_cols = ("_AB", "_AS", "_CO", "_DI", "_EE", "_FL", "_FR", "_GF", "_HJ", "_YP")
    return table.select(
        "line_id", "status", *YEAR_KEY, "company_name", "postcode", *amount_cols
    )


def best_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authoritative filing for each company and closing date."""
    return best_filing_report(tables.staging(spark, data_dir))


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite staging without exact duplicates and list the retained rows."""
    return compact(tables.staging(spark, data_dir), new_run_path(spark, "staging"))


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, cost groups, EBIT, EBITDA and cash costs for each staged filing."""
    return filing_metrics(
        tables.staging(spark, data_dir), [*metrics.INCOME_STATEMENT, *metrics.EARNINGS]
    )


def asset_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net value of ten asset buckets for each staged filing."""
    return filing_metrics(tables.staging(spark, data_dir), [*metrics.ASSET_BUCKETS])


def balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity, liabilities, both recalculated totals and the three residuals for each staged filing."""
    return filing_metrics(
        tables.staging(spark, data_dir),
        [*metrics.LIABILITY_BUCKETS, *metrics.BALANCE_CHECKS],
    )


def capital_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed assets, working capital, net debt, minimum cash and capital employed for each staged filing."""
    return filing_metrics(tables.staging(spark, data_dir), [*metrics.CAPITAL_STRUCTURE])


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit after tax, margins, return on capital, turnover and leverage for each staged filing."""
    return filing_metrics(tables.staging(spark, data_dir), [*metrics.RETURNS])
