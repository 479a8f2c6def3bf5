"""Individual pipeline steps, exposed as queries over a data directory.

The job fuses these steps into a few stages. Each query here uses the same operators to return the intermediate
result of one step, which helps trace the lineage of a published figure or find where a filing was dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import amounts, keys, metrics
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, YEAR_KEY
from ledgermill.functions.text import quoted
from ledgermill.operators import accounts, selection
from ledgermill.plans import financials
from ledgermill.plans.compaction import content_digest
from ledgermill.plans.trial import publish_to_new_folder
from ledgermill.sinks.parquet import append_staging
from ledgermill.sources import filings, tables
from ledgermill.sources.archives import read_entries, collapse_corrupt_zips
from ledgermill.sources.staging import read_staging
from ledgermill.workspace import new_run_path

_DOCUMENT = ["document_id"]


def _parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.parse_filings(tables.documents(spark, data_dir), _DOCUMENT)


# From the landing area to XML members


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the archives in the landing area."""
    return tables.read_archives(spark, data_dir).selectExpr(
        "file_path", "modified_at", "length(file_bytes) AS size_bytes"
    )


def delivery_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each archive's staging partition from its path; null if the path does not match the expected layout."""
    return (
        tables.read_archives(spark, data_dir)
        .select("file_path")
        .withColumns(keys.parse_delivery_period())
    )


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the XML members that pass the filename filters in each readable inner ZIP; 0 if none do."""
    entries, _ = collapse_corrupt_zips(
        read_entries(tables.read_archives(spark, data_dir)).where("member_name = ''")
    )
    return entries.where("inner_name <> '' AND holds >= 0").selectExpr(
        "file_path", "inner_name", "holds AS members"
    )


# From XML to accounts


def parse_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's parse error, or its parsed tree as JSON."""
    tree_sql = (
        "if(fault IS NULL, to_json(struct(identity, pages, lines)), NULL) AS tree"
    )
    return _parse_documents(spark, data_dir).selectExpr(*_DOCUMENT, "fault", tree_sql)


def project_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the identity columns of every structurally valid document, accepted or not."""
    return (
        _parse_documents(spark, data_dir)
        .where("fault IS NULL")
        .selectExpr(*_DOCUMENT, *accounts.identity_columns())
    )


def filter_statement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents that have a statement page and list their pages."""
    with_statement = _parse_documents(spark, data_dir).where(accounts.has_statement())
    return with_statement.selectExpr(*_DOCUMENT, "array_join(pages, ',') AS pages")


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per form line with its raw cell values."""
    return accounts.explode_raw_lines(_parse_documents(spark, data_dir), _DOCUMENT)


def cast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each form line's cells to numbers. A null marks an invalid cell that causes the filing to be rejected."""
    casts = {
        cell: F.expr(f"if({cell} IS NULL, 0D, {amounts.parse_decimal(cell)})")
        for cell in filings.CELLS
    }
    return explode_lines(spark, data_dir).withColumns(casts)


def join_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account of each well-formed document with its source form line, if any."""
    well_formed = accounts.well_formed_filings(_parse_documents(spark, data_dir))
    return accounts.map_lines_to_accounts(
        well_formed, tables.mapping(spark, data_dir), _DOCUMENT
    )


def select_mapped_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts of each well-formed document in long format."""
    return join_mapping(spark, data_dir).select(*_DOCUMENT, "account_key", "amount")


def pivot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format accounts to one column per account."""
    return accounts.pivot_mapped_lines(
        join_mapping(spark, data_dir), tables.mapping(spark, data_dir), _DOCUMENT
    )


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity and account columns of every well-formed document, before content validation."""
    well_formed = accounts.well_formed_filings(_parse_documents(spark, data_dir))
    return accounts.build_wide_accounts(
        well_formed, tables.mapping(spark, data_dir), _DOCUMENT
    )


def filter_net_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep well-formed documents whose net result is non-zero or missing."""
    net_result = accounts.net_result(tables.mapping(spark, data_dir))
    filtered = accounts.well_formed_filings(_parse_documents(spark, data_dir)).where(
        ~net_result.eqNullSafe(0)
    )
    return filtered.select(*_DOCUMENT, net_result.alias("amt_di"))


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected document, staged filing and extract line with its source table and rejection reason."""
    status = accounts.filing_status(tables.mapping(spark, data_dir))
    documents = (
        _parse_documents(spark, data_dir)
        .withColumn("reason", status)
        .where(F.col("reason") != accounts.ACCEPTED)
    )
    staged = selection.unusable_filings(tables.staging(spark, data_dir)).distinct()
    lines = tables.extract(spark, data_dir).where("status <> 'ok'")
    return (
        documents.selectExpr(
            "'filing_documents' AS table_name", "document_id AS row_id", "reason"
        )
        .union(staged.selectExpr("'staged_filings'", "filing_id", "reason"))
        .union(lines.selectExpr("'extract_lines'", "line_id", "status"))
    )


# Staging


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged filings to a new directory partitioned by delivery month and read them back."""
    path = new_run_path(spark, "staging")
    append_staging(tables.staging(spark, data_dir), path)
    return read_staging(spark, path)


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full staging table, inferring its schema from the files."""
    return read_staging(spark, tables.path(data_dir, "staged_filings"))


def drop_delivery_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the delivery time columns, which are the only difference between a redelivery and its original."""
    return tables.staging(spark, data_dir).drop(*keys.DELIVERY_COLUMNS, "delivered_at")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by content, keeping the lowest filing id."""
    contents = drop_delivery_columns(spark, data_dir)
    hashed = contents.withColumn("content", content_digest(contents))
    return selection.top_n_per_group(hashed, ["content"], ["filing_id"]).drop("content")


# Keys and amounts


def pad_company_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw company id in staging to its normalized form."""
    raw_ids = tables.staging(spark, data_dir).selectExpr("siren AS as_filed").distinct()
    return raw_ids.withColumn("SIREN", keys.normalize_company_id("as_filed"))


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar year used in each usable filing's company-year key."""
    usable = selection.usable_filings(tables.staging(spark, data_dir))
    return usable.select(
        "filing_id", CLOSING_DATE_COLUMN, keys.calendar_year().alias("year")
    ).distinct()


def fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fiscal year of each usable filing."""
    usable = selection.usable_filings(tables.staging(spark, data_dir))
    return usable.select(
        "filing_id", CLOSING_DATE_COLUMN, keys.fiscal_year().alias("fiscal_year")
    ).distinct()


def rank_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each filing by form type and entry code; lower ranks take precedence."""
    codes = tables.staging(spark, data_dir).select(
        "filing_id", "code_type_bilan", "code_motif"
    )
    return codes.distinct().withColumn("code_rank", keys.code_rank())


def zero_fill_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable extract lines with missing amounts filled with 0."""
    return financials.extract_candidates(tables.extract(spark, data_dir))


def scale_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the amounts of every staged row to whole thousands."""
    return financials.scaled_accounts(tables.staging(spark, data_dir), ["filing_id"])


def sql_safe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable staged rows with their published column names, such as ``_AS`` for ``amt_as``."""
    return financials.filing_candidates(tables.staging(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extract lines and columns, with headers normalized to account codes."""
    return tables.extract(spark, data_dir)


def cast_amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the extract to long format, keeping the values that parse as amounts."""
    extract = tables.extract(spark, data_dir)
    amount_columns = [
        quoted(amounts.published_name(key)) for key in amounts.published_keys(extract)
    ]
    unpivoted = extract.unpivot("line_id", amount_columns, "name", "amount").where(
        "amount IS NOT NULL"
    )
    return unpivoted.selectExpr("line_id", "substr(name, 2) AS account_key", "amount")


def conform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-year key and source of each usable staged row and extract line."""
    staging, extract = tables.read_both_sources(spark, data_dir)
    candidates = financials.filing_candidates(
        staging, []
    ), financials.extract_candidates(extract, [])
    return financials.union_candidates(*candidates).select(
        *YEAR_KEY, "source", "filing_id", "line_id"
    )


# Metrics


def default_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each usable extract line, compute the metrics that depend on missing accounts, which default to 0."""
    extract = tables.extract(spark, data_dir)
    available_keys = amounts.published_keys(extract)
    affected_metrics = [
        name
        for name in metrics.METRICS
        if metrics.missing_codes(available_keys, [name])
    ]
    return financials.extract_candidates(extract, affected_metrics).select(
        "line_id", *affected_metrics
    )


def earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EBIT, EBITDA and cash costs for every staged filing."""
    return financials.filing_metrics(
        tables.staging(spark, data_dir), [*metrics.EARNINGS]
    )


def liability_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the equity and liabilities of every staged filing into seven buckets."""
    return financials.filing_metrics(
        tables.staging(spark, data_dir), [*metrics.LIABILITY_BUCKETS]
    )


def minimum_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum cash (four weeks of cash costs) and capital employed including it for every staged filing."""
    return financials.filing_metrics(
        tables.staging(spark, data_dir),
        ["BS_Minimum_Cash", "C_BS_Capital_Employed_Adj"],
    )


def ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven ratios for every company-year in the filings."""
    return financials.company_years(
        tables.staging(spark, data_dir), columns=metrics.RATIOS
    )


# One row per company and year


def top_sales_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing date and filing selected for each company-year in the filings."""
    selected = financials.select_company_year_records(
        tables.staging(spark, data_dir), columns=["C_IS_Sales"]
    )
    return selected.select(*YEAR_KEY, CLOSING_DATE_COLUMN, "filing_id", "C_IS_Sales")


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the company-years of both sources on their common columns."""
    return financials.company_years_by_source(
        *tables.read_both_sources(spark, data_dir)
    )


def source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing or extract line that takes precedence for each company-year in the merged table."""
    selected = financials.select_company_year_records(
        *tables.read_both_sources(spark, data_dir), columns=["C_IS_Sales"]
    )
    return selected.select(*YEAR_KEY, "source", "filing_id", "line_id", "C_IS_Sales")


def sort_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full table from the filings in output sort order, without writing it."""
    return financials.full_table(tables.staging(spark, data_dir))


def write_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged table with all its columns and read it back."""
    return publish_to_new_folder(spark, *tables.read_both_sources(spark, data_dir))
