"""Build one row per company and year from staging and the extract.

Each source is first normalized to a common *candidate* schema: a padded id, a year, a source tag and
zero-filled amounts in thousands. Candidates are then ranked and deduplicated by closing date and by year.

Every table can be limited to a subset of ``columns``. Only the accounts they depend on are then read, and
metrics are computed before the shuffles, which carry a few numeric columns instead of a hundred. For
the full table the order is reversed: metrics are computed last, on the selected records only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.amounts import (
    finite_or_null,
    finite_or_zero,
    round_to_thousands,
    published_keys,
    published_name,
    select_amounts,
    staged_keys,
    staged_name,
)
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    ENTRY_CODES,
    FORM_TYPES,
    PERIOD_KEY,
    YEAR_KEY,
    calendar_year,
    known_code_or_null,
)
from ledgermill.functions.metrics import (
    METRICS,
    Assumptions,
    get_required_account_codes,
    with_metrics,
)
from ledgermill.functions.text import quoted
from ledgermill.operators.selection import (
    EXTRACT,
    FILING,
    best_per_closing,
    select_best_per_year,
    get_identity_columns,
    lineage,
    usable_filings,
)


def _detail_columns(staging: DataFrame) -> list[str]:
    return [
        name for name in get_identity_columns(staging) if name not in ("siren", "SIREN")
    ]


def _known_codes() -> dict[str, Column]:
    return {
        "code_type_bilan": known_code_or_null("code_type_bilan", FORM_TYPES),
        "code_motif": known_code_or_null("code_motif", ENTRY_CODES),
    }


def _wanted(account_codes: list[str], columns: Sequence[str] | None) -> list[str]:
    required_codes = (
        account_codes if columns is None else get_required_account_codes(columns)
    )
    return [code for code in account_codes if code in required_codes]


def _prune_columns(
    candidates: DataFrame,
    columns: Sequence[str] | None,
    ranking_columns: list[str],
    assumptions: Assumptions,
) -> DataFrame:
    """Select ``columns`` plus those needed for record selection, or all columns if ``columns`` is None."""
    if "_FL" not in candidates.columns:
        candidates = candidates.withColumn("_FL", F.lit(0.0))
    if columns is None:
        return candidates
    output_columns = dict.fromkeys(
        [*YEAR_KEY, "source", "_FL", *ranking_columns, *lineage(candidates), *columns]
    )
    return with_metrics(
        candidates, [name for name in columns if name in METRICS], assumptions
    ).selectExpr(*output_columns)


def scaled_accounts(
    staging: DataFrame, keep: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the ``keep`` columns and the accounts in thousands, limited to those ``columns`` requires if given."""
    account_codes = _wanted(staged_keys(staging), columns)
    return select_amounts(
        staging,
        keep,
        {
            published_name(code): round_to_thousands(staged_name(code))
            for code in account_codes
        },
    )


def filing_metrics(
    staging: DataFrame, metrics: Sequence[str], assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute the given metrics for every staged filing, usable or not, dropping duplicate rows."""
    accounts = scaled_accounts(staging, ["filing_id"], metrics)
    return (
        with_metrics(accounts, metrics, assumptions)
        .selectExpr("filing_id", *metrics)
        .distinct()
    )


def select_best_filings(
    staging: DataFrame, account_codes: Sequence[str], detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the best filing per company and closing date, with the given accounts as filed (null if not finite)."""
    amount_exprs = [
        f"{finite_or_null(staged_name(code))} AS {quoted(staged_name(code))}"
        for code in account_codes
    ]
    filings = usable_filings(staging).selectExpr(
        *PERIOD_KEY, *lineage(staging), "code_rank", *detail_columns, *amount_exprs
    )
    return best_per_closing(filings).drop("code_rank")


def best_filing_report(
    staging: DataFrame, account_codes: Sequence[str] = ("FL", "DI", "EE")
) -> DataFrame:
    """Return the best filing per company and closing date, with its codes and the number of ``candidates``."""
    amount_columns = [staged_name(code) for code in account_codes]
    report_columns = ["filing_id", *_known_codes(), *amount_columns]
    filings = usable_filings(staging).withColumns(
        _known_codes() | {name: F.expr(finite_or_null(name)) for name in amount_columns}
    )
    periods = (
        filings.select(*PERIOD_KEY, "code_rank", *report_columns)
        .distinct()
        .groupBy(*PERIOD_KEY)
    )
    best_filings = periods.agg(
        F.min(F.struct("code_rank", *report_columns)).alias("winner"),
        F.count("*").alias("candidates"),
    )
    return best_filings.select("*", "winner.*").select(
        *PERIOD_KEY, "filing_id", *_known_codes(), "candidates", *amount_columns
    )


def filing_candidates(
    staging: DataFrame,
    columns: Sequence[str] | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Convert usable staged rows to candidates. This is stateless, so it also accepts a streaming DataFrame."""
    passthrough_columns = [
        "SIREN",
        *map(quoted, _detail_columns(staging)),
        "code_rank",
        *lineage(staging),
    ]
    candidates = scaled_accounts(
        usable_filings(staging),
        passthrough_columns,
        None if columns is None else ["_FL", *columns],
    )
    candidates = candidates.withColumns(
        _known_codes() | {"year": calendar_year(), "source": F.lit(FILING)}
    )
    return _prune_columns(
        candidates, columns, [CLOSING_DATE_COLUMN, "code_rank"], assumptions
    )


def extract_candidates(
    extract: DataFrame,
    columns: Sequence[str] | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Convert usable extract lines to candidates. Their amounts are already in thousands."""
    account_codes = _wanted(
        published_keys(extract), None if columns is None else ["_FL", *columns]
    )
    amount_exprs = {
        name: finite_or_zero(name) for name in map(published_name, account_codes)
    }
    base_columns = [*YEAR_KEY, f"'{EXTRACT}' AS source", "line_id"]
    return _prune_columns(
        select_amounts(
            extract.where(F.col("status") == "ok"), base_columns, amount_exprs
        ),
        columns,
        [],
        assumptions,
    )


def union_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the candidates of two sources, filling accounts missing from either source with 0."""

    def add_missing_accounts(df: DataFrame, other: DataFrame) -> DataFrame:
        missing_codes = sorted(set(published_keys(other)) - set(published_keys(df)))
        return df.selectExpr(
            "*", *(f"0D AS {quoted(published_name(code))}" for code in missing_codes)
        )

    return add_missing_accounts(left, right).unionByName(
        add_missing_accounts(right, left), allowMissingColumns=True
    )


def published_columns(
    staging: DataFrame | None, extract: DataFrame | None = None
) -> list[str]:
    """Return the full table's columns in order. With both sources, only their shared columns are included."""
    source_columns = []
    if staging is not None:
        source_columns.append(
            [*_detail_columns(staging), *map(published_name, staged_keys(staging))]
        )
    if extract is not None:
        source_columns.append(
            [published_name(code) for code in published_keys(extract)]
        )
    return [
        "SIREN",
        *(name for name in source_columns[0] if name in source_columns[-1]),
        *METRICS,
        "year",
        "source",
    ]


def _shortlist_candidates(
    staging: DataFrame | None,
    extract: DataFrame | None,
    columns: Sequence[str] | None,
    assumptions: Assumptions,
) -> DataFrame:
    """Return at most one filing per closing date and one extract line for each company and year."""
    if staging is None:
        return select_best_per_year(extract_candidates(extract, columns, assumptions))
    best_filings = best_per_closing(filing_candidates(staging, columns, assumptions))
    return (
        best_filings
        if extract is None
        else union_candidates(
            best_filings, _shortlist_candidates(None, extract, columns, assumptions)
        )
    )


def select_company_year_records(
    staging: DataFrame | None,
    extract: DataFrame | None = None,
    *,
    columns: Sequence[str],
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return the key, source, lineage and requested columns of each company-year from one or both sources.

    A company's shortlist is bounded by the number of calendar days, so it is safe to partition by company. Windows
    and aggregates over a company's years then need no further shuffle.
    """
    return select_best_per_year(
        _shortlist_candidates(staging, extract, columns, assumptions).repartition(
            "SIREN"
        )
    )


def company_years(
    staging: DataFrame | None,
    extract: DataFrame | None = None,
    *,
    columns: Sequence[str],
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return the base table for analysis: ``SIREN``, ``year`` as an integer, and the requested columns."""
    selected_records = select_company_year_records(
        staging, extract, columns=columns, assumptions=assumptions
    )
    return selected_records.selectExpr(
        "SIREN", "try_cast(year AS INT) AS year", *columns
    )


def company_years_by_source(
    staging: DataFrame, extract: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Return one row per source and company-year, unordered, with the columns shared by both sources."""
    best_filings = select_best_per_year(
        _shortlist_candidates(staging, None, None, assumptions)
    )
    selected_records = union_candidates(
        best_filings, _shortlist_candidates(None, extract, None, assumptions)
    )
    return to_published_schema(
        selected_records, published_columns(staging, extract), assumptions
    )


def sorted_company_year_records(
    staging: DataFrame | None, extract: DataFrame | None = None
) -> DataFrame:
    """Return the best record per company-year with its accounts and lineage, ascending by ``SIREN`` and ``year``.

    A company-year's shortlist is bounded by the days in a year, so range partitioning is safe. That single
    shuffle serves both the per-year selection and the output ordering.
    """
    candidates = _shortlist_candidates(
        staging, extract, None, Assumptions()
    ).repartitionByRange(*YEAR_KEY)
    return select_best_per_year(candidates).sortWithinPartitions(*YEAR_KEY)


def to_published_schema(
    selected_records: DataFrame,
    columns: Sequence[str],
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Add the metrics and select the published ``columns``, preserving row order."""
    return with_metrics(selected_records, assumptions=assumptions).selectExpr(
        *map(quoted, columns)
    )


def full_table(
    staging: DataFrame | None,
    extract: DataFrame | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Build the table to publish, with every column, ascending by ``SIREN`` and ``year``."""
    return to_published_schema(
        sorted_company_year_records(staging, extract),
        published_columns(staging, extract),
        assumptions,
    )
