"""Recover company-years missing from every source, using the prior-year figures in the following year's filing.

The forms report prior-year equity, liabilities and income statement figures. For assets they report only net values,
which map to no account. Recovered rows are therefore supplementary and never part of the published table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.amounts import staged_keys, staged_name
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, YEAR_KEY, parse_closing_date
from ledgermill.functions.metrics import Assumptions
from ledgermill.functions.text import quoted
from ledgermill.operators.accounts import (
    ACCEPTED,
    accepted_filings,
    build_wide_accounts,
)
from ledgermill.operators.selection import has_valid_key
from ledgermill.plans.changes import rivals, years_of
from ledgermill.plans.financials import full_table
from ledgermill.plans.ingest import parse_and_validate
from ledgermill.sources.filings import parse_filings
from ledgermill.sources.mapping import CodeMapping
from ledgermill.workspace import checkpointed, stored

RECOVERED = "recovered"

_PREVIOUS_CLOSING = "date_cloture_precedente"
# Prior-year cell by first letter of the account code: equity and liabilities (D, E), income statement (F, G).
_PRIOR_YEAR_CELLS = {"D": 2, "E": 2, "F": 4, "G": 4}


def prior_year_mapping(mapping: CodeMapping) -> CodeMapping:
    """Restrict the mapping to accounts that report a prior-year figure, and map each to its prior-year cell."""
    accounts = (
        account for account in mapping.accounts if account.key[0] in _PRIOR_YEAR_CELLS
    )
    return replace(
        mapping,
        accounts=tuple(
            acct._replace(cell=_PRIOR_YEAR_CELLS[acct.key[0]]) for acct in accounts
        ),
    )


def extract_prior_year_accounts(
    documents: DataFrame, archives: DataFrame, mapping: CodeMapping
) -> DataFrame:
    """Return the prior-year amounts of accepted filings with valid keys, from standalone documents and archives.

    A document's ID is used as its ``filing_id``, so documents take precedence in ties. Each XML text is parsed once,
    and the result is materialized.
    """

    def build_prior_year_accounts(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
        return build_wide_accounts(parsed, prior_year_mapping(mapping), keep)

    accepted = accepted_filings(parse_filings(documents, ["document_id"]), mapping)
    document_rows = build_prior_year_accounts(
        accepted, ["document_id AS filing_id", "'document' AS origin"]
    )
    members = parse_and_validate(
        archives, mapping, build_prior_year_accounts
    ).rows.where(F.col("status") == ACCEPTED)
    archive_rows = members.drop("status", "delivered_at").withColumn(
        "origin", F.lit("archive")
    )
    return stored(
        document_rows.unionByName(archive_rows, allowMissingColumns=True), "witnesses"
    ).where(has_valid_key())


def delivered_years(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the company-year keys of the merged table without ranking any rows. Keys may be duplicated."""
    return years_of(staging).union(
        extract.where(F.col("status") == "ok").select(*YEAR_KEY)
    )


def recover_missing_years(
    filings: DataFrame,
    delivered_keys: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Infer company-years missing from both ``delivered_keys`` and ``filings``, using prior-year figures.

    ``filings`` is the output of :func:`extract_prior_year_accounts`. Each row implies a filing for its previous
    closing date, provided that date is valid and earlier than its own, and at least one amount is non-zero.
    Inferred filings are ranked and deduplicated like regular ones.

    The result has the identity fields, the prior-year accounts and the metrics, with all other accounts treated as 0.
    ``witness_closing`` is the source filing's closing date, and ``origin`` is either ``document`` or ``archive``.
    """
    amounts = F.array(
        *(F.col(quoted(staged_name(key))) for key in staged_keys(filings))
    )
    has_prior_year = (
        parse_closing_date(_PREVIOUS_CLOSING) < parse_closing_date()
    ) & F.exists(amounts, lambda amount: amount != 0)
    shifted_dates = {
        "witness_closing": F.col(CLOSING_DATE_COLUMN),
        CLOSING_DATE_COLUMN: F.col(_PREVIOUS_CLOSING),
    }
    inferred = filings.where(has_prior_year).withColumns(shifted_dates)
    existing_keys = delivered_keys.select(*YEAR_KEY).union(years_of(filings)).distinct()
    missing_keys = checkpointed(
        years_of(inferred).join(existing_keys.hint("merge"), YEAR_KEY, "left_anti")
    )
    # Most inferred years already exist, so filter out their wide rows before any shuffle.
    table = full_table(rivals(inferred, missing_keys), None, assumptions)
    recovered = table.join(
        missing_keys.hint("merge"), YEAR_KEY, "left_semi"
    ).selectExpr(*map(quoted, table.columns))
    return recovered.withColumn("source", F.lit(RECOVERED))
