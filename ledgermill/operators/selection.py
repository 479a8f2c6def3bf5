"""Filter filings to those with valid keys and deduplicate them by closing date and by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.amounts import STAGED_PREFIX
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    DELIVERY_COLUMNS,
    ORIGIN_COLUMNS,
    PERIOD_KEY,
    YEAR_KEY,
    parse_closing_date,
    code_rank,
    normalize_company_id,
)

FILING = "filing"
EXTRACT = "extract"

# Columns that identify a row's source, in tie-breaking order.
LINEAGE_COLUMNS = ("filing_id", *ORIGIN_COLUMNS, "line_id")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark plans this as a window group limit on both sides of the shuffle, so even a heavily skewed key
    shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") <= n).drop("_place")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Only the key is compared, so rows that share it are assumed to be identical."""
    return top_n_per_group(df, [key], [key])


def lineage(df: DataFrame) -> list[str]:
    """Return the lineage columns present in ``df``."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


def get_identity_columns(staging: DataFrame) -> list[str]:
    """Return the identity columns of staging: everything except amounts and metadata such as lineage and delivery."""
    metadata_cols = {*LINEAGE_COLUMNS, *DELIVERY_COLUMNS, "delivered_at", "code_rank"}
    return [
        name
        for name in staging.columns
        if name not in metadata_cols and not name.startswith(STAGED_PREFIX)
    ]


def read_order(df: DataFrame) -> list[Column]:
    """Return sort expressions for ingestion order: numbered filings first, then archive members by origin."""
    return [F.asc_nulls_last(name) for name in lineage(df)]


def read_order_key(df: DataFrame) -> Column:
    """Return :func:`read_order` as a single sortable struct, for use in aggregations."""
    return F.struct(
        *(field for name in lineage(df) for field in (F.isnull(name), F.col(name)))
    )


def has_valid_key() -> Column:
    """Check whether a staged row has a valid company ID and closing date."""
    return normalize_company_id("siren").isNotNull() & parse_closing_date().isNotNull()


def usable_filings(staging: DataFrame) -> DataFrame:
    """Return staged rows with a valid key, replacing ``siren`` with the padded ``SIREN`` and adding ``code_rank``.

    Input that is already in this form is returned unchanged to preserve its bucketing.
    """
    if "code_rank" in staging.columns:
        return staging
    valid_df = staging.where(has_valid_key()).withColumns(
        {"siren": normalize_company_id("siren"), "code_rank": code_rank()}
    )
    return valid_df.withColumnRenamed("siren", "SIREN")


def unusable_filings(staging: DataFrame) -> DataFrame:
    """Return the lineage and key columns of every staged row with an invalid key."""
    return staging.where(~has_valid_key()).select(
        *lineage(staging),
        "siren",
        CLOSING_DATE_COLUMN,
        F.lit("bad_key").alias("reason"),
    )


def best_per_closing(filings: DataFrame) -> DataFrame:
    """Keep the usable filing with the best ``code_rank`` per company and closing date, breaking ties by read order."""
    return top_n_per_group(filings, PERIOD_KEY, ["code_rank", *read_order(filings)])


def year_precedence_order(candidates: DataFrame) -> list[Column]:
    """Return the sort order within a year: extract rows before filings, then highest sales, then earliest."""
    earliest_closing = (
        [F.asc(CLOSING_DATE_COLUMN)]
        if CLOSING_DATE_COLUMN in candidates.columns
        else []
    )
    return [
        (F.col("source") == EXTRACT).desc(),
        F.desc("_FL"),
        *earliest_closing,
        *read_order(candidates),
    ]


def select_best_per_year(candidates: DataFrame) -> DataFrame:
    """Select one whole row per company and year from the best filings per closing date, extract lines or both."""
    return top_n_per_group(candidates, YEAR_KEY, year_precedence_order(candidates))
