"""Reconcile the filings with the extract: overlap, discrepancies and coverage gaps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.amounts import (
    finite_or_null,
    published_keys,
    published_name,
    select_amounts,
    staged_keys,
    staged_name,
)
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.functions.text import normalize_text, literal, quoted
from ledgermill.operators.fuzzy import fuzzy_join
from ledgermill.operators.joins import salted_join
from ledgermill.operators.selection import EXTRACT, FILING, usable_filings
from ledgermill.plans.financials import company_years, select_company_year_records
from ledgermill.workspace import checkpointed

CONFLICT_COLUMNS = ("_DI", "C_IS_Sales", "C_IS_EBITDA", "BS_Actif", "C_BS_Net_Debt")
RECONCILED_METRICS = (
    "C_IS_Sales",
    "C_IS_EBITDA",
    "BS_Actif",
    "BS_Passif",
    "C_BS_Net_Debt",
)

_REPORT_ORDER = (*YEAR_KEY, "source")


def _join_sources(
    staging: DataFrame, extract: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Join the sources on company and year, returning a struct named after each source and the extract's line id."""
    filing_structs = select_company_year_records(staging, columns=columns).select(
        *YEAR_KEY, F.struct(*columns).alias(FILING)
    )
    extract_records = select_company_year_records(None, extract, columns=columns)
    extract_structs = extract_records.select(
        *YEAR_KEY, "line_id", F.struct(*columns).alias(EXTRACT)
    )
    return filing_structs.join(extract_structs.hint("merge"), YEAR_KEY, how)


def source_conflicts(
    staging: DataFrame, extract: DataFrame, columns: Sequence[str] = CONFLICT_COLUMNS
) -> DataFrame:
    """Return both versions of each company-year in both sources, sorted. ``wins`` marks the one with precedence."""
    pairs = _join_sources(staging, extract, columns, "inner")
    versions = pairs.unpivot(YEAR_KEY, [EXTRACT, FILING], "source", "figures")
    has_precedence = (F.col("source") == EXTRACT).alias("wins")
    return versions.select(*_REPORT_ORDER, "figures.*", has_precedence).orderBy(
        *_REPORT_ORDER
    )


def conflict_preview(
    staging: DataFrame, extract: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows of the conflict report, numbered. Only these are moved to one partition."""
    columns = ["C_IS_Sales", "C_IS_EBITDA"]
    top_rows = source_conflicts(staging, extract, columns).limit(num_rows)
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*_REPORT_ORDER, *columns))).alias("rows")
    )
    return collected.select(F.posexplode("rows")).selectExpr(
        "pos + 1 AS place", "col.*"
    )


def source_reconciliation(
    staging: DataFrame,
    extract: DataFrame,
    metrics: Sequence[str] = RECONCILED_METRICS,
    tolerance: float = 1,
) -> DataFrame:
    """Report company counts by source and differences between the sources in thousands, per year and metric."""
    differences = _join_sources(staging, extract, metrics, "full").select(
        "year",
        F.isnull(FILING).alias("not_filed"),
        F.isnull(EXTRACT).alias("not_supplied"),
        *(
            F.abs(F.col(FILING)[metric] - F.col(EXTRACT)[metric]).alias(metric)
            for metric in metrics
        ),
    )
    return (
        differences.unpivot(
            ["year", "not_filed", "not_supplied"], list(metrics), "metric", "gap"
        )
        .groupBy("year", "metric")
        .agg(
            F.count("gap").alias("both_sources"),
            F.count_if("not_supplied").alias("filing_only"),
            F.count_if("not_filed").alias("extract_only"),
            F.count_if(F.col("gap") <= tolerance).alias("agreeing"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def extract_unit_errors(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Find extract rows whose balance-sheet total is 500 to 2,000 times the filing's, suggesting currency units.

    The extract takes precedence in the merge, so these amounts are published a thousand times too large.
    """
    pairs = _join_sources(
        staging, extract, ["BS_Passif", "C_IS_Sales"], "inner"
    ).selectExpr(
        *YEAR_KEY,
        "line_id",
        f"{FILING}.BS_Passif AS filed_total",
        f"{EXTRACT}.BS_Passif AS extract_total",
        "try_divide(extract_total, filed_total) AS factor",
        f"{EXTRACT}.C_IS_Sales - {FILING}.C_IS_Sales AS excess_sales",
    )
    return pairs.where("factor BETWEEN 500 AND 2000")


def _nonzero_flags(df: DataFrame, id_column: str, columns: Iterable[str]) -> DataFrame:
    """Return an array of non-zero flags per row, with null for missing or non-finite amounts."""
    flag_exprs = {name: f"{finite_or_null(name)} <> 0" for name in columns}
    return select_amounts(df, [id_column], flag_exprs).selectExpr(
        id_column, f"array({', '.join(map(quoted, flag_exprs))}) AS flags"
    )


def _fill_counts(flags: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    # A non-outer explode would make Spark build each array a second time to check that it is not empty.
    cells = flags.selectExpr("posexplode_outer(flags) AS (position, nonzero)").where(
        "nonzero IS NOT NULL"
    )
    counts = cells.groupBy("position").agg(
        F.count("*").alias(f"{prefix}_filled"),
        F.count_if("nonzero").alias(f"{prefix}_nonzero"),
    )
    keys_sql = ", ".join(map(literal, keys))
    accounts = flags.sparkSession.sql(
        f"SELECT posexplode(array({keys_sql})) AS (position, account_key)"
    )
    return accounts.join(counts, "position", "left").drop("position").fillna(0)


def missing_code_report(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Report each account's fill counts per source (null if the column is absent) and whether the merge keeps it."""
    filing_keys = staged_keys(staging)
    extract_keys = published_keys(extract)
    # Deduplicate staged rows after reducing them to one byte per account.
    filing_flags = _nonzero_flags(
        staging, "filing_id", map(staged_name, filing_keys)
    ).distinct()
    extract_flags = _nonzero_flags(
        extract.where("status = 'ok'"), "line_id", map(published_name, extract_keys)
    )
    filing_counts = _fill_counts(filing_flags, filing_keys, "staged")
    extract_counts = _fill_counts(extract_flags, extract_keys, "extract")
    in_both = F.col("staged_filled").isNotNull() & F.col("extract_filled").isNotNull()
    return filing_counts.join(extract_counts, "account_key", "full").withColumn(
        "kept_in_merge", in_both
    )


def match_unkeyed_extract(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Suggest a company for each extract line without an id by fuzzy matching its name within its postcode.

    ``SIREN`` is the closest match within edit distance 2, with ties broken by the lowest id. ``candidate_ids``
    counts all ids within that distance, so values above 1 are ambiguous and should be reviewed.
    """
    unkeyed_lines = checkpointed(
        extract.where("status = 'bad_key' AND SIREN IS NULL").select(
            "line_id", "postcode", normalize_text("company_name").alias("spelling")
        )
    )
    known_companies = checkpointed(
        usable_filings(staging)
        .select(
            F.col("code_postal").alias("postcode"),
            normalize_text("denomination").alias("name"),
            "SIREN",
        )
        .dropna()
        .distinct()
    )
    extract_names = unkeyed_lines.select("postcode", "spelling").dropna().distinct()
    matches = fuzzy_join(
        extract_names,
        known_companies.select("postcode", "name").distinct(),
        "postcode",
        "spelling",
        "name",
    )
    suggestions = (
        salted_join(
            known_companies, checkpointed(matches), ["postcode", "name"], "SIREN"
        )
        .groupBy("postcode", "spelling")
        .agg(
            F.min(F.struct("distance", "SIREN")).alias("nearest"),
            F.count_distinct("SIREN").alias("candidates"),
        )
    )
    return salted_join(
        unkeyed_lines, suggestions, ["postcode", "spelling"], "line_id", "left"
    ).selectExpr(
        "line_id",
        "nearest.SIREN",
        "nearest.distance",
        "coalesce(candidates, 0) AS candidate_ids",
    )


def missing_year_gaps(staging: DataFrame, extract: DataFrame) -> DataFrame:
    """Find gaps in each company's filing history and count the missing years that the extract covers."""
    years = company_years(staging, columns=["source"]).union(
        company_years(None, extract, columns=["source"])
    )
    # Extract rows sort first within a year, so subtract any same-year extract row to count only earlier years.
    company_window = Window.partitionBy("SIREN").orderBy("year", "source")
    running_extract_count = F.count_if(F.col("source") == EXTRACT).over(company_window)
    same_year_count = (
        F.lag("year").over(company_window).eqNullSafe(F.col("year")).cast("int")
    )
    with_counts = years.withColumns(
        {
            "supplied_through": running_extract_count,
            "supplied_before": running_extract_count - same_year_count,
        }
    )
    gaps = with_counts.where(F.col("source") == FILING).select(
        "SIREN",
        (F.lag("year").over(company_window) + 1).alias("first_missing"),
        (F.col("year") - 1).alias("last_missing"),
        (F.col("year") - F.lag("year").over(company_window) - 1).alias("missing_years"),
        (F.col("supplied_before") - F.lag("supplied_through").over(company_window))
        .cast("int")
        .alias("filled_by_extract"),
    )
    return gaps.where("missing_years > 0")


def balance_quality_report(
    staging: DataFrame, extract: DataFrame, tolerance: float = 5
) -> DataFrame:
    """Count published balance sheets whose checks exceed the rounding tolerance, per source and year.

    Extract rows often fail because the extract has no account 1A to subtract from gross assets.
    """
    checks = {
        "sides_off": "Check_Actf_Passif",
        "assets_off": "Check_Total_Assets",
        "funding_off": "Check_Total_L_E",
    }
    gaps: dict[str, Column] = {name: F.abs(check) for name, check in checks.items()}
    gaps["any_off"] = F.greatest(*gaps.values())
    return (
        company_years(staging, extract, columns=["source", *checks.values()])
        .groupBy("source", "year")
        .agg(
            F.count("*").alias("companies"),
            *(F.count_if(gap > tolerance).alias(name) for name, gap in gaps.items()),
            F.max(gaps["any_off"]).alias("worst_gap"),
            F.min(F.struct(-gaps["any_off"], "SIREN"))["SIREN"].alias("worst_siren"),
        )
    )
