"""Audits of staged filings: selection outcomes, version history and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.amounts import (
    finite_or_null,
    finite_or_zero,
    round_to_thousands,
    select_amounts,
    staged_keys,
    staged_name,
)
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    PERIOD_KEY,
    YEAR_KEY,
    calendar_year,
    parse_closing_date,
    code_rank,
    normalize_company_id,
)
from ledgermill.functions.text import literal, quoted
from ledgermill.operators.joins import (
    prefilter_by_bitmap,
    salted_join,
    with_group_aggregates,
)
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.selection import (
    FILING,
    best_per_closing,
    has_valid_key,
    top_n_per_group,
    deduplicate_by_key,
    usable_filings,
    year_precedence_order,
)
from ledgermill.plans.compaction import content_digest
from ledgermill.plans.financials import select_best_filings
from ledgermill.workspace import checkpointed


def _amount_array_sql(keys: Sequence[str]) -> str:
    """Build SQL for an array of the filed amounts, replacing missing or non-finite values with 0."""
    amounts = ", ".join(quoted(staged_name(key)) for key in keys)
    return f"transform(array({amounts}), amount -> {finite_or_zero('amount')})"


def filing_outcomes(staging: DataFrame) -> DataFrame:
    """Return each staged filing's selection outcome and the filing that superseded it, if any.

    A filing is ``published`` unless one of these applies, checked in order: ``bad_key``, ``duplicate`` of a filing
    read earlier, ``outranked`` on its closing date, or ``other_closing`` when another date represents the year.
    """
    filings = checkpointed(
        staging.select(
            "filing_id",
            F.when(has_valid_key(), normalize_company_id("siren")).alias("SIREN"),
            F.when(has_valid_key(), calendar_year()).alias("year"),
            CLOSING_DATE_COLUMN,
            code_rank().alias("code_rank"),
            F.expr(round_to_thousands("amt_fl")).alias("_FL"),
            content_digest(staging).alias("content"),
        ).distinct()
    )
    best_filings = best_per_closing(filings.where("SIREN IS NOT NULL")).withColumn(
        "source", F.lit(FILING)
    )
    year_window = Window.partitionBy(*YEAR_KEY).orderBy(
        *year_precedence_order(best_filings)
    )
    selected_ids = best_filings.select(
        *PERIOD_KEY,
        F.col("filing_id").alias("closing_winner"),
        F.first("filing_id").over(year_window).alias("year_winner"),
    )
    with_original_id = with_group_aggregates(
        filings, ["content"], "filing_id", original=(F.min, "filing_id")
    )
    duplicates = with_original_id.where("original < filing_id").select(
        "filing_id", "original"
    )
    outcome_sql = """CASE
        WHEN SIREN IS NULL THEN struct('bad_key' AS fate, bigint(NULL) AS lost_to)
        WHEN original IS NOT NULL THEN struct('duplicate' AS fate, original AS lost_to)
        WHEN closing_winner <> filing_id THEN struct('outranked' AS fate, closing_winner AS lost_to)
        WHEN year_winner <> filing_id THEN struct('other_closing' AS fate, year_winner AS lost_to)
        ELSE struct('published' AS fate, bigint(NULL) AS lost_to) END"""
    joined = salted_join(filings, selected_ids, PERIOD_KEY, "filing_id", "left")
    joined = joined.join(duplicates.hint("merge"), "filing_id", "left")
    return joined.withColumn("verdict", F.expr(outcome_sql)).select(
        "filing_id", *YEAR_KEY, "verdict.*"
    )


def best_filing_history(staging: DataFrame) -> DataFrame:
    """Return the validity intervals of each period's best known filing (SCD Type 2) for point-in-time lookups."""
    filings = usable_filings(staging).selectExpr(
        *PERIOD_KEY,
        "delivered_at",
        "struct(code_rank, filing_id) AS standing",
        f"{finite_or_null('amt_fl')} AS amt_fl",
    )
    best_per_delivery = top_n_per_group(
        filings, [*PERIOD_KEY, "delivered_at"], ["standing"]
    )
    versions = (
        with_ordered_window(
            best_per_delivery, PERIOD_KEY, ["delivered_at"], least=["standing"]
        )
        .where("least_earlier_standing IS NULL OR standing < least_earlier_standing")
        .select(*PERIOD_KEY, "delivered_at", "standing.filing_id", "amt_fl")
    )
    newest_first = with_ordered_window(
        versions, PERIOD_KEY, [F.desc("delivered_at")], previous=["delivered_at"]
    )
    return newest_first.selectExpr(
        *PERIOD_KEY,
        "int(group_rows - position + 1) AS version",
        "filing_id",
        "delivered_at AS valid_from",
        "previous_delivered_at AS valid_to",
        "amt_fl",
    )


def filing_corrections(staging: DataFrame) -> DataFrame:
    """Return the accounts that changed between consecutive filings for the same company and closing date.

    Filings are ordered without their amounts, which are then joined on filing id, a key with no skew.
    """
    keys = sorted(staged_keys(staging))
    filings = (
        usable_filings(staging)
        .select(*PERIOD_KEY, "delivered_at", "filing_id")
        .distinct()
    )
    filing_pairs = with_ordered_window(
        filings, PERIOD_KEY, ["delivered_at", "filing_id"], previous=["filing_id"]
    )
    amounts = deduplicate_by_key(
        staging.selectExpr("filing_id", _amount_array_sql(keys)), "filing_id"
    )
    # Force a sort-merge join: Spark underestimates array sizes and would otherwise broadcast this large table.
    amounts = amounts.hint("merge")
    changed_keys_sql = f"filter(array({', '.join(map(literal, keys))}), (key, at) -> new[at] <> old[at]) AS changed"
    sales_index = keys.index("FL")
    result_index = keys.index("DI")
    return (
        filing_pairs.join(
            amounts.toDF("previous_filing_id", "old"), "previous_filing_id"
        )
        .join(amounts.toDF("filing_id", "new"), "filing_id")
        .where("new <> old")
        .selectExpr("*", changed_keys_sql)
        .selectExpr(
            "filing_id",
            "previous_filing_id",
            *PERIOD_KEY,
            "size(changed) AS changed_count",
            "array_join(changed, ',') AS changed_keys",
            f"new[{sales_index}] - old[{sales_index}] AS sales_change",
            f"new[{result_index}] - old[{result_index}] AS result_change",
        )
    )


def _filter_duplicate_candidates(filings: DataFrame) -> DataFrame:
    """Prefilter to filings whose date, sales, result and total match another company's. May keep false positives."""
    key_amounts_sql = ", ".join(
        finite_or_zero(staged_name(key)) for key in ("FL", "DI", "EE")
    )
    hashed = filings.selectExpr(
        "*", f"xxhash64({CLOSING_DATE_COLUMN}, {key_amounts_sql}) AS headlines"
    )
    company_counts = hashed.groupBy("headlines").agg(
        F.count_distinct("SIREN").alias("companies")
    )
    return prefilter_by_bitmap(
        hashed, company_counts.where("companies > 1"), ["headlines"]
    )


def copied_accounts(staging: DataFrame, min_nonzero_amounts: int = 10) -> DataFrame:
    """Find identical accounts filed under different company ids, which would double-count a business.

    Filings with fewer than ``min_nonzero_amounts`` non-zero amounts are excluded, as they may match by chance.
    """
    amount_exprs = {
        name: f"if({quoted(name)} = 0, NULL, {finite_or_null(name)})"
        for name in map(staged_name, staged_keys(staging))
    }
    filings = select_amounts(
        _filter_duplicate_candidates(usable_filings(staging)),
        [*PERIOD_KEY, "filing_id"],
        amount_exprs,
    )
    # to_json omits nulls, so the number of colons equals the number of non-zero accounts.
    serialized = filings.selectExpr(
        *PERIOD_KEY,
        "filing_id",
        f"explode(array(to_json(struct({', '.join(map(quoted, amount_exprs))})))) AS listing",
    )
    digests = serialized.where(
        f"regexp_count(listing, ':') >= {min_nonzero_amounts}"
    ).selectExpr(*PERIOD_KEY, "filing_id", "unhex(sha2(listing, 256)) AS accounts")
    company_digests = digests.groupBy("accounts", *PERIOD_KEY).agg(
        F.min("filing_id").alias("first_filing"),
        F.count_distinct("filing_id").alias("filings"),
    )
    aggregates = {"group_id": (F.min, "first_filing"), "companies": (F.sum, F.lit(1))}
    groups = with_group_aggregates(
        checkpointed(company_digests),
        ["accounts", CLOSING_DATE_COLUMN],
        "SIREN",
        **aggregates,
    )
    return groups.where("companies > 1").select(
        "group_id", *PERIOD_KEY, "companies", "filings"
    )


def period_chain_breaks(staging: DataFrame) -> DataFrame:
    """Find authoritative filings whose stated previous closing date differs from the preceding one in staging.

    A later stated date indicates a ``missing_period`` that can be requested, even within a year or before a change
    of closing date. An earlier one indicates an ``overlap`` with a period that is already staged.
    """
    stated_column = "date_cloture_precedente"
    previous_closing = F.lag(CLOSING_DATE_COLUMN).over(
        Window.partitionBy("SIREN").orderBy(CLOSING_DATE_COLUMN)
    )
    with_previous = select_best_filings(staging, [], [stated_column]).withColumn(
        "known_previous", previous_closing
    )
    return with_previous.where(
        parse_closing_date(stated_column).isNotNull()
        & (F.col(stated_column) != F.col("known_previous"))
    ).selectExpr(
        "filing_id",
        *PERIOD_KEY,
        f"{stated_column} AS stated_previous",
        "known_previous",
        f"if({stated_column} > known_previous, 'missing_period', 'overlap') AS problem",
    )


def unit_error_suspects(
    staging: DataFrame, factor: float = 100, min_filings: int = 3
) -> DataFrame:
    """Find filings whose balance-sheet total is at least ``factor`` times above or below the company's median.

    Each window partition has one row per closing date, so it stays small even when filings are skewed by company.
    """
    company_window = Window.partitionBy("SIREN")
    totals = select_best_filings(staging, ["EE"]).where("amt_ee > 0")
    with_median = totals.withColumns(
        {
            "usual_total": F.median("amt_ee").over(company_window),
            "filings": F.count("*").over(company_window),
        }
    )
    classified = with_median.where(F.col("filings") >= min_filings).selectExpr(
        "filing_id",
        *PERIOD_KEY,
        "amt_ee",
        "usual_total",
        "amt_ee / usual_total AS factor",
        f"CASE WHEN amt_ee / {factor} >= usual_total THEN 'high'"
        f" WHEN amt_ee <= usual_total / {factor} THEN 'low' END AS direction",
    )
    return classified.where("direction IS NOT NULL")
