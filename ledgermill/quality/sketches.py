"""Profile staging data with mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.amounts import staged_keys, staged_name
from ledgermill.functions.keys import (
    DELIVERY_COLUMNS,
    calendar_year,
    normalize_company_id,
)
from ledgermill.functions.text import literal, quoted
from ledgermill.operators.selection import usable_filings
from ledgermill.plans.financials import select_best_filings

# 2^14 HyperLogLog registers: a standard error of 0.8% in 16 KB.
HLL_BITS = 14

# KLL accuracy: a rank error of about 0.15% in 50 KB.
KLL_SIZE = 2048

# Partial sketches are first merged in this many groups, so that no single task receives them all.
_NUM_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.spark_partition_id() % _NUM_MERGE_GROUPS


def monthly_company_sketches(staging: DataFrame) -> DataFrame:
    """Return the usable row count and a HyperLogLog ``sketch`` of company ids for each delivery month."""
    by_month = usable_filings(staging).groupBy(*DELIVERY_COLUMNS)
    return by_month.agg(
        F.count("*").alias("staged_rows"),
        F.hll_sketch_agg("SIREN", HLL_BITS).alias("sketch"),
    )


def estimate_companies_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> int:
    """Estimate distinct companies from the sketches for an inclusive range of delivery months (``YYYY-MM``)."""
    sketches_in_range = sketches.where(
        F.concat_ws("-", *DELIVERY_COLUMNS).between(first_month, last_month)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_company_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct company counts. The unpartitioned window has one row per month."""
    cumulative_window = Window.orderBy(*DELIVERY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        *DELIVERY_COLUMNS,
        "staged_rows",
        F.hll_sketch_estimate("sketch").alias("companies"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "companies_so_far"
        ),
    )


def account_quantiles(staging: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per account and closing year, for use in range checks."""
    keys = staged_keys(staging)
    best_filings = select_best_filings(staging, keys).withColumns(
        {"closing_year": calendar_year().try_cast("int"), "merge_group": _merge_group()}
    )
    # Sketch each column before unpivoting to avoid generating a row per filing and account.
    sketches_sql = ", ".join(
        f"{literal(key)}, kll_sketch_agg_double({quoted(staged_name(key))}, {KLL_SIZE})"
        for key in keys
    )
    merged_sketches = (
        best_filings.groupBy("closing_year", "merge_group")
        .agg(F.expr(f"map({sketches_sql})").alias("sketches"))
        .selectExpr("closing_year", "explode(sketches) AS (account_key, sketch)")
        .where("kll_sketch_get_n_double(sketch) > 0")
        .groupBy("closing_year", "account_key")
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    return merged_sketches.selectExpr(
        "closing_year",
        "account_key",
        "kll_sketch_get_n_double(sketch) AS filings",
        *(
            f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile:02d}"
            for percentile in (1, 50, 99)
        ),
    )


def heavy_filers(staging: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: company ids that account for at least ``1 / share_denominator`` of staged rows.

    The frequent-items sketch never undercounts, so there are no false negatives. It overcounts by less than a
    third of the threshold, so ids slightly below the threshold may also be reported.
    """
    max_items_tracked = 10 * share_denominator
    ids = (
        staging.select(normalize_company_id("siren").alias("SIREN"))
        .dropna()
        .withColumn("merge_group", _merge_group())
    )
    partial_sketches = ids.groupBy("merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(SIREN, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so tasks with no rows do not emit an empty sketch, which Spark cannot serialize.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {2 * share_denominator})) AS (SIREN, estimated_rows)"
    return merged_sketch.selectExpr(top_k_sql, "total_rows").where(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )
