"""Data quality checks on delivery contents and timeliness."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.keys import (
    DELIVERY_COLUMNS,
    ORIGIN_COLUMNS,
    PERIOD_KEY,
    parse_closing_date,
    parse_delivery_period,
)
from ledgermill.operators.joins import with_group_aggregates
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.quantiles import histogram_quantiles
from ledgermill.operators.selection import lineage, usable_filings
from ledgermill.plans.financials import select_company_year_records
from ledgermill.sinks.staging import StagingTable
from ledgermill.sources.archives import read_entries, collapse_corrupt_zips
from ledgermill.sources.landing import is_archive
from ledgermill.workspace import checkpointed

CHECKSUM_SUFFIX = ".md5"


def delivery_inventory(landing: DataFrame) -> DataFrame:
    """List landed files with their delivery month and size, to detect duplicates and corruption before ingestion.

    ``first_copy`` is the first path in sort order with identical content. ``checksum_ok`` verifies the file against
    ``<path>.md5`` and is null if that is missing. File contents are read once and only their digests are shuffled.
    """
    is_checksum = F.col("file_path").endswith(CHECKSUM_SUFFIX)
    files = checkpointed(
        landing.withColumns(parse_delivery_period()).select(
            "file_path",
            F.when(is_archive(), "archive")
            .when(is_checksum, "checksum")
            .otherwise("other")
            .alias("kind"),
            *DELIVERY_COLUMNS,
            F.length("file_bytes").cast("bigint").alias("size_bytes"),
            F.sha2("file_bytes", 256).alias("sha256"),
            F.md5("file_bytes").alias("md5"),
            F.when(
                is_checksum, F.lower(F.substring("file_bytes", 1, 32).cast("string"))
            ).alias("stated_md5"),
        )
    )
    checksums = files.where("kind = 'checksum'").selectExpr(
        f"left(file_path, length(file_path) - {len(CHECKSUM_SUFFIX)}) AS file_path",
        "stated_md5",
    )
    inventory = with_group_aggregates(
        files.drop("stated_md5"),
        ["sha256"],
        "file_path",
        first_copy=(F.min, "file_path"),
    )
    return inventory.join(checksums.hint("merge"), "file_path", "left").selectExpr(
        "file_path",
        "kind",
        *DELIVERY_COLUMNS,
        "size_bytes",
        "first_copy",
        "md5 = stated_md5 AS checksum_ok",
    )


def member_inventory(archives: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of every extractable XML member, regardless of its size or archive location."""
    entries, _ = collapse_corrupt_zips(read_entries(archives).drop("content"))
    return entries.where("member_name <> ''").select(
        *ORIGIN_COLUMNS, "size_bytes", "sha256"
    )


def fill_counts_by_month(
    staging: DataFrame, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Count ``staged_rows`` and non-null values per column by delivery month, to detect drift between runs.

    ``columns_by_alias`` maps each output column name to the input column to count.
    """
    non_null_counts = (
        F.count(column).alias(name) for name, column in columns_by_alias.items()
    )
    return staging.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("staged_rows"), *non_null_counts
    )


def yield_by_month(staging: DataFrame) -> DataFrame:
    """Count ``staged_rows``, distinct ``filings`` and ``published`` filings per delivery month.

    ``published_sales`` is the total sales of the published filings, in thousands.
    """
    filing_key = F.struct(*lineage(staging)).alias("filing")
    filings = staging.groupBy(filing_key, *DELIVERY_COLUMNS).count()
    selected = select_company_year_records(staging, columns=["C_IS_Sales"]).select(
        filing_key, "C_IS_Sales"
    )
    return (
        filings.join(selected.hint("merge"), "filing", "left")
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count("*").alias("filings"),
            F.count("C_IS_Sales").alias("published"),
            F.coalesce(F.sum("C_IS_Sales"), F.lit(0.0)).alias("published_sales"),
        )
    )


def version_report(staging: StagingTable, versions: Iterable[int]) -> DataFrame:
    """Run :func:`yield_by_month` on each given staging version to show the effect of each change."""
    reports = (
        yield_by_month(staging.snapshot(version).read()).select(
            F.lit(version).alias("version"), "*"
        )
        for version in versions
    )
    return reduce(lambda acc, df: acc.union(df), reports)


def _weekdays_before(day: Column) -> Column:
    """Count the weekdays (Monday to Friday) from a fixed reference Monday up to ``day``, exclusive."""
    days = F.datediff(day, F.lit("1970-01-05"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def delivery_gaps(staging: DataFrame) -> DataFrame:
    """Find weekday gaps between consecutive delivery dates, which may indicate missing archives."""
    days = staging.groupBy(F.to_date("delivered_at").alias("day")).agg(
        F.count_distinct("filing_id").alias("filings")
    )
    missing_weekdays = _weekdays_before(F.col("day")) - _weekdays_before(
        F.date_add("previous_day", 1)
    )
    gaps = with_ordered_window(days, [], ["day"], previous=["day", "filings"]).select(
        F.col("previous_day").alias("last_delivery"),
        F.col("day").alias("next_delivery"),
        missing_weekdays.cast("int").alias("missing_weekdays"),
        F.col("previous_filings").alias("filings_before"),
        F.col("filings").alias("filings_after"),
    )
    return gaps.where("missing_weekdays > 0")


def filing_delays(staging: DataFrame) -> DataFrame:
    """Summarize the days from closing date to first delivery per closing year, to estimate when a year is complete.

    Periods delivered before their closing date are counted as ``impossible`` and excluded from the other statistics.
    Quantiles are exact and computed from a histogram of delays in days, whose size is bounded by the date range.
    """
    periods = (
        usable_filings(staging)
        .groupBy(*PERIOD_KEY)
        .agg(F.min("delivered_at").alias("first_delivery"))
    )
    delay = F.datediff(F.to_date("first_delivery"), parse_closing_date())
    histogram = checkpointed(
        periods.groupBy(
            F.year(parse_closing_date()).alias("closing_year"), delay.alias("delay")
        ).count()
    )
    conditions = {
        "periods": "delay >= 0",
        "impossible": "delay < 0",
        "within_year": "delay BETWEEN 0 AND 365",
    }
    counts = histogram.groupBy("closing_year").agg(
        *(
            F.expr(f"sum(if({condition}, count, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )
    probabilities = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    quantiles = histogram_quantiles(
        histogram.where("delay >= 0"), ["closing_year"], "delay", probabilities
    )
    return counts.join(quantiles, "closing_year", "left")
