"""Ingest delivery archives into staging and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.balance import PASSED, ControlTotal, check_counts_match
from ledgermill.functions.keys import ORIGIN_COLUMNS, parse_delivery_period
from ledgermill.operators.accounts import (
    ACCEPTED,
    FILING_REJECT_REASONS,
    filing_status,
    build_wide_accounts,
)
from ledgermill.operators.identity_fields import with_further_fields
from ledgermill.operators.joins import prefilter_by_bitmap
from ledgermill.sinks.parquet import append_staging
from ledgermill.sinks.staging import StagingTable
from ledgermill.sources.archives import (
    BAD_ARCHIVE,
    ENTRY_COLUMNS,
    read_entries,
    collapse_corrupt_zips,
)
from ledgermill.sources.filings import parse_filings
from ledgermill.sources.mapping import CodeMapping
from ledgermill.sources.staging import read_staging
from ledgermill.workspace import checkpoint_with_metrics

ORIGIN_SCHEMA = ", ".join(f"{name} string" for name in ORIGIN_COLUMNS)

# The three nesting levels of a delivery, each with the predicate that selects its rows and its possible statuses.
_LEVELS = {
    "files": ("inner_name = ''", ("bad_path", BAD_ARCHIVE, PASSED)),
    "inner_zips": ("inner_name <> '' AND member_name = ''", (BAD_ARCHIVE, PASSED)),
    "members": (
        "member_name <> ''",
        ("too_large", "bad_encoding", *FILING_REJECT_REASONS, ACCEPTED),
    ),
}


class Examined(NamedTuple):
    """Validation result: one row per member and per fully rejected ZIP, plus control totals for each delivery level."""

    rows: DataFrame
    totals: list[ControlTotal]


def parse_and_validate(
    archives: DataFrame,
    mapping: CodeMapping,
    projection: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = lambda parsed, keep: parsed.select(*keep),
) -> Examined:
    """Unpack, parse and validate in one pass. Rows have their origin, ``status`` and ``delivered_at`` (file arrival).

    ``projection`` receives the parsed filings and the columns to keep, and adds any other required columns. Totals are
    collected as the rows are written, and must match the entry counts in the ZIP directories.
    """
    has_bad_path = parse_delivery_period()["delivery_year"].isNull()
    xml_text = F.try_validate_utf8(F.col("content").cast("string"))
    entry_status = (
        F.when(has_bad_path, "bad_path")
        .when(F.col("holds").isNotNull(), PASSED)
        .when(F.col("member_name") == "", BAD_ARCHIVE)
        .when(F.col("content").isNull(), "too_large")
        .when(xml_text.isNull(), "bad_encoding")
    )
    entries = read_entries(archives, refused=has_bad_path).withColumnRenamed(
        "modified_at", "delivered_at"
    )
    passthrough_columns = [*ENTRY_COLUMNS, "delivered_at", "status"]
    parsed = parse_filings(
        entries.withColumns({"status": entry_status, "xml_text": xml_text}),
        passthrough_columns,
    )
    validated = parsed.withColumn(
        "status", F.coalesce("status", filing_status(mapping))
    )

    metric_exprs = {
        level: F.expr(f"sum(if({condition}, holds, 0))")
        for level, (condition, _) in _LEVELS.items()
    }
    for level, (condition, statuses) in _LEVELS.items():
        metric_exprs |= {
            f"{level}_{status}": F.expr(
                f"count_if({condition} AND status = '{status}')"
            )
            for status in statuses
        }
    rows, metrics = collapse_corrupt_zips(
        projection(validated, passthrough_columns), **metric_exprs
    )
    totals = [
        ControlTotal(
            level,
            PASSED if status == ACCEPTED else status,
            metrics[f"{level}_{status}"],
        )
        for level, (_, statuses) in _LEVELS.items()
        for status in statuses
    ]
    for parent_level, child_level in (
        ("files", "inner_zips"),
        ("inner_zips", "members"),
    ):
        check_counts_match(
            child_level,
            metrics[parent_level] or 0,
            sum(total.records for total in totals if total.stage == child_level),
        )
    return Examined(
        rows.where("holds IS NULL").drop("holds"),
        [total for total in totals if total.records],
    )


def staged_form(
    mapping: CodeMapping, parsed: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Project parsed filings to the ``keep`` columns and those required by :func:`stage`."""
    return build_wide_accounts(
        parsed, mapping, [*keep, *(["identity"] if mapping.all_identity else [])]
    )


def select_rejects(validated: DataFrame) -> DataFrame:
    """Return the origin and ``reason`` of every rejected record."""
    return validated.where(F.col("status") != ACCEPTED).selectExpr(
        *ORIGIN_COLUMNS, "status AS reason"
    )


def quarantine(rejects: DataFrame, rejects_path: str) -> int:
    """Append rejects to the quarantine table and return the number of rows written."""
    observation = Observation()
    rejects.hint("rebalance").observe(
        observation, F.count("*").alias("rows")
    ).write.parquet(rejects_path, mode="append")
    return observation.get["rows"]


def read_quarantine(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Read all records quarantined by ingestion so far."""
    return storage.read_or_empty(spark, rejects_path, f"{ORIGIN_SCHEMA}, reason string")


def _filter_new_rows(
    existing: DataFrame, rows: DataFrame, count: int
) -> tuple[DataFrame, int]:
    """Return the rows whose origin is not in ``existing``, and their count. ``count`` is the input row count."""
    existing_origins = prefilter_by_bitmap(
        existing.select(*ORIGIN_COLUMNS), rows, ["file_path"]
    )
    if existing_origins.isEmpty():
        return rows, count
    rows, metrics = checkpoint_with_metrics(
        rows.join(existing_origins.hint("merge"), list(ORIGIN_COLUMNS), "left_anti"),
        count=F.count("*"),
    )
    return rows, metrics["count"]


def stage(
    filings: DataFrame,
    count: int,
    mapping: CodeMapping,
    staging_path: str,
    *,
    skip_known: bool = False,
) -> None:
    """Append ``count`` filings from :func:`staged_form` to staging. With ``skip_known``, skip origins already staged.

    That check reads only the staging files whose ``file_path`` range overlaps that of the filings.
    """
    spark = filings.sparkSession
    if count and skip_known:
        min_path, max_path = filings.agg(F.min("file_path"), F.max("file_path")).first()
        overlapping = (
            StagingTable(spark, staging_path)
            .start()
            .between("file_path", min_path, max_path)
            .read()
        )
        if "file_path" in overlapping.columns:
            filings, count = _filter_new_rows(overlapping, filings, count)
    if count and mapping.all_identity:
        filings = with_further_fields(
            filings, mapping.identity, read_staging(spark, staging_path).columns
        )
    if count:
        append_staging(filings, staging_path, count)


def ingest(
    archives: DataFrame,
    mapping: CodeMapping,
    staging_path: str,
    rejects_path: str,
    *,
    skip_known: bool = False,
) -> list[ControlTotal]:
    """Append accepted filings to staging and rejects to quarantine, and return the count for each outcome.

    Every archive is unpacked and parsed once, and an output with no new rows is left untouched. Raises
    ``ReconciliationError`` unless every archive entry is accounted for in one of the two outputs. A redelivered archive
    is staged again, which changes no published figure. With ``skip_known``, members already in the outputs are
    skipped, so an ingest interrupted at any point can be retried idempotently.
    """
    validated, totals = parse_and_validate(
        archives, mapping, partial(staged_form, mapping)
    )
    accepted_count = sum(
        total.records
        for total in totals
        if (total.stage, total.outcome) == ("members", PASSED)
    )
    filings = (
        validated.where(F.col("status") == ACCEPTED)
        .drop("status")
        .withColumns(parse_delivery_period())
    )
    stage(filings, accepted_count, mapping, staging_path, skip_known=skip_known)

    rejects = select_rejects(validated)
    rejected_count = sum(total.records for total in totals if total.outcome != PASSED)
    if rejected_count and skip_known:
        rejects, rejected_count = _filter_new_rows(
            read_quarantine(archives.sparkSession, rejects_path),
            rejects,
            rejected_count,
        )
    if rejected_count:
        check_counts_match(
            "rejects of the ingest", rejected_count, quarantine(rejects, rejects_path)
        )
    return totals
