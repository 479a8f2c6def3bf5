"""Repair and reprocess quarantined filings whose errors have an unambiguous fix.

Only three repairs are applied: invalid UTF-8 is decoded as Latin-1, ampersands that do not start a reference are
escaped, and amount cells have spaces removed and commas replaced with decimal points. In addition, members of an
archive in the wrong folder are assigned to the month in which it landed. Landing files are never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.functions.amounts import finite_or_zero, staged_keys, staged_name
from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    DELIVERY_COLUMNS,
    ORIGIN_COLUMNS,
    parse_delivery_period,
)
from ledgermill.operators.accounts import ACCEPTED, filing_status
from ledgermill.operators.joins import broadcast_if_small, prefilter_by_bitmap
from ledgermill.operators.selection import top_n_per_group
from ledgermill.plans.ingest import ORIGIN_SCHEMA, read_quarantine, stage, staged_form
from ledgermill.sources.archives import (
    ENTRY_COLUMNS,
    read_entries,
    collapse_corrupt_zips,
)
from ledgermill.sources.filings import CELLS, parse_filings
from ledgermill.sources.mapping import CodeMapping
from ledgermill.workspace import checkpointed

REPAIRABLE = ("bad_path", "bad_encoding", "bad_xml", "bad_amount")

_ORIGIN = list(ORIGIN_COLUMNS)
# From the end of the previous match, capture all text that needs no escaping, then match a bare ampersand.
_UP_TO_A_BARE_AMPERSAND = (
    r"(?s)\G((?:[^&<]++|<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|<"
    r"|&(?:#[0-9]++|#x[0-9a-fA-F]++|amp|lt|gt|quot|apos);)*+)&"
)


def repair_xml_text(content: Column) -> Column:
    """Decode an archive member's bytes and escape bare ampersands outside CDATA sections and comments."""
    text = F.coalesce(
        F.try_validate_utf8(content.cast("string")), F.decode(content, "ISO-8859-1")
    )
    return F.regexp_replace(text, _UP_TO_A_BARE_AMPERSAND, "$1&amp;")


def _normalize_numbers(line: Column) -> Column:
    cells = (F.translate(line[cell], ", ", ".").alias(cell) for cell in CELLS)
    return F.struct(line["page"].alias("page"), line["code"].alias("code"), *cells)


def _replays_path(rejects_path: str) -> str:
    """Return the replay results path inside the quarantine table, named to keep it separate from ingest rejects."""
    return f"{rejects_path}/_replays/verdicts"


def _read_latest_attempts(spark: SparkSession, rejects_path: str) -> DataFrame:
    schema = f"{ORIGIN_SCHEMA}, old_reason string, status string, attempt int"
    return top_n_per_group(
        storage.read_or_empty(spark, _replays_path(rejects_path), schema),
        _ORIGIN,
        [F.desc("attempt")],
    )


def read_replays(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Return every retried member with its ``old_reason`` and current ``status`` (``accepted`` if recovered)."""
    return _read_latest_attempts(spark, rejects_path).drop("attempt")


def read_unresolved_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Return unresolved rejects with their current ``reason``.

    Once retried, a misplaced archive is represented by its members instead.
    """
    replays = read_replays(spark, rejects_path)
    member_key_exprs = (
        f"if(old_reason = 'bad_path', '', {name}) AS {name}"
        for name in ORIGIN_COLUMNS[1:]
    )
    retried_keys = (
        replays.selectExpr("file_path", *member_key_exprs).distinct().hint("merge")
    )
    not_retried = (
        read_quarantine(spark, rejects_path)
        .distinct()
        .join(retried_keys, _ORIGIN, "left_anti")
    )
    return not_retried.union(
        replays.where(F.col("status") != ACCEPTED).select(*_ORIGIN, "status")
    )


def _select_members_to_retry(
    archives: DataFrame, rejects: DataFrame, recovered_keys: DataFrame
) -> DataFrame:
    """Return the members to retry, with their ``old_reason``. Only archives with unresolved rejects are unpacked."""
    pending = checkpointed(
        rejects.join(recovered_keys.hint("merge"), _ORIGIN, "left_anti")
    )
    retry_archives = archives.join(
        broadcast_if_small(pending.select("file_path").distinct()),
        "file_path",
        "left_semi",
    )
    entries = read_entries(retry_archives).join(
        broadcast_if_small(pending), _ORIGIN, "left"
    )
    reason = F.when(
        parse_delivery_period()["delivery_year"].isNull(), "bad_path"
    ).otherwise(F.col("old_reason"))
    members = entries.withColumn("old_reason", reason).where(
        "spoils OR member_name <> '' AND old_reason IS NOT NULL"
    )
    return members.join(broadcast_if_small(recovered_keys), _ORIGIN, "left_anti")


def replay(
    archives: DataFrame, mapping: CodeMapping, staging_path: str, rejects_path: str
) -> DataFrame:
    """Retry the repairable rejects, stage those that now pass, record each result, and return :func:`read_replays`.

    Staging is written first and skips members it already contains, so a replay is safe to rerun after a failure at
    any point. A member recorded as recovered is never retried, even if it has since been retracted.
    """
    spark = archives.sparkSession
    repairable = read_quarantine(spark, rejects_path).where(
        F.col("reason").isin(*REPAIRABLE)
    )
    rejects = repairable.groupBy(*_ORIGIN).agg(F.min("reason").alias("old_reason"))
    latest_attempts = checkpointed(_read_latest_attempts(spark, rejects_path))
    is_accepted = F.col("status") == ACCEPTED
    members = _select_members_to_retry(
        archives, rejects, latest_attempts.where(is_accepted).select(*_ORIGIN)
    )

    keep_cols = [*ENTRY_COLUMNS, "delivered_at", "old_reason", "status"]
    members = members.withColumnRenamed("modified_at", "delivered_at").withColumns(
        {
            "status": F.when(F.col("content").isNull(), "too_large"),
            "xml_text": repair_xml_text(F.col("content")),
        }
    )
    parsed = parse_filings(members, keep_cols).withColumn(
        "lines", F.transform("lines", _normalize_numbers)
    )
    validated = parsed.withColumn(
        "status", F.coalesce("status", filing_status(mapping))
    )
    rows, counts = collapse_corrupt_zips(
        staged_form(mapping, validated, keep_cols), accepted=F.count_if(is_accepted)
    )

    landing_period = (F.date_format("delivered_at", fmt) for fmt in ("yyyy", "MM"))
    period = {
        name: F.coalesce(from_path, fallback)
        for (name, from_path), fallback in zip(
            parse_delivery_period().items(), landing_period
        )
    }
    filings = (
        rows.where(is_accepted)
        .drop("holds", "old_reason", "status")
        .withColumns(period)
    )
    stage(filings, counts["accepted"], mapping, staging_path, skip_known=True)

    previous = latest_attempts.selectExpr(
        *_ORIGIN, "status AS known_status", "attempt"
    ).hint("merge")
    changed = (
        rows.where("member_name <> ''")
        .join(previous, _ORIGIN, "left")
        .where("NOT status <=> known_status")
    )
    new_attempts = changed.selectExpr(
        *_ORIGIN, "old_reason", "status", "coalesce(attempt, 0) + 1 AS attempt"
    )
    new_attempts.write.parquet(_replays_path(rejects_path), mode="append")
    return read_replays(spark, rejects_path)


def replay_report(replays: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each retried member and, if recovered, its main staged fields and total of all amounts (``amount_sum``)."""
    amounts_sql = ", ".join(
        finite_or_zero(staged_name(key)) for key in staged_keys(staging)
    )
    report_cols = (
        "siren",
        CLOSING_DATE_COLUMN,
        "denomination",
        "amt_fl",
        "amt_di",
        "amt_ee",
    )
    sum_expr = f"aggregate(array({amounts_sql}), 0D, (total, amount) -> total + amount) AS amount_sum"
    staged = prefilter_by_bitmap(staging, replays, _ORIGIN).selectExpr(
        *_ORIGIN, *report_cols, sum_expr, *DELIVERY_COLUMNS
    )
    return replays.join(staged.hint("merge"), _ORIGIN, "left")
