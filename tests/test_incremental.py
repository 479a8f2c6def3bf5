"""Tests that upserts and streaming jobs match the batch result regardless of batch order or restarts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgermill.functions.metrics import Assumptions
from ledgermill.plans import ingest as ingest_module
from ledgermill.plans.financials import extract_candidates, full_table
from ledgermill.plans.ingest import read_quarantine
from ledgermill.plans.upsert import CurrentFinancials
from ledgermill.sources import tables
from ledgermill.sources.extract import ExtractLayout, parse_extract
from ledgermill.sources.landing_stream import stream_landing
from ledgermill.sources.staging import read_staging
from ledgermill.streaming.archives import start_ingest
from ledgermill.streaming.documents import (
    read_weekly_counts,
    start_delivery_monitor,
    start_new_documents,
)
from ledgermill.streaming.financials import start_financials
from ledgermill.streaming.progress import StreamConfig
from tests import by_hand, samples
from tests.comparing import assert_rows, read_table_rows
from tests.samples import (
    TRUNCATED_XML,
    MONTH_FOLDER,
    make_accounts_xml,
    make_delivery_archive,
    filing,
)


def append_and_read_stream(df, parity: int, source_dir: str):
    """Append rows whose first column has the given parity to `source_dir`, then read that directory as a stream."""
    df.where(F.col(df.columns[0]) % 2 == parity).write.parquet(
        source_dir, mode="append"
    )
    return df.sparkSession.readStream.schema(df.schema).parquet(source_dir)


def test_correction_can_change_selected_closing_date_for_year(
    spark, staging_of, tmp_path
):
    def read_current():
        return (
            CurrentFinancials(spark, str(tmp_path))
            .read()
            .select("filing_id", "C_IS_Sales", "first_batch", "last_batch")
        )

    table = CurrentFinancials(spark, str(tmp_path))
    first_batch_df = staging_of(
        filing(1, "1", "20201231", FL=9000.0, code_type_bilan="S"),
        filing(2, "1", "20200630", FL=5000.0),
        filing(3, "2", FL=1000.0),
    )
    table.merge_filings(first_batch_df, 1)
    assert_rows(read_current(), [(1, 9, 1, 1), (3, 1, 1, 1)])

    table.merge_filings(
        staging_of(
            filing(4, "1", "20201231", FL=2000.0),
            filing(5, "2", FL=7000.0),
            filing(6, "3"),
        ),
        2,
    )
    (changes_path,) = tmp_path.glob("rows-*02-*")
    assert_rows(
        spark.read.parquet(str(changes_path)).select("filing_id"), [(2,), (4,), (6,)]
    )

    table.merge_filings(first_batch_df, 1)
    table.merge_filings(first_batch_df, 3)
    assert_rows(read_current(), [(2, 5, 1, 2), (3, 1, 1, 1), (6, 0, 2, 2)])


def test_upsert_handles_out_of_order_batches_and_prunes_buckets(
    spark, sample_dir, tmp_path
):
    staging_df = tables.staging(spark, sample_dir)
    table = CurrentFinancials(spark, str(tmp_path), buckets=4)
    for batch_id in (1, 3, 2):
        table.merge_filings(
            staging_df.where(F.signum(F.year("delivered_at") - 2022) + 2 == batch_id),
            batch_id,
        )
    expected_df = full_table(staging_df)
    assert_rows(table.read().select(*expected_df.columns), expected_df.collect())

    def get_input_buckets(df) -> set[str]:
        return {path.split("/")[-2] for path in df.inputFiles()}

    key_df = spark.createDataFrame([expected_df.select("SIREN", "year").first()])
    assert (
        len(get_input_buckets(table.stored.read(covering=key_df))),
        len(get_input_buckets(table.read())),
    ) == (1, 4)


def test_sources_can_be_merged_in_separate_batches(spark, staging_of, tmp_path):
    layout = ExtractLayout(("SIREN", "Années de l'exercice", "FL sales", "CO assets"))
    lines_df = spark.createDataFrame(
        [(1, "1,2020,5,70"), (2, "1,2020,4,60")], "line_id bigint, csv_line string"
    )
    table = CurrentFinancials(spark, str(tmp_path))
    table.merge(extract_candidates(parse_extract(lines_df, layout)))
    table.merge_filings(staging_of(filing(1, "2", FL=3000.0, CO=9000.0)))
    table.merge_filings(staging_of(filing(2, "1", FL=8000.0)))
    actual_df = table.read().select("source", "C_IS_Sales", "BS_Actif", "filing_sales")
    assert_rows(actual_df, [("extract", 5, 70, 8), ("filing", 3, 9, 3)])


def test_merged_filing_and_extract_streams_match_batch_result(spark, odd_dir, tmp_path):
    staging_df = tables.staging(spark, odd_dir)
    lines_df = tables.read(spark, odd_dir, "extract_lines")
    assumptions = Assumptions(tax_rate=0.1, cash_weeks=9)
    config = StreamConfig(f"{tmp_path}/progress")
    for parity in (1, 0):
        extract_df = parse_extract(
            append_and_read_stream(lines_df, parity, f"{tmp_path}/lines"),
            tables.read_extract_layout(spark, odd_dir),
        )
        filings_df = append_and_read_stream(staging_df, parity, f"{tmp_path}/filings")
        start_financials(
            filings_df, extract_df, f"{tmp_path}/table", config, assumptions
        ).awaitTermination()
    expected_df = full_table(staging_df, tables.extract(spark, odd_dir), assumptions)
    assert_rows(
        CurrentFinancials(spark, f"{tmp_path}/table")
        .read()
        .select(*expected_df.columns),
        expected_df.collect(),
    )


def test_archives_are_staged_exactly_once_despite_crash_and_old_mtime(
    spark, mapping, tmp_path, monkeypatch
):
    def run_ingest():
        landing_df = stream_landing(spark, f"{tmp_path}/landing")
        config = StreamConfig(f"{tmp_path}/progress")
        start_ingest(
            landing_df, mapping, f"{tmp_path}/staging", f"{tmp_path}/rejects", config
        ).awaitTermination()

    def simulate_crash(*_):
        raise InterruptedError("between staging and quarantine")

    samples.write_files(
        tmp_path,
        {
            f"{MONTH_FOLDER}/a.zip": make_delivery_archive(
                make_accounts_xml("1", 1), TRUNCATED_XML
            ),
            "landing/a.txt": b"x",
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between staging"
    ):
        patch.setattr(ingest_module, "quarantine", simulate_crash)
        run_ingest()
    run_ingest()
    samples.write_files(
        tmp_path,
        {f"{MONTH_FOLDER}/old.zip": make_delivery_archive(make_accounts_xml("2", 1))},
    )
    os.utime(tmp_path / MONTH_FOLDER / "old.zip", (1e9, 1e9))
    run_ingest()
    assert_rows(
        read_staging(spark, f"{tmp_path}/staging").select("siren", "delivery_month"),
        [("1", "08"), ("2", "08")],
    )
    assert_rows(
        read_quarantine(spark, f"{tmp_path}/rejects").select("member_name", "reason"),
        [("1.xml", "bad_xml")],
    )


def test_documents_are_deduplicated_by_content_across_restarts(
    spark, odd_dir, tmp_path
):
    content_by_id = {
        row["document_id"]: row["xml_text"].encode()
        for row in read_table_rows(odd_dir, "filing_documents")
    }
    for parity in (0, 1, 0):
        documents_df = append_and_read_stream(
            tables.documents(spark, odd_dir), parity, f"{tmp_path}/inbox"
        )
        start_new_documents(
            documents_df, f"{tmp_path}/new", StreamConfig(f"{tmp_path}/progress")
        ).awaitTermination()
    output_rows = spark.read.parquet(f"{tmp_path}/new").collect()
    assert sorted(content_by_id[row.document_id] for row in output_rows) == sorted(
        set(content_by_id.values())
    )
    for row in output_rows:
        content = content_by_id[row.document_id]
        assert (row.xml_text.encode(), row.sha256, row.size_bytes) == (
            content,
            hashlib.sha256(content).hexdigest(),
            len(content),
        )


def test_late_documents_are_counted_in_their_delivery_week(
    spark, odd_dir, mapping, tmp_path
):
    for parity in (0, 1):
        documents_df = append_and_read_stream(
            tables.documents(spark, odd_dir), parity, f"{tmp_path}/inbox"
        )
        start_delivery_monitor(
            documents_df,
            mapping,
            f"{tmp_path}/weeks",
            StreamConfig(f"{tmp_path}/progress"),
        ).awaitTermination()
    counts = Counter()
    sizes = Counter()
    totals = Counter()
    for document, result in by_hand.documents(odd_dir):
        week_start = document["delivered_at"].date() - timedelta(
            days=document["delivered_at"].weekday()
        )
        counts[week_start, result.status] += 1
        sizes[week_start, result.status] += len(document["xml_text"].encode())
        totals[week_start] += 1
    expected = [
        (*key, count, sizes[key], count / totals[key[0]])
        for key, count in counts.items()
    ]
    assert_rows(read_weekly_counts(spark, f"{tmp_path}/weeks"), expected)
