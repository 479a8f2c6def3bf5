"""Tests that Python worker memory stays bounded regardless of task size. All filings are synthetic."""

from __future__ import annotations

import tracemalloc
import zipfile
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam

from ledgermill.plans import job, steps
from ledgermill.plans.backfill import backfill
from ledgermill.plans.ingest import read_quarantine
from ledgermill.plans.resume import ResumableIngest
from ledgermill.plans.trial import job_settings
from ledgermill.sources import filings, tables
from tests.comparing import assert_rows
from tests.samples import MONTH_FOLDER, make_accounts_xml, make_zip

COMPANIES = range(1, 61)
SMALL_BATCH_BYTES = 3 << 20


def padded_xml(number: int, size: int = 20_000) -> str:
    return make_accounts_xml(str(number), number) + " " * size


@pytest.fixture
def peak(spark):
    """Return an accumulator that tracks the maximum value reported by any task."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    return spark.sparkContext.accumulator(0, MaxAccumulatorParam())


@pytest.fixture
def most_trees(peak, monkeypatch):
    """Track the peak number of parsed XML trees that a worker holds as Python objects."""
    parse_tree = filings._lay_out
    live_tree_ids = set()

    class TrackedTree(dict):
        def __init__(self, xml_text):
            super().__init__(parse_tree(xml_text))
            live_tree_ids.add(id(self))
            peak.add(len(live_tree_ids))

        def __del__(self):
            live_tree_ids.discard(id(self))

    monkeypatch.setattr(filings, "_lay_out", TrackedTree)
    return peak


def write_documents(spark, data_dir, xml_texts) -> str:
    documents_df = spark.createDataFrame(
        list(enumerate(xml_texts)), "document_id long, xml_text string"
    )
    documents_df.coalesce(1).write.parquet(
        tables.path(str(data_dir), "filing_documents")
    )
    return str(data_dir)


def test_parsing_bounds_live_trees_and_preserves_row_alignment(
    spark, tmp_path, most_trees
):
    xml_texts = [
        (None, "", "<bilans>")[number % 3] if number % 7 == 0 else padded_xml(number)
        for number in range(300)
    ]
    xml_texts[100] = padded_xml(100, 1 << 20)
    filtered_df = steps.filter_statement_pages(
        spark, write_documents(spark, tmp_path, xml_texts)
    )
    assert_rows(
        filtered_df.select("document_id"),
        [(number,) for number in range(300) if number % 7],
    )
    assert 0 < most_trees.value < 30


@pytest.fixture
def largest_batch(spark, peak, monkeypatch):
    """Track the size in bytes of the largest Arrow batch sent to a worker for unpacking or parsing."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    parse_batches = filings._lay_out_batches

    def record_batch_size(batch):
        peak.add(batch.nbytes)
        return batch

    def tracked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    def tracked_parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_batches(map(record_batch_size, batches))

    monkeypatch.setattr(dataframe_cls, "mapInArrow", tracked_map_in_arrow)
    monkeypatch.setattr(filings, "_lay_out_batches", tracked_parse_batches)
    return peak


@pytest.fixture
def bulky(spark, tmp_path, sample_dir) -> job.JobSettings:
    """Return settings for a job that reads 36 MB of archives from a single small Parquet file."""

    def make_archive(number: int) -> bytes:
        inner_zip = make_zip(
            ("0.xml", padded_xml(number, 600_000)), method=zipfile.ZIP_STORED
        )
        return make_zip(("lot.zip", inner_zip), method=zipfile.ZIP_STORED)

    files = [
        (f"{MONTH_FOLDER}/{number}.zip", make_archive(number)) for number in COMPANIES
    ]
    path = f"{tmp_path}/landing"
    spark.createDataFrame(files, "file_path string, file_bytes binary").coalesce(
        1
    ).write.parquet(path)
    return replace(job_settings(spark, sample_dir), landing_table=path)


def test_backfill_limits_arrow_batch_size(spark, sample_dir, bulky, largest_batch):
    job.run(
        spark, replace(bulky, archive_folder=None, archive_file=f"{MONTH_FOLDER}/1.zip")
    )
    changes_df = backfill(
        spark,
        bulky,
        replace(job_settings(spark, sample_dir), landing_table=bulky.landing_table),
    )
    expected = [
        (f"{number:09}", "kept" if number == 1 else "new") for number in COMPANIES
    ]
    assert_rows(changes_df.select("SIREN", "change"), expected)
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_resumable_ingest_limits_arrow_batch_size(
    spark, tmp_path, mapping, bulky, largest_batch
):
    ingest = ResumableIngest(
        mapping, bulky.staging_path, bulky.rejects_path, f"{tmp_path}/ledger"
    )
    ingest.run(spark.read.parquet(bulky.landing_table))
    assert_rows(
        ingest.report(spark),
        [(f"{MONTH_FOLDER}/{number}.zip", "done", 1, 0, 1) for number in COMPANIES],
    )
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_refresh_limits_arrow_batch_size(spark, bulky, largest_batch):
    changes_df = job.refresh(spark, bulky)
    assert_rows(
        changes_df.select("SIREN", "change"),
        [(f"{number:09}", "new") for number in COMPANIES],
    )
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_attach_identity_bounds_live_trees(spark, tmp_path, sample_dir, most_trees):
    data_dir = write_documents(spark, tmp_path, map(padded_xml, range(100)))
    tables.read(spark, sample_dir, "code_mapping").write.parquet(
        tables.path(data_dir, "code_mapping")
    )
    accounts_df = steps.attach_identity(spark, data_dir).select(
        "document_id", "siren", "amt_fl"
    )
    assert_rows(
        accounts_df, [(number, str(number), float(number)) for number in range(100)]
    )
    assert 0 < most_trees.value < 30


def test_ingest_limits_arrow_batch_size_and_restores_session_conf(
    spark, bulky, largest_batch
):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    staged_df = job.ingest_deliveries(spark, bulky)
    assert_rows(
        staged_df.select("siren", "amt_fl"),
        [(str(number), float(number)) for number in COMPANIES],
    )
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


@pytest.fixture
def most_bytes(spark, peak, monkeypatch):
    """Track a worker's peak Python heap usage in bytes while unpacking, excluding its input batches."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def trace_memory(func, batches):
        # Measure only the second pass, because the first also imports modules.
        yield from func(batches)
        tracemalloc.start()
        try:
            for _ in func(batches):
                peak.add(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    def tracked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: trace_memory(func, list(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", tracked_map_in_arrow)
    return peak


def test_resumed_ingest_limits_buffered_output(
    spark, tmp_path, mapping, bulky, most_bytes
):
    ingest = ResumableIngest(
        mapping, bulky.staging_path, bulky.rejects_path, f"{tmp_path}/ledger"
    )
    archives_df = spark.read.parquet(bulky.landing_table)
    ingest.run(archives_df.where(archives_df.file_path.endswith("/1.zip")))
    ingest.run(archives_df)
    expected = [
        (f"{MONTH_FOLDER}/{number}.zip", "done", 1, 0, min(number, 2))
        for number in COMPANIES
    ]
    assert_rows(ingest.report(spark), expected)
    assert 0 < most_bytes.value < SMALL_BATCH_BYTES


def test_refresh_reads_large_archive_without_copying(
    spark, tmp_path, sample_dir, most_bytes
):
    def make_stored_zip(*entries) -> bytes:
        return make_zip(*entries, method=zipfile.ZIP_STORED)

    large_zip = make_stored_zip(
        *(
            (f"{i}.zip", make_stored_zip(("0.xml", padded_xml(i, 200_000))))
            for i in COMPANIES
        )
    )
    contents = {
        "blank": b"",
        "short": b"PK",
        "stock": large_zip,
        "absent": None,
        "empty": make_stored_zip(),
        "cut": large_zip[:900],
    }
    files = [
        (f"{MONTH_FOLDER}/{name}.zip", content) for name, content in contents.items()
    ]
    path = f"{tmp_path}/landing"
    spark.createDataFrame(files, "file_path string, file_bytes binary").coalesce(
        1
    ).write.parquet(path)
    settings = replace(job_settings(spark, sample_dir), landing_table=path)

    changes_df = job.refresh(spark, settings)
    assert_rows(
        changes_df.select("SIREN", "change"),
        [(f"{number:09}", "new") for number in COMPANIES],
    )
    rejects_df = read_quarantine(spark, f"{settings.rejects_path}/archives").select(
        "file_path", "reason"
    )
    unreadable_names = ("blank", "short", "absent", "cut")
    assert_rows(
        rejects_df,
        [(f"{MONTH_FOLDER}/{name}.zip", "bad_archive") for name in unreadable_names],
    )
    assert 0 < most_bytes.value < len(large_zip) / 4


def test_ingest_bounds_memory_for_highly_compressed_zip(
    spark, tmp_path, sample_dir, most_bytes
):
    members = [(f"{number}.xml", padded_xml(number, 400_000)) for number in COMPANIES]
    valid_zip = make_zip(*members, method=zipfile.ZIP_DEFLATED)
    # Corrupt the archive: the last member's local header name no longer matches the central directory.
    corrupt_zip = valid_zip.replace(b"60.xml", b"61.xml", 1)
    files = [
        (
            f"{MONTH_FOLDER}/a.zip",
            make_zip(("sound.zip", valid_zip), ("damaged.zip", corrupt_zip)),
        )
    ]
    path = f"{tmp_path}/in"
    spark.createDataFrame(files, "file_path string, file_bytes binary").write.parquet(
        path
    )
    settings = replace(job_settings(spark, sample_dir), landing_table=path)

    staged_df = job.ingest_deliveries(spark, settings)
    assert_rows(
        staged_df.select("inner_name", "siren"),
        [("sound.zip", str(number)) for number in COMPANIES],
    )
    rejects_df = read_quarantine(spark, f"{settings.rejects_path}/archives").select(
        "inner_name", "member_name", "reason"
    )
    assert_rows(rejects_df, [("damaged.zip", "", "bad_archive")])
    assert 0 < most_bytes.value < SMALL_BATCH_BYTES
