"""Tests for ingestion from the landing area to staging, including resuming interrupted runs."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermill.plans import ingest as ingest_module
from ledgermill.plans import queries as plans
from ledgermill.plans import steps
from ledgermill.plans.ingest import ingest, read_quarantine
from ledgermill.plans.resume import ResumableIngest
from ledgermill.quality import queries as quality
from ledgermill.sources import archives as archives_module
from ledgermill.sources import tables
from ledgermill.sources.archives import unpack
from ledgermill.sources.landing import find_archives
from ledgermill.sources.landing_stream import stream_landing
from ledgermill.sources.mapping import CodeMapping, MappedAccount, read_mapping
from ledgermill.sources.staging import read_staging
from ledgermill.streaming.archives import start_ingest
from ledgermill.streaming.progress import StreamConfig
from tests import by_hand, samples
from tests.comparing import assert_rows, read_table_rows


def list_paths(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def make_archive_df(spark, content: bytes):
    return spark.createDataFrame(
        [(f"{samples.MONTH_FOLDER}/a.zip", content)],
        "file_path string, file_bytes binary",
    )


def test_members_are_listed_with_size_and_digest(spark, odd_dir):
    entries = [
        entry
        for file in read_table_rows(odd_dir, "delivery_files")
        for entry in by_hand.iter_archive_members(file)
    ]
    members = [
        (*origin, len(data), hashlib.sha256(data).hexdigest())
        for *origin, data in entries
        if data is not None
    ]
    assert_rows(quality.unpack_archives(spark, odd_dir), members)
    counts = [
        count
        for file in read_table_rows(odd_dir, "delivery_files")
        for count in by_hand.count_members(file)
    ]
    assert any(count == 0 for _, _, count in counts)
    assert_rows(steps.filter_members(spark, odd_dir), counts)


def test_inventory_detects_duplicates_and_verifies_checksums(spark, odd_dir):
    files = {
        file["file_path"]: file["file_bytes"]
        for file in read_table_rows(odd_dir, "delivery_files")
    }
    expected = [
        (
            path,
            {".zip": "archive", ".md5": "checksum"}.get(path[-4:], "other"),
            *by_hand.parse_delivery_folders(path),
            len(content),
            min(other_path for other_path in files if files[other_path] == content),
            (
                files[f"{path}.md5"][:32].lower()
                == hashlib.md5(content).hexdigest().encode()
                if f"{path}.md5" in files
                else None
            ),
        )
        for path, content in files.items()
    ]
    assert_rows(quality.delivery_inventory(spark, odd_dir), expected)
    archives = [row for row in expected if row[1] == "archive"]
    assert_rows(
        steps.scan_archives(spark, odd_dir).drop("modified_at"),
        [(row[0], row[4]) for row in archives],
    )
    assert_rows(
        steps.delivery_partitions(spark, odd_dir),
        [(row[0], *row[2:4]) for row in archives],
    )


def test_every_member_is_staged_or_rejected(spark, odd_dir):
    staged, rejects = by_hand.compute_expected_ingest(odd_dir)
    assert len({reject["reason"] for reject in rejects}) == 8
    assert_rows(plans.ingest_filings(spark, odd_dir), staged)
    assert_rows(plans.ingest_rejects(spark, odd_dir), rejects)


def test_filesystem_ingest_matches_expected_staging_in_all_columns(
    spark, odd_dir, mapping, tmp_path
):
    samples.write_files(
        tmp_path,
        {
            row["file_path"]: row["file_bytes"]
            for row in read_table_rows(odd_dir, "delivery_files")
        },
    )
    totals = ingest(
        find_archives(spark, f"{tmp_path}/landing"),
        mapping,
        f"{tmp_path}/staging",
        f"{tmp_path}/rejects",
    )

    staged, rejects = by_hand.compute_expected_ingest(odd_dir)
    rel_path = F.regexp_replace("file_path", "^.*?/landing/", "landing/")
    assert {
        total[:2]: total.records for total in totals
    } == by_hand.count_delivery_outcomes(odd_dir)
    staging_df = read_staging(spark, f"{tmp_path}/staging")
    assert set(staging_df.columns) == {*staged[0], "delivered_at"}
    assert_rows(
        staging_df.dropna(subset="delivered_at")
        .drop("delivered_at")
        .withColumn("file_path", rel_path),
        staged,
    )
    assert_rows(
        read_quarantine(spark, f"{tmp_path}/rejects").withColumn("file_path", rel_path),
        rejects,
    )
    assert (tmp_path / "staging/delivery_year=2024/delivery_month=08").is_dir()


def test_empty_batch_writes_nothing(spark, mapping, tmp_path):
    totals = ingest(
        make_archive_df(spark, samples.make_zip()),
        mapping,
        f"{tmp_path}/staging",
        f"{tmp_path}/rejects",
    )
    assert totals == [("files", "passed", 1, None)]
    assert not list_paths(tmp_path)
    assert (
        read_staging(spark, f"{tmp_path}/staging", mapping.keys)
        .select("file_path", "amt_di")
        .isEmpty()
    )


def test_folder_takes_precedence_over_archive_path(spark, odd_dir):
    def find_paths(folder, archive):
        return [
            row.file_path
            for row in find_archives(
                spark, folder, archive, packed=landing_df
            ).collect()
        ]

    landing_df = tables.read_landing(spark, odd_dir)
    valid_path = f"{samples.MONTH_FOLDER}/sound.zip"
    assert find_paths(None, valid_path) == [valid_path]
    assert find_paths("landing/elsewhere/", valid_path) == ["landing/elsewhere/cut.zip"]
    assert find_paths("landing/else", None) == []
    with pytest.raises(ValueError, match="Name an archive"):
        find_paths(None, None)


@pytest.mark.parametrize("inner_zips", [1, 400])
def test_large_archive_is_distributed_across_partitions(spark, inner_zips):
    inner = samples.make_zip(
        *((f"{i}.xml", samples.make_filing_xml()) for i in range(400 // inner_zips))
    )
    archive_df = make_archive_df(
        spark, samples.make_zip(*((f"{i}.zip", inner) for i in range(inner_zips)))
    )
    partition_sizes = [
        row["count"]
        for row in unpack(archive_df, split_above=10_000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 100


def test_oversized_inner_zip_is_fully_unpacked_or_rejected(spark):
    # The last member of the second ZIP is deliberately corrupted.
    members = [(f"{i}.xml", bytes(17 << 20)) for i in range(4)] + [
        ("last.xml", "<intact/>")
    ]
    inner = samples.make_zip(*members, method=zipfile.ZIP_STORED)
    archive = samples.make_zip(
        ("sound.zip", inner), ("damaged.zip", inner.replace(b"<intact/>", b"<broken/>"))
    )
    counts_df = (
        unpack(make_archive_df(spark, archive))
        .groupBy("inner_name")
        .agg(F.count("*"), F.count("content"))
    )
    assert_rows(counts_df, [("sound.zip", 5, 5), ("damaged.zip", 1, 0)])


def test_rejects_only_member_exceeding_spark_value_size_limit(
    spark, mapping, monkeypatch
):
    monkeypatch.setattr(archives_module, "_BATCH_BYTES", 1 << 16)
    monkeypatch.setattr(archives_module, "_LONGEST_SPARK_VALUE", 1 << 20)
    valid_xml = samples.make_accounts_xml("1", 1)
    inner = samples.make_zip(
        ("a.xml", valid_xml),
        ("huge.xml", valid_xml + " " * (1 << 20)),
        ("b.xml", valid_xml),
    )
    result = ingest_module.parse_and_validate(
        make_archive_df(spark, samples.make_zip(("lot.zip", inner))), mapping
    )
    expected = [("a.xml", "accepted"), ("huge.xml", "too_large"), ("b.xml", "accepted")]
    assert_rows(result.rows.select("member_name", "status"), expected)


def test_incorrect_declared_size_does_not_drop_members(spark):
    # Patch the central directory entry to declare an uncompressed size of 3 GB.
    inner = samples.make_zip(
        ("a.xml", samples.make_filing_xml()), ("b.xml", samples.make_filing_xml())
    )
    size_offset = inner.index(b"PK\x01\x02") + 24
    patched_zip = (
        inner[:size_offset]
        + (3_000_000_000).to_bytes(4, "little")
        + inner[size_offset + 4 :]
    )
    members_df = unpack(
        make_archive_df(spark, samples.make_zip(("forged.zip", patched_zip)))
    )
    assert_rows(
        members_df.select("member_name", "content"),
        [(f"{name}.xml", samples.make_filing_xml().encode()) for name in "ab"],
    )


def test_parallel_range_reads_unpack_all_archive_entries(spark, tmp_path):
    inner = samples.make_zip(("a.xml", samples.make_filing_xml()))
    samples.write_files(
        tmp_path,
        {"stock.zip": samples.make_zip(*((f"{i}.zip", inner) for i in range(300)))},
    )
    members_df = unpack(
        find_archives(spark, archive=f"{tmp_path}/stock.zip"), range_bytes=1000
    )
    assert_rows(
        members_df.select("inner_name", "member_name"),
        [(f"{i}.zip", "a.xml") for i in range(300)],
    )


def write_huge_archive(path: Path) -> None:
    """Write a sparse archive whose single inner ZIP has 2.2 GB of zero padding between its two XML members."""

    class SparseFile(io.FileIO):
        def write(self, data) -> int:
            if len(data) < 1 << 20:
                return super().write(data)
            self.seek(len(data), io.SEEK_CUR)
            return len(data)

    with SparseFile(path, "w") as file, zipfile.ZipFile(file, "w") as outer:
        with outer.open("lot.zip", "w", force_zip64=True) as entry, zipfile.ZipFile(
            entry, "w"
        ) as inner:
            inner.writestr("first.xml", samples.make_accounts_xml("5", 1))
            with inner.open("padding.bin", "w", force_zip64=True) as padding:
                for _ in range(66):
                    padding.write(bytes(1 << 25))
            inner.writestr("last.xml", samples.make_accounts_xml("6", 1))


@pytest.fixture(scope="module")
def awkward_landing(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    names = ["a.zip", "_b.zip", ".c.zip", "_late/d.zip", "12:30 [é] %20+.zip"]
    files = {
        name: samples.make_delivery_archive(samples.make_accounts_xml(str(i), 1))
        for i, name in enumerate(names)
    }
    files |= {"empty.zip": b""} | {f"day{i}/deeper/note.txt": b"" for i in range(20)}
    samples.write_files(folder / samples.MONTH_FOLDER, files)
    write_huge_archive(folder / samples.MONTH_FOLDER / "huge.zip")
    assert (folder / samples.MONTH_FOLDER / "huge.zip").stat().st_size > 2**31
    return f"{folder}/landing"


@pytest.mark.parametrize("mode", ["batch", "resumed", "streaming"])
def test_archives_are_discovered_regardless_of_name_or_size(
    spark, mapping, awkward_landing, tmp_path, mode
):
    output_paths = (f"{tmp_path}/staging", f"{tmp_path}/rejects")
    if mode == "batch":
        ingest(find_archives(spark, awkward_landing), mapping, *output_paths)
    elif mode == "resumed":
        ResumableIngest(mapping, *output_paths, f"{tmp_path}/ledger").run(
            find_archives(spark, awkward_landing)
        )
    else:
        config = StreamConfig(f"{tmp_path}/progress")
        start_ingest(
            stream_landing(spark, awkward_landing), mapping, *output_paths, config
        ).awaitTermination()
    assert_rows(
        read_staging(spark, output_paths[0]).select("siren"),
        [(str(i),) for i in range(7)],
    )
    rejects_df = read_quarantine(spark, output_paths[1]).selectExpr(
        "substring_index(file_path, '/', -1)", "reason"
    )
    assert_rows(rejects_df, [("empty.zip", "bad_archive")])


@pytest.mark.parametrize(
    ("accounts", "message"),
    [
        ([("FL", "FL", 3)], "lacks DI"),
        ([("DI", "DI", 1), ("FL", "FL", 3), ("fl", "FM", 3)], "repeats the keys FL"),
        ([("DI", "DI", 0)], "outside 1 to 4"),
        ([("DI", "DI", 1), ("FL", "FL", 5)], "outside 1 to 4 for FL"),
        ([("DI", None, 1)], "without an account key or a line code"),
    ],
)
def test_invalid_mapping_raises(accounts, message):
    with pytest.raises(ValueError, match=message):
        CodeMapping(tuple(MappedAccount(*account) for account in accounts))


def test_mapping_table_includes_staging_column_names(spark, odd_dir):
    rows = read_table_rows(odd_dir, "code_mapping")
    expected = [
        row | {"amount_column": f"amt_{row['account_key'].lower()}"} for row in rows
    ]
    assert_rows(plans.load_mapping(spark, odd_dir), expected)


def test_reads_mapping_from_csv(spark, tmp_path):
    (tmp_path / "mapping.csv").write_text(
        "key,col_number,starting_from\nDI,1,DI\n1A,2,CO\n"
    )
    assert read_mapping(spark, f"{tmp_path}/mapping.csv").accounts == (
        ("DI", "DI", 1),
        ("1A", "CO", 2),
    )


def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, mapping, tmp_path, monkeypatch
):
    archives_df = tables.read_archives(spark, odd_dir)
    job = ResumableIngest(
        mapping, f"{tmp_path}/staging", f"{tmp_path}/rejects", f"{tmp_path}/ledger", 4
    )
    append_staging = ingest_module.append_staging
    appends = []

    def fail_after_second_append(*args):
        appends.append(append_staging(*args))
        if len(appends) == 2:
            raise InterruptedError

    monkeypatch.setattr(ingest_module, "append_staging", fail_after_second_append)
    with pytest.raises(InterruptedError):
        job.run(archives_df)
    processed_count = job.ledger(spark).count()
    assert 0 < processed_count < archives_df.count()
    assert job.run(archives_df) == archives_df.count() - processed_count

    written_paths = list_paths(tmp_path)
    assert job.run(archives_df) == 0
    assert list_paths(tmp_path) == written_paths

    staged, rejects = by_hand.compute_expected_ingest(odd_dir)
    archive_errors = {
        reject["file_path"]: reject["reason"]
        for reject in rejects
        if not reject["inner_name"]
    }
    counts = [Counter(row["file_path"] for row in rows) for rows in (staged, rejects)]
    expected = [
        (
            path,
            archive_errors.get(path, "done"),
            counts[0][path],
            counts[1][path],
            1 if i < processed_count else 2,
        )
        for i, path in enumerate(sorted(row.file_path for row in archives_df.collect()))
    ]
    assert_rows(job.report(spark), expected)


def test_resume_skips_processed_archives(spark, mapping, tmp_path):
    job = ResumableIngest(
        mapping, f"{tmp_path}/staging", f"{tmp_path}/rejects", f"{tmp_path}/ledger"
    )
    large_archive = samples.make_delivery_archive(
        *(samples.make_accounts_xml(str(i), 1) for i in range(50))
    )
    samples.write_files(tmp_path, {f"{samples.MONTH_FOLDER}/b.zip": large_archive})
    assert job.run(find_archives(spark, f"{tmp_path}/landing")) == 1

    samples.write_files(
        tmp_path,
        {
            f"{samples.MONTH_FOLDER}/{name}.zip": samples.make_delivery_archive(
                samples.make_filing_xml()
            )
            for name in "ac"
        },
    )
    # Corrupt the processed archive so that reading it again would produce a reject.
    samples.write_files(tmp_path, {f"{samples.MONTH_FOLDER}/b.zip": b"spoilt"})
    assert job.run(find_archives(spark, f"{tmp_path}/landing")) == 2
    assert read_quarantine(spark, job.rejects_path).isEmpty()
    assert read_staging(spark, job.staging_path).count() == 52
