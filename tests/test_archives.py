"""Tests for splitting a large inner ZIP across tasks. All archive corruption here is intentional."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermill.balance import ReconciliationError
from ledgermill.plans import ingest, job
from ledgermill.quality.deliveries import member_inventory
from ledgermill.sources import archives
from ledgermill.sources.landing import find_archives, read_landing
from ledgermill.sources.zip_index import ZIP_READ_ERRORS
from ledgermill.task_files import StorageError
from tests.comparing import assert_rows
from tests.samples import MONTH_FOLDER, make_accounts_xml, write_files, make_zip

MEMBERS = [
    (f"{index}.xml", make_accounts_xml(str(index), index).encode())
    for index in range(400)
]

# Mode -> (archive reader, inner ZIP compression method, max bytes of an inner ZIP a task may hold in memory).
READ_MODES = {
    "packed": (read_landing, zipfile.ZIP_DEFLATED, 1 << 20),
    "in_place": (find_archives, zipfile.ZIP_STORED, 1 << 20),
    "copied": (find_archives, zipfile.ZIP_DEFLATED, 10_000),
}


def unpack_in_single_task(
    content: bytes, split_threshold: int, spill_dir: str = ""
) -> dict[str, bytes] | None:
    """Return the members of an archive's only inner ZIP, or None if it is unreadable."""
    work_items = archives._ArchiveSplitter(split_threshold, spill_dir).open_outer(
        [archives._ArchiveRow("a.zip", None, content=content)]
    )
    rows = list(archives._inflate(work_items))
    if any(row.holds is None and not row.member_name for row in rows):
        return None
    return {row.member_name: row.content for row in rows if row.member_name}


@pytest.mark.parametrize("form", READ_MODES)
def test_large_inner_zip_is_split_across_tasks_and_fully_read_or_rejected(
    spark, tmp_path, monkeypatch, form
):
    reader, method, held_bytes = READ_MODES[form]
    monkeypatch.setattr(archives, "_HELD_BYTES", held_bytes)
    valid_zip = make_zip(("7.xml", "overwritten"), ("note.txt", "x"), *MEMBERS)
    corrupt_zip = make_zip(*MEMBERS, method=zipfile.ZIP_STORED).replace(
        b"<siren>3", b"<siren>4"
    )
    outer_zip = make_zip(
        ("sound.zip", valid_zip),
        ("damaged.zip", corrupt_zip),
        ("cut.zip", valid_zip[:-9]),
        method=method,
    )
    write_files(tmp_path, {f"{MONTH_FOLDER}/stock.zip": outer_zip})

    entries_df = archives.read_entries(reader(spark, str(tmp_path)), split_above=3000)
    collapsed_df, _ = archives.collapse_corrupt_zips(
        entries_df.withColumn("task", F.spark_partition_id())
    )
    entry_counts = {"": 3, "sound.zip": 400, "damaged.zip": None, "cut.zip": None}
    zip_rows = [(name, "", None, count) for name, count in entry_counts.items()]
    member_rows = [("sound.zip", *member, None) for member in MEMBERS]
    assert_rows(
        collapsed_df.select("inner_name", "member_name", "content", "holds"),
        zip_rows + member_rows,
    )
    assert (
        max(row["count"] for row in collapsed_df.groupBy("task").count().collect())
        < 400 / 8 * 1.3
    )


@pytest.mark.parametrize("held_bytes", [10_000, 1 << 20])
def test_decompresses_each_entry_once(tmp_path, monkeypatch, held_bytes):
    inner_zip = make_zip(*MEMBERS)
    decompressed_chunks = []
    original_read = zipfile.ZipExtFile._read1

    def read_and_record(stream, size):
        decompressed_chunks.append(original_read(stream, size))
        return decompressed_chunks[-1]

    monkeypatch.setattr(archives, "_HELD_BYTES", held_bytes)
    monkeypatch.setattr(zipfile.ZipExtFile, "_read1", read_and_record)
    assert unpack_in_single_task(
        make_zip(("lot.zip", inner_zip)), 3000, f"file:{tmp_path}"
    ) == dict(MEMBERS)
    assert sum(map(len, decompressed_chunks)) == len(inner_zip) + sum(
        len(content) for _, content in MEMBERS
    )


def test_spill_dir_failure_is_not_treated_as_corrupt_archive(monkeypatch):
    monkeypatch.setattr(archives, "_HELD_BYTES", 10_000)
    with pytest.raises(StorageError, match="nowhere://"):
        unpack_in_single_task(
            make_zip(("lot.zip", make_zip(*MEMBERS))), 3000, "nowhere://host/folder"
        )


@pytest.mark.filterwarnings("ignore:Overlapped entries")
@given(st.data(), st.sampled_from([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED]))
@settings(deadline=None, database=None, max_examples=1500)
def test_bit_flip_handling_matches_stdlib_zipfile(data, method):
    inner_zip = bytearray(
        make_zip(
            ("é.xml", "<a/>"), ("skip.txt", "x"), ("b.xml", "<b/>" * 9), method=method
        )
    )
    inner_zip[data.draw(st.integers(0, len(inner_zip) - 1))] ^= 1 << data.draw(
        st.integers(0, 7)
    )
    try:
        with zipfile.ZipFile(io.BytesIO(inner_zip)) as archive:
            expected = {
                name: archive.read(name)
                for name in archive.namelist()
                if name.endswith(".xml")
            }
    except ZIP_READ_ERRORS:
        expected = None
    for split_threshold in (10, 1 << 20):
        assert (
            unpack_in_single_task(
                make_zip(("lot.zip", bytes(inner_zip))), split_threshold
            )
            == expected
        )


def test_inventory_reports_size_and_digest_of_member_exceeding_spark_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "_BATCH_BYTES", 1 << 16)
    monkeypatch.setattr(archives, "_LONGEST_SPARK_VALUE", 1 << 20)
    members = [MEMBERS[0], ("huge.xml", bytes(range(256)) * 9000), ("empty.xml", b"")]
    write_files(tmp_path, {"a.zip": make_zip(("lot.zip", make_zip(*members)))})
    inventory_df = member_inventory(find_archives(spark, str(tmp_path))).select(
        "member_name", "size_bytes", "sha256"
    )
    assert_rows(
        inventory_df,
        [
            (name, len(content), hashlib.sha256(content).hexdigest())
            for name, content in members
        ],
    )


@pytest.mark.parametrize("lost", ["member_name = '1.xml'", "inner_name = 'lot.zip'"])
def test_missing_entry_fails_ingest_reconciliation(
    spark, settings, tmp_path, monkeypatch, lost
):
    def read_and_drop_entries(*args, **kwargs):
        return archives.read_entries(*args, **kwargs).where(f"NOT {lost}")

    monkeypatch.setattr(ingest, "read_entries", read_and_drop_entries)
    with pytest.raises(ReconciliationError, match="do not add up"):
        job.ingest_deliveries(spark, settings)
    assert not (tmp_path / "staging").exists()
