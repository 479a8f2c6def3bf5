"""Tests for staging table maintenance, the change feed and concurrent writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from threading import Lock

import pytest
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.__main__ import main
from ledgermill.operators.selection import unusable_filings
from ledgermill.plans import job
from ledgermill.sinks.staging import StagingTable
from ledgermill.sinks.versioned import CommitConflictError
from tests.comparing import assert_rows
from tests.samples import filing
from tests.test_layouts import select_test_accounts
from tests.test_versions import JUNE, MAY, ids, where


@pytest.fixture
def rows_of(staging_of):
    return lambda *rows: select_test_accounts(staging_of(*rows))


def test_clustering_reduces_file_overlap_without_emitting_changes(
    spark, rows_of, tmp_path
):
    table = StagingTable(spark, f"{tmp_path}/staging")
    table.append(rows_of(*(filing(i, str(i), delivered_at=MAY) for i in range(-20, 0))))
    for day in range(2):
        # Skew the key: a third of each day's filings share one agent's ID.
        filing_ids = range(day, 300, 2)
        table.append(
            rows_of(
                *(
                    filing(i, str(i if i % 3 else 150), delivered_at=JUNE)
                    for i in filing_ids
                )
            )
        )
    unclustered = table.delete(where("filing_id IN (-1, 7)"), "withdraw")
    main(["tidy", "--staging-path", table.path, "--most-overlap=1", "--most-deleted=1"])
    clustered = table.cluster(most_overlap=1)

    assert (clustered.version.number, clustered.version.operation) == (5, "cluster")
    assert_rows(clustered.read(), unclustered.read().collect())
    overlaps = [
        sorted(row.overlap for row in snap.overlaps("company").collect())
        for snap in (unclustered, clustered)
    ]
    assert overlaps == [[1, 2], [1, 1]]
    assert all(
        "month=06" in row.file
        for row in clustered.differing_from(unclustered).files.collect()
    )
    assert clustered.has_only_grown_since(unclustered)
    assert [df.inputFiles() for df in clustered.changes_since(unclustered)] == [[], []]

    table.delete(where("filing_id IN (2, 5)"), "withdraw")
    main(
        [
            "changes",
            "--staging-path",
            table.path,
            "--since=2",
            "--output-path",
            f"{tmp_path}/changes",
        ]
    )
    expected = [(i, "added", 1) for i in range(1, 300, 2) if i not in (5, 7)]
    changes_df = spark.read.parquet(f"{tmp_path}/changes").select(
        "filing_id", "change", "copies"
    )
    assert_rows(changes_df, [*expected, (-1, "removed", 1), (2, "removed", 1)])


def test_concurrent_commit_retries_unless_files_conflict(
    spark, rows_of, tmp_path, monkeypatch
):
    table = StagingTable(spark, str(tmp_path))
    write_note = storage.write_note

    def inject_concurrent_commit(operation) -> None:
        def write_after_operation(*args) -> None:
            monkeypatch.undo()
            operation()
            write_note(*args)

        monkeypatch.setattr(storage, "write_note", write_after_operation)

    table.start()
    inject_concurrent_commit(
        lambda: table.append(rows_of(filing(100)).withColumn("currency", F.lit("EUR")))
    )
    assert "currency" in table.append(rows_of(*map(filing, range(100)))).version.types
    table.delete(where("filing_id % 2 = 1"), "withdraw")

    inject_concurrent_commit(
        lambda: table.delete(where("filing_id % 4 = 2"), "withdraw")
    )
    with pytest.raises(CommitConflictError):
        table.purge()
    inject_concurrent_commit(lambda: table.append(rows_of(filing(104))))
    assert ids(table.purge().read()) == list(range(0, 105, 4))
    assert_rows(
        table.history(),
        enumerate("start append append withdraw withdraw append purge".split()),
    )


def test_concurrent_appends_preserve_all_rows(spark, rows_of, tmp_path, monkeypatch):
    table = StagingTable(spark, str(tmp_path))
    rename = storage.rename
    lock = Lock()

    def rename_with_lock(*args) -> None:
        with lock:
            rename(*args)

    monkeypatch.setattr(storage, "rename", rename_with_lock)
    table.start()
    with ThreadPoolExecutor() as pool:
        snapshots = pool.map(
            table.append,
            [rows_of(*map(filing, range(start, 90, 3))) for start in range(3)],
        )
    assert sorted(snapshot.version.number for snapshot in snapshots) == [1, 2, 3]
    assert ids(table.snapshot().read()) == list(range(90))


def test_range_partitioned_release_skips_files_unaffected_by_delivery(
    spark, settings, rows_of, tmp_path
):
    settings, table = replace(settings, rows_per_range=10), StagingTable(
        spark, settings.staging_path
    )
    old_filing_fields = {"delivered_at": datetime(2016, 5, 3), "FL": 9000.0}
    table.append(
        rows_of(
            filing(1, "900", "20151231", **old_filing_fields),
            filing(2, None, **old_filing_fields),
        )
    )
    job.republish(spark, settings)
    # Corrupt the 2016 files so that any attempt to read them fails.
    for path in (
        corrupted_paths := list(tmp_path.glob("staging/delivery_year=2016/*/part-*"))
    ):
        path.write_bytes(b"ruined")
    published_df = job.run(spark, settings).table
    assert corrupted_paths
    assert_rows(
        published_df.selectExpr("int(SIREN)", "_FL"), [(1, 5), (2, 6), (3, 7), (900, 9)]
    )
    rejects_df = spark.read.parquet(f"{settings.rejects_path}/filings")
    assert_rows(
        rejects_df.selectExpr("filing_id", "right(file_path, 5)"),
        [(2, None), (None, "a.zip")],
    )
