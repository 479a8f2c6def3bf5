"""Tests for the versioned staging table: atomic commits, deletion vectors, the stored schema and zone maps."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.balance import ReconciliationError
from ledgermill.functions.keys import DELIVERY_COLUMNS
from ledgermill.plans import job
from ledgermill.plans.compaction import compact_in_place
from ledgermill.plans.retraction import Retraction
from ledgermill.sinks import versioned
from ledgermill.sinks.staging import StagingTable
from ledgermill.sources.staging import read_staging
from tests.comparing import assert_rows
from tests.samples import MONTH_FOLDER, filing
from tests.test_plans import count_plan_nodes

MAY = datetime(2021, 5, 3)
JUNE = datetime(2021, 6, 14)


@pytest.fixture
def rows_of(staging_of):
    """Return a factory for staging DataFrames with only a few columns, to keep these tests fast."""
    columns = (
        "filing_id",
        "siren",
        "date_cloture_exercice",
        "amt_fl",
        "delivered_at",
        *DELIVERY_COLUMNS,
    )
    return lambda *rows: staging_of(*rows).select(*columns)


def ids(df) -> list[int]:
    return sorted(row.filing_id for row in df.select("filing_id").collect())


def get_data_file_mtimes(table_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in table_dir.glob("delivery_year=*/*/part-*")
    }


def where(condition: str):
    return lambda snapshot: snapshot.read(positions=True).where(condition)


def stop(*_):
    raise InterruptedError


def test_all_versions_stay_readable_and_data_files_are_immutable(
    spark, rows_of, tmp_path
):
    table_dir = tmp_path / "staged 100% é"
    table = StagingTable(spark, str(table_dir))
    initial_filings = [filing(i, str(i // 2), delivered_at=MAY) for i in range(1200)]
    table.append(rows_of(*initial_filings, initial_filings[0]))
    v2_df = table.append(
        rows_of(
            filing(2000, delivered_at=JUNE) | {"delivery_month": "[6] %", "amt_fl": 1.0}
        )
    ).read()
    mtimes_before = get_data_file_mtimes(table_dir)
    table.delete(where("filing_id % 3 = 1"), "first")
    table.delete(where("filing_id % 5 = 4 OR filing_id = 2000"), "second")
    table.delete(where("false"), "idle")
    compact_in_place(table)
    table.restore(3)
    assert get_data_file_mtimes(table_dir) == mtimes_before

    all_ids = [0, *range(1200), 2000]
    v3_ids = [i for i in all_ids if i % 3 != 1]
    v4_ids = [i for i in v3_ids[:-1] if i % 5 != 4]
    compacted_ids = sorted({i // 2: i for i in reversed(v4_ids)}.values())
    expected = [all_ids[:-1], all_ids, v3_ids, v4_ids, v4_ids, compacted_ids, v3_ids]
    assert [
        ids(read_staging(spark, str(table_dir), version=version))
        for version in range(1, 8)
    ] == expected
    assert table.snapshot(0).read().isEmpty()
    assert (table.snapshot().count(), ids(v2_df)) == (len(v3_ids), all_ids)
    assert v2_df.where("filing_id = 2000").first().delivery_month == "[6] %"
    assert ids(table.snapshot(7).without(table.snapshot(4))) == sorted(
        set(v3_ids) - set(v4_ids)
    )
    operations = "start append append first second idle compact restore".split()
    assert_rows(table.history(), enumerate(operations))
    with pytest.raises(FileNotFoundError, match="no version 8"):
        table.snapshot(8)

    purged_df = table.purge().read()
    assert (
        ids(purged_df) == v3_ids
        and count_plan_nodes(purged_df.select("*"), "Scan") == 1
    )
    assert (
        table.unused_files().count() == len(mtimes_before) - 1
        and table.unused_files(versions=2).isEmpty()
    )


def test_interrupted_or_conflicting_commit_is_not_visible(
    spark, rows_of, tmp_path, monkeypatch
):
    table = StagingTable(spark, str(tmp_path))
    observed_counts = []
    table.start()

    def record_count_and_interrupt(*_):
        observed_counts.append(read_staging(spark, str(tmp_path)).count())
        stop()

    df = rows_of(filing(1), filing(2))
    for operation in (
        lambda: table.append(df),
        lambda: table.delete(where("filing_id = 1"), "withdraw"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "write_note", record_count_and_interrupt)
            operation()
        operation()
    with pytest.raises(ReconciliationError, match="5 were due"):
        table.append(rows_of(filing(3)), expected_rows=5)
    with pytest.raises(OSError, match="version-000000000003"):
        table.delete(
            lambda snapshot: table.append(rows_of(filing(4)))
            and where("true")(snapshot),
            "overtaken",
        )
    assert (observed_counts, ids(read_staging(spark, str(tmp_path)))) == (
        [0, 2],
        [2, 4],
    )


def test_converts_plain_parquet_and_stores_schema(
    spark, rows_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MOST_MANIFESTS", 2)
    rows_of(filing(1, FL=1.0)).write.partitionBy(*DELIVERY_COLUMNS).parquet(
        f"{tmp_path}/plain"
    )
    table = StagingTable(spark, f"{tmp_path}/plain")
    table.append(rows_of(filing(2)).drop("amt_fl").withColumn("currency", F.lit("EUR")))
    monkeypatch.setattr(versioned, "columns_in_files", stop)
    assert len(table.append(rows_of(filing(3, FL=3.0))).version.manifests) == 2
    staging_df = read_staging(spark, table.path).select(
        "filing_id", "amt_fl", "currency", "delivery_month"
    )
    assert_rows(
        staging_df, [(1, 1, None, "08"), (2, None, "EUR", "08"), (3, 3, None, "08")]
    )
    assert "currency" not in table.snapshot(0).read().columns
    for column in ("amt_fl", "Currency"):
        with pytest.raises(TypeError, match=table.path):
            table.append(rows_of(filing(4)).withColumn(column, F.lit("text")))
    monkeypatch.undo()
    rows_of(filing(1)).write.parquet(f"{tmp_path}/flat")
    with pytest.raises(ValueError, match="not partitioned"):
        StagingTable(spark, f"{tmp_path}/flat").start()


def test_retraction_skips_files_outside_date_range(spark, rows_of, tmp_path):
    table = StagingTable(spark, f"{tmp_path}/staging")
    table.append(rows_of(filing(1, delivered_at=MAY), filing(2, delivered_at=JUNE)))
    # Corrupt the May file so that any attempt to read it fails.
    for path in tmp_path.glob("staging/*/delivery_month=05/part-*"):
        path.write_bytes(b"ruined")
    assert ids(
        Retraction(table.path, f"{tmp_path}/withdrawn", JUNE.date(), JUNE.date()).run(
            spark
        )
    ) == [2]
    assert table.snapshot().count() == 1


def test_retracts_single_day_of_ingested_archives(spark, settings, rows_of, tmp_path):
    for day, name in ((5, "a.zip"), (6, "b.zip")):
        os.utime(
            tmp_path / MONTH_FOLDER / name,
            (0, datetime(2024, 8, day, 12, tzinfo=timezone.utc).timestamp()),
        )
    job.ingest_deliveries(spark, settings)
    StagingTable(spark, settings.staging_path).append(
        rows_of(filing(1, "9", FL=9000.0)).drop("delivered_at")
    )
    day = date(2024, 8, 5)
    with pytest.raises(ValueError, match="1 rows .* have no delivered_at"):
        job.retract(spark, settings, day, day)
    changes_df = job.retract(
        spark, replace(settings, versioned_output=True), day, day, skip_undated=True
    )
    expected = [
        (1, "removed", 5, None),
        (2, "replaced", 6, 8),
        (3, "kept", 7, 7),
        (9, "kept", 9, 9),
    ]
    assert_rows(
        changes_df.selectExpr("int(SIREN)", "change", "old_sales", "C_IS_Sales"),
        expected,
    )
