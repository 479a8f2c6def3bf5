"""Check that a run reconciles all its input on any file system and does not publish if reconciliation fails."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgermill.balance import ReconciliationError, ControlTotal
from ledgermill.plans import job
from ledgermill.plans.controls import Audit, WriteStats, checksum
from ledgermill.plans.financials import full_table
from ledgermill.sources.landing import list_landing
from tests.comparing import assert_rows
from tests.samples import (
    MONTH_FOLDER,
    make_accounts_xml,
    make_delivery_archive,
    filing,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path) -> str:
    """Mount tmp_path at a ViewFS URI that resolves only through this session's Hadoop configuration."""
    host = f"store{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{host}.link./data", tmp_path.as_uri())
    yield f"viewfs://{host}/data"
    spark.conf.unset(f"fs.viewfs.mounttable.{host}.link./data")


def test_run_on_viewfs_reconciles_all_input(spark, settings, store, tmp_path):
    extra_files = {
        "_c +1%.zip": make_delivery_archive(
            make_accounts_xml("1", 4000, closing="20200630")
        ),
        "empty.zip": b"",
        "a.zip.md5": b"0",
    }
    write_files(tmp_path / MONTH_FOLDER, extra_files)
    write_files(
        tmp_path,
        {"_extract.csv": (tmp_path / "extract.csv").read_bytes() + b"4,2020,1.5,9\n\n"},
    )
    outputs = {
        name: f"{store}/{name}"
        for name in ("staging_path", "output_path", "rejects_path", "totals_path")
    }
    inputs = {
        "archive_folder": f"{store}/landing",
        "extract_file": f"{store}/_extract.csv",
    }
    release = job.run(spark, replace(settings, merge=True, **inputs, **outputs))

    assert_rows(
        release.table.selectExpr("int(SIREN)", "_FL"), [(1, 5), (2, 6), (3, 1), (4, 2)]
    )
    totals = {
        "files": {"ignored": (1, None), "bad_archive": (1, None), "passed": (3, None)},
        "inner_zips": {"passed": (3, None)},
        "members": {"bad_xml": (1, None), "passed": (6, None)},
        "staging": {
            "bad_key": (1, 0),
            "outranked": (1, 8),
            "other_closing": (1, 4),
            "passed": (3, 18),
        },
        "extract": {
            "bad_record": (1, 0),
            "bad_key": (1, 3),
            "outranked": (1, 1.5),
            "passed": (2, 3),
        },
        "merge": {"displaced": (1, 7), "passed": (4, 14)},
    }
    assert_rows(
        release.totals,
        [
            (stage, outcome, *total)
            for stage in totals
            for outcome, total in totals[stage].items()
        ],
    )
    landing_paths = [
        row.file_path for row in list_landing(spark, f"{store}/landing").collect()
    ]
    assert f"{store}/{MONTH_FOLDER}/_c +1%.zip" in landing_paths


@pytest.mark.parametrize("versioned", [False, True])
def test_release_is_not_published_when_reconciliation_fails(
    spark, settings, staging_of, monkeypatch, versioned
):
    settings = replace(
        settings,
        totals_path=f"{settings.rejects_path}-totals",
        versioned_output=versioned,
    )
    job.publish(
        staging_of(filing(1, "9")),
        None,
        settings.output_path,
        settings.rejects_path,
        versioned=versioned,
    )
    monkeypatch.setattr(
        job,
        "full_table",
        lambda *sources: full_table(*sources).where("SIREN <> '000000002'"),
    )
    with pytest.raises(
        ReconciliationError, match="published rows do not add up: 3 were due, and 2"
    ):
        job.run(spark, settings)
    assert_rows(
        job.read_published_table(spark, settings).select("SIREN"), [("000000009",)]
    )
    assert_rows(
        spark.read.parquet(settings.totals_path).select("balanced").distinct(),
        [(False,)],
    )


def test_audit_detects_each_type_of_mismatch(spark, staging_of, tmp_path):
    staging_df = staging_of(filing(1, FL=2000.0), filing(2), filing(3, None))
    audit = Audit(spark, str(tmp_path))
    published_df = spark.sql(
        "SELECT '000000001' AS SIREN, '2020' AS year, 'filing' AS source, 2D AS sales"
    )
    valid_checksum, invalid_checksum = (
        published_df.agg(checksum(sales)).first()[0] for sales in ("sales", F.lit(0.0))
    )
    audit.enter_contests(staging_df)
    audit.close(WriteStats({"filing": 1}, 1, valid_checksum))
    with pytest.raises(ReconciliationError, match="not those that won"):
        audit.close(WriteStats({"filing": 1}, 1, invalid_checksum))
    with pytest.raises(ReconciliationError, match="rejects of stage 'staging'"):
        audit.close(WriteStats({"filing": 0}, 1, valid_checksum))
    audit.enter_ingest(
        1,
        0,
        [ControlTotal("files", "passed", 1), ControlTotal("members", "passed", 2)],
        staged_before=2,
    )
    with pytest.raises(
        ReconciliationError, match="stage 'staging' do not add up: 4 were due, and 3"
    ):
        audit.close(WriteStats({"filing": 1}, 1, valid_checksum))


@pytest.mark.parametrize(
    ("name", "path"),
    [
        ("archive_folder", "{}/absent"),
        ("extract_file", "{}/absent.csv"),
        ("output_path", "nowhere://host/financials"),
        ("rejects_path", "s3a://no-connector/rejects"),
        ("totals_path", "{}/extract.csv/totals"),
    ],
)
def test_inaccessible_path_is_reported_before_any_write(
    spark, settings, tmp_path, name, path
):
    paths_before = set(tmp_path.rglob("*"))
    path = path.format(tmp_path)
    with pytest.raises(OSError, match=f"Cannot open {re.escape(path)}"):
        job.run(spark, replace(settings, merge=True, **{name: path}))
    assert set(tmp_path.rglob("*")) == paths_before


def test_missing_staging_path_does_not_publish_empty_table(spark, settings, tmp_path):
    for operation in (
        job.republish,
        partial(job.retract, first_day=date.min, last_day=date.max),
    ):
        with pytest.raises(FileNotFoundError, match=settings.staging_path):
            operation(spark, settings)
    assert not (tmp_path / "financials").exists()
