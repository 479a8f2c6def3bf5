"""End-to-end tests for the batch job."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.__main__ import main
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.plans import job, steps
from ledgermill.plans import queries as plans
from ledgermill.plans.compaction import compact
from ledgermill.plans.financials import full_table
from ledgermill.plans.numbering import with_filing_ids
from ledgermill.plans.queries_sql import BOTH_TABLES, COMPANY_FINANCIALS
from ledgermill.plans.retraction import Retraction
from ledgermill.quality.filings import filing_outcomes
from ledgermill.sinks.parquet import append_staging
from ledgermill.sinks.releases import ReleaseFolder
from ledgermill.sources import tables
from ledgermill.sources.landing import read_landing
from ledgermill.sources.staging import read_staging
from tests import by_hand, samples
from tests.comparing import assert_rows, run_sql, read_table_rows
from tests.samples import MONTH_FOLDER, make_accounts_xml, make_delivery_archive, filing

EARLIER_FILINGS = (
    filing(9, "1", FL=1000.0),
    filing(8, "2", FL=2000.0, code_motif="06"),
)


def select_sql_rows(table: str, columns: list[str], data_dir: str) -> list[dict]:
    return run_sql(
        f"WITH {BOTH_TABLES} SELECT {', '.join(f'{name} AS {name}' for name in columns)} FROM {table}",
        data_dir,
    )


def test_published_table_is_complete_and_sorted(spark, odd_dir, tmp_path):
    release = job.publish(
        tables.staging(spark, odd_dir),
        None,
        f"{tmp_path}/financials",
        f"{tmp_path}/rejects",
    )
    assert len(release.table.columns) == 173
    assert release.missing_codes == {"filing": []}
    assert_rows(
        release.table,
        select_sql_rows("company_financials", release.table.columns, odd_dir),
    )

    part_files = sorted((tmp_path / "financials").glob("part-*"))
    keys = [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path, columns=YEAR_KEY).to_pylist()
    ]
    assert len(part_files) > 1
    assert (
        keys
        == sorted(keys)
        == steps.sort_financials(spark, odd_dir).select(*YEAR_KEY).collect()
    )
    expected_rejects = select_sql_rows(
        "staged_filings ANTI JOIN usable USING (filing_id)", ["filing_id"], odd_dir
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects/filings").select("filing_id"),
        expected_rejects,
    )


def test_merged_table_keeps_common_columns(spark, odd_dir):
    merged_df = steps.write_financials(spark, odd_dir)
    assert len(merged_df.columns) == 160
    assert_rows(
        merged_df, select_sql_rows("merged_financials", merged_df.columns, odd_dir)
    )
    union_sql = "(FROM extract_financials UNION ALL BY NAME FROM company_financials)"
    assert_rows(
        steps.union_common_columns(spark, odd_dir),
        select_sql_rows(union_sql, merged_df.columns, odd_dir),
    )


def test_financials_from_archives_match_financials_from_staging(spark, odd_dir):
    staged_table = samples.to_arrow_table(
        Path(odd_dir),
        "staged_filings",
        by_hand.append_with_filing_ids([], by_hand.compute_expected_ingest(odd_dir)[0]),
    )
    assert_rows(
        plans.archives_to_financials(spark, odd_dir),
        run_sql(COMPANY_FINANCIALS, odd_dir, staged_filings=staged_table),
    )


def test_merge_run_on_existing_staging_is_repeatable(
    spark, settings, staging_of, tmp_path
):
    append_staging(staging_of(*EARLIER_FILINGS), settings.staging_path)
    expected = [
        ("000000001", "filing", 1),
        ("000000002", "filing", 6),
        ("000000003", "extract", 1),
        ("000000004", "extract", 2),
    ]
    for expected_staged_count in (7, 12):
        release = job.run(spark, replace(settings, merge=True))
        assert_rows(release.table.select("SIREN", "source", "C_IS_Sales"), expected)
        assert (
            read_staging(spark, settings.staging_path).count() == expected_staged_count
        )
    assert [name for name in release.table.columns if name.startswith("_")] == ["_FL"]
    assert "EE" in release.missing_codes["extract"]
    reasons = {
        path.name: pq.read_table(path)["reason"].unique().to_pylist()
        for path in (tmp_path / "rejects").iterdir()
    }
    assert (reasons["archives"], reasons["filings"], reasons["extract"]) == (
        ["bad_xml"],
        ["bad_key"],
        ["bad_key"],
    )


def test_refresh_reports_changes_and_replay_changes_nothing(
    spark, settings, staging_of
):
    append_staging(staging_of(*EARLIER_FILINGS), settings.staging_path)
    exprs = ("int(SIREN)", "C_IS_Sales", "old_sales", "change")
    assert_rows(
        job.refresh(spark, settings).selectExpr(*exprs),
        [(1, 1, 1, "kept"), (2, 6, 2, "replaced"), (3, 7, None, "new")],
    )
    replay_settings = replace(
        settings,
        archive_folder=None,
        archive_file=f"{Path(settings.archive_folder).parent}/{MONTH_FOLDER}/b.zip",
    )
    assert_rows(
        job.refresh(spark, replay_settings).selectExpr(*exprs),
        [(1, 1, 1, "kept"), (2, 6, 6, "kept"), (3, 7, 7, "kept")],
    )


def test_first_refresh_marks_all_rows_as_new(spark, settings):
    assert_rows(job.refresh(spark, settings).groupBy("change").count(), [("new", 3)])


def test_output_includes_extra_identity_fields(spark, settings, tmp_path):
    xml_text = make_accounts_xml("5", 1).replace(
        "</identite>", "<code-devise>EUR</code-devise></identite>"
    )
    samples.write_files(
        tmp_path, {f"{MONTH_FOLDER}/c.zip": make_delivery_archive(xml_text)}
    )
    output_df = job.run(
        spark, replace(settings, extra_identity=["code-devise", "siren"])
    ).table
    assert_rows(
        output_df.selectExpr("int(SIREN)", "`code-devise`"),
        [(1, None), (2, None), (3, None), (5, "EUR")],
    )


@pytest.mark.parametrize("versioned", [False, True])
def test_previous_releases_are_retained_and_expire_oldest_first(
    spark, staging_of, tmp_path, versioned
):
    output_path = f"{tmp_path}/financials"
    for sales in (1000.0, 2000.0, 3000.0):
        release = job.publish(
            staging_of(filing(1, FL=sales)),
            None,
            output_path,
            f"{tmp_path}/rejects",
            versioned=versioned,
        )
    latest_df = (
        ReleaseFolder(spark, output_path).read()
        if versioned
        else spark.read.parquet(output_path)
    )
    assert [
        df.first()._FL for df in (*map(spark.read.parquet, release.earlier), latest_df)
    ] == [1, 2, 3]
    assert (release.expired(1), release.expired(5)) == (release.earlier[:1], [])


@pytest.mark.parametrize("moves_made", [0, 1])
def test_interrupted_retraction_resumes_without_loss_or_duplicates(
    spark, staging_of, tmp_path, monkeypatch, moves_made
):
    delivery_times = [
        datetime(2021, 5, 3),
        datetime(2021, 6, 13, 23),
        datetime(2021, 6, 14),
        datetime(2021, 7, 9, 23),
    ]
    staging_dir = tmp_path / "staged rows"
    original_rename = storage.rename
    completed_moves = []
    append_staging(
        staging_of(
            *(filing(i, delivered_at=ts) for i, ts in enumerate(delivery_times))
        ),
        str(staging_dir),
    )
    may_mtimes = {
        path: path.stat().st_mtime_ns
        for path in staging_dir.glob("*/delivery_month=05/*")
    }
    retraction = Retraction(
        str(staging_dir), f"{tmp_path}/withdrawn", date(2021, 6, 14), date(2021, 7, 9)
    )

    def failing_rename(*args):
        if len(completed_moves) == moves_made:
            raise InterruptedError
        completed_moves.append(original_rename(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", failing_rename)
        retraction.run(spark)
    for _ in range(2):
        assert_rows(
            retraction.run(spark).select("filing_id", "delivery_month"),
            [(2, "06"), (3, "07")],
        )
        assert_rows(
            read_staging(spark, str(staging_dir)).select("filing_id", "delivery_month"),
            [(0, "05"), (1, "06")],
        )
    assert {
        path: path.stat().st_mtime_ns
        for path in staging_dir.glob("*/delivery_month=05/*")
    } == may_mtimes


def test_filings_with_assigned_ids_can_be_audited(spark, settings, staging_of):
    append_staging(staging_of(*EARLIER_FILINGS), settings.staging_path)
    remaining_files_df = read_landing(spark, settings.archive_folder).where(
        "file_path LIKE '%a.zip'"
    )
    ingested_df = job.ingest_deliveries(spark, settings)
    assert (
        with_filing_ids(ingested_df, remaining_files_df)
        .where("delivered_at = '2024-08-01'")
        .isEmpty()
    )
    staging_df = with_filing_ids(
        ingested_df.withColumn("delivered_at", F.expr("nvl2(filing_id, now(), NULL)")),
        remaining_files_df,
    )
    outcomes = {
        "published": {9: None, 11: None, 13: None},
        "outranked": {8: 11, 10: 9, 14: 11},
        "bad_key": {12: None},
    }
    expected = [
        (filing_id, outcome, selected_id)
        for outcome, filings in outcomes.items()
        for filing_id, selected_id in filings.items()
    ]
    assert_rows(
        filing_outcomes(staging_df).select("filing_id", "fate", "lost_to"), expected
    )
    assert_rows(
        staging_df.where("delivered_at = '2024-08-01' OR delivered_at IS NULL").select(
            "filing_id"
        ),
        [(13,), (14,)],
    )


def test_invalid_settings_are_rejected(settings, tmp_path):
    with pytest.raises(ValueError, match="needs an extract"):
        replace(settings, merge=True, extract_file=None)
    with pytest.raises(ValueError, match="Name an archive"):
        replace(settings, archive_folder=None)
    for output_path in (f"{settings.staging_path}/", str(tmp_path)):
        with pytest.raises(ValueError, match="replaced on every run"):
            replace(settings, output_path=output_path)


def test_cli_accepts_profile_file(spark, settings, sample_dir, tmp_path):
    setting_names = (
        "mapping_path",
        "archive_folder",
        "staging_path",
        "output_path",
        "rejects_path",
    )
    (tmp_path / "profile").write_text(
        "\n".join(
            f"--{name.replace('_', '-')}={getattr(settings, name)}"
            for name in setting_names
        )
    )
    main(["run", f"@{tmp_path}/profile"])
    assert spark.read.parquet(settings.output_path).count() == 3
    main(
        [
            "retract",
            f"@{tmp_path}/profile",
            "--first-day=1900-01-01",
            "--last-day=2999-12-31",
        ]
    )
    assert spark.read.parquet(settings.output_path).isEmpty()
    main(["restore", "--staging-path", settings.staging_path, "--version=1"])
    assert read_staging(spark, settings.staging_path).count() == 5
    main(
        [
            "query",
            "filing_delays",
            "--data-dir",
            sample_dir,
            "--output-path",
            f"{tmp_path}/delays",
        ]
    )
    assert "median_days" in spark.read.parquet(f"{tmp_path}/delays").columns


def test_read_staging_merges_schemas_across_runs(spark, staging_of, tmp_path):
    append_staging(staging_of(filing(1, HJ=1.0, CM=2.0)).drop("amt_hj"), str(tmp_path))
    append_staging(
        staging_of(filing(2, HJ=3.0, CM=4.0))
        .drop("amt_cm")
        .selectExpr("*", "'EUR' AS currency"),
        str(tmp_path),
    )
    staging_df = read_staging(spark, str(tmp_path)).select(
        "filing_id", "amt_hj", "amt_cm", "currency", "delivery_month"
    )
    assert_rows(staging_df, [(1, None, 2, None, "08"), (2, 3, None, "EUR", "08")])


def test_staging_round_trip_preserves_rows(spark, sample_dir):
    expected = read_table_rows(sample_dir, "staged_filings")
    assert_rows(steps.scan_staging(spark, sample_dir), expected)
    assert_rows(steps.write_staging(spark, sample_dir), expected)


def test_compaction_does_not_change_published_table(spark, odd_dir, tmp_path):
    retained_df = compact(tables.staging(spark, odd_dir), f"{tmp_path}/compact")
    compacted_df = read_staging(spark, f"{tmp_path}/compact")
    assert_rows(
        compacted_df.select("filing_id"), retained_df.select("filing_id").collect()
    )
    financials_df = full_table(compacted_df)
    assert_rows(
        financials_df,
        select_sql_rows("company_financials", financials_df.columns, odd_dir),
    )
    with pytest.raises(FileExistsError):
        compact(compacted_df, f"{tmp_path}/compact")


def test_compaction_deduplicates_replayed_archives(
    spark, settings, staging_of, tmp_path
):
    append_staging(
        staging_of(filing(9, "1", FL=5000.0, DI=400.0)), settings.staging_path
    )
    job.ingest_deliveries(spark, settings)
    retained_df = compact(
        job.ingest_deliveries(spark, settings), f"{tmp_path}/compact"
    ).where("siren IN ('1', '3')")
    assert_rows(
        retained_df.select("siren", "filing_id", "copies", "deliveries"),
        [("1", 9, 3, 2), ("3", None, 2, 1)],
    )
    assert read_staging(spark, f"{tmp_path}/compact").count() == 5


def test_rename_scale_and_fill_steps_match_reference_sql(spark, odd_dir):
    staging_join = "JOIN (SELECT filing_id FROM staged_filings) USING (filing_id)"
    scaled_df = steps.scale_thousands(spark, odd_dir)
    renamed_df = steps.sql_safe_names(spark, odd_dir).drop("code_rank", "source")
    assert_rows(
        scaled_df,
        select_sql_rows(f"filings {staging_join}", scaled_df.columns, odd_dir),
    )
    assert_rows(
        renamed_df,
        select_sql_rows(f"usable {staging_join}", renamed_df.columns, odd_dir),
    )

    lines = select_sql_rows(
        "extract_rows WHERE status = 'ok'", ["line_id", "amounts"], odd_dir
    )
    gross_assets = [
        (line["line_id"], (line["amounts"] or {}).get("CO", 0)) for line in lines
    ]
    assert_rows(
        steps.zero_fill_amounts(spark, odd_dir).select("line_id", "_CO"), gross_assets
    )
    assert_rows(
        steps.default_missing_codes(spark, odd_dir).select("line_id", "BS_Actif"),
        gross_assets,
    )
