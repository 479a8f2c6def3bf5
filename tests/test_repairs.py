"""Tests for replaying rejects, backfilling mapping fixes and recovering missing years. All faults are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermill.functions.keys import CLOSING_DATE_COLUMN
from ledgermill.plans import job, recovery, replay
from ledgermill.plans import queries as plans
from ledgermill.plans.backfill import backfill
from ledgermill.plans.queries_sql import BOTH_TABLES, FILING_TABLES
from ledgermill.sinks.staging import StagingTable
from ledgermill.sources.staging import read_staging
from tests import by_hand, samples
from tests.comparing import assert_rows, run_sql, read_table_rows
from tests.samples import (
    MONTH_FOLDER,
    make_accounts_xml,
    make_delivery_archive,
    write_files,
    make_filing_xml,
)

LINEAGE_COLUMNS = ("file_path", "inner_name", "member_name")


def repaired_by_hand(content: bytes) -> str:
    try:
        text = content.decode()
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    parts = re.split(r"(?s)(<!\[CDATA\[.*?\]\]>|<!--.*?-->)", text)
    parts[::2] = [
        re.sub("&(?!(#[0-9]+|#x[0-9a-fA-F]+|amp|lt|gt|quot|apos);)", "&amp;", part)
        for part in parts[::2]
    ]
    amount_pattern = r"""(?<=\sm[1-4]=)("[^"]*"|'[^']*')"""
    return re.sub(
        amount_pattern,
        lambda match: match[0].replace(" ", "").replace(",", "."),
        "".join(parts),
    )


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_replay_retries_all_repairable_rejects(spark, data_dir):
    mapping = read_table_rows(data_dir, "code_mapping")
    actual_df = plans.replay_quarantine(spark, data_dir)
    expected = []
    reasons = {
        tuple(row[name] for name in LINEAGE_COLUMNS): row["reason"]
        for row in by_hand.compute_expected_ingest(data_dir)[1]
    }
    for file in read_table_rows(data_dir, "delivery_files"):
        year, month = by_hand.parse_delivery_folders(file["file_path"])
        modified_at = file["modified_at"]
        period = {
            "delivery_year": year or f"{modified_at:%Y}",
            "delivery_month": month or f"{modified_at:%m}",
        }
        for *lineage, content in by_hand.iter_archive_members(file):
            reason = reasons.get(tuple(lineage)) or reasons.get((lineage[0], "", ""))
            if content is not None and reason in (
                "bad_path",
                "bad_encoding",
                "bad_xml",
                "bad_amount",
            ):
                filing = by_hand.parse_filing(repaired_by_hand(content), mapping)
                row = dict(zip(LINEAGE_COLUMNS, lineage)) | {
                    "old_reason": reason,
                    "status": filing.status,
                }
                if filing.status == "accepted":
                    amounts = (
                        value or 0
                        for name, value in filing.row.items()
                        if name.startswith("amt_")
                    )
                    row |= filing.row | period | {"amount_sum": sum(amounts)}
                expected.append(dict.fromkeys(actual_df.columns) | row)
    assert (
        len({row["old_reason"] for row in expected if row["status"] == "accepted"}) >= 3
    )
    assert_rows(actual_df, expected)


def test_only_bare_ampersands_are_escaped(spark):
    texts = [
        "a & b &amp; &#38; &#x26; &#X26; &#; &nbsp; &amp &&",
        "<![CDATA[&<!--]]>&<!--&<![CDATA[-->&$1\\",
        "é&",
        "",
    ]
    contents = [text.encode() for text in texts] + [
        "é\x85&".encode("latin-1"),
        b"<a b='c'/>&" * 100_000,
    ]
    members_df = spark.createDataFrame(
        enumerate(contents), "number int, content binary"
    )
    repaired_df = members_df.select("number", replay.repair_xml_text(F.col("content")))
    assert_rows(repaired_df, enumerate(map(repaired_by_hand, contents)))


def test_replay_resumes_after_interruption_and_is_idempotent(
    spark, settings, tmp_path, monkeypatch
):
    repairable_xml = make_accounts_xml("5", "12 500,5").replace(
        "</identite>", "<denomination>Été & Cie</denomination></identite>"
    )
    unrepairable_xml = make_accounts_xml("6", "N/A").replace("<detail>", "<detail>&")
    write_files(
        tmp_path,
        {
            f"{MONTH_FOLDER}/c.zip": make_delivery_archive(
                repairable_xml.encode("latin-1"), unrepairable_xml
            )
        },
    )
    write_files(
        tmp_path,
        {
            "landing/astray.zip": make_delivery_archive(
                make_accounts_xml("7", 1), make_filing_xml("<page/>")
            )
        },
    )
    job.ingest_deliveries(spark, settings)
    original_stage = replay.stage
    rejects_path = f"{settings.rejects_path}/archives"

    def fail_after_staging(*args, **kwargs):
        original_stage(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replay, "stage", fail_after_staging)
        job.replay_rejects(spark, settings)
    for _ in range(2):
        assert job.replay_rejects(spark, settings).count() == 5
    assert StagingTable(spark, settings.staging_path).snapshot().version.number == 2
    assert spark.read.parquet(f"{rejects_path}/_replays/verdicts").count() == 5
    recovered_df = read_staging(spark, settings.staging_path).where("siren > '4'")
    assert_rows(
        recovered_df.select("siren", "denomination", "amt_fl"),
        [("5", "Été & Cie", 12500.5), ("7", None, 1)],
    )
    unresolved_df = replay.read_unresolved_rejects(spark, rejects_path).selectExpr(
        "substring_index(file_path, '/', -1)", "reason"
    )
    assert_rows(
        unresolved_df,
        [("b.zip", "bad_xml"), ("c.zip", "bad_amount"), ("astray.zip", "no_statement")],
    )


def test_backfill_reports_changes_and_preserves_existing_outputs(
    spark, settings, tmp_path
):
    def make_di_filing_xml(siren: int, amount_attrs: str) -> str:
        return make_filing_xml(
            f'<page numero="02"><liasse code="DI" {amount_attrs}/></page>'
        ).replace(">12<", f">{siren}<")

    (tmp_path / "old.csv").write_text(
        "account_key,starting_from,col_number\nDI,DI,2\nDA,FL,3\n"
    )
    (tmp_path / "new.csv").write_text(
        "account_key,starting_from,col_number\nDI,DI,1\nFL,FL,3\n"
    )
    both_accounts_xml = make_accounts_xml("4", 3000).replace(
        'm1="400"', 'm1="9000" m2="9000"'
    )
    filings = (
        make_di_filing_xml(1, 'm1="5"'),
        make_di_filing_xml(2, 'm2="5"'),
        make_di_filing_xml(3, 'm1="5" m2="7"'),
        both_accounts_xml,
    )
    write_files(
        tmp_path, {f"other/{MONTH_FOLDER}/a.zip": make_delivery_archive(*filings)}
    )
    old_settings = replace(
        settings, mapping_path=f"{tmp_path}/old.csv", archive_folder=f"{tmp_path}/other"
    )
    new_paths = {
        name: f"{tmp_path}/fresh/{name}"
        for name in ("staging_path", "output_path", "rejects_path")
    }
    new_settings = replace(
        old_settings, mapping_path=f"{tmp_path}/new.csv", **new_paths
    )
    job.run(spark, old_settings)
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }

    changes_df = backfill(spark, old_settings, new_settings).selectExpr(
        "int(SIREN)", "change", "changed_keys", "old_sales", "new_sales"
    )
    expected = [
        (1, "new", None, None, 0),
        (2, "removed", None, 0, None),
        (3, "kept", "", 0, 0),
    ]
    assert_rows(changes_df, [*expected, (4, "changed", "DA,FL", 0, 3)])
    assert [
        name
        for name in read_staging(spark, new_settings.staging_path).columns
        if "amt_" in name
    ] == ["amt_di", "amt_fl"]
    with pytest.raises(ValueError, match="needs fresh staging"):
        backfill(spark, old_settings, new_settings)
    with pytest.raises(ValueError, match="cannot write to"):
        backfill(
            spark,
            old_settings,
            replace(
                new_settings, rejects_path=f"file://{old_settings.staging_path}/rejects"
            ),
        )
    assert all(path.read_bytes() == content for path, content in original_files.items())


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def test_recovers_missing_years_from_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    mapping = read_table_rows(data_dir, "code_mapping")
    prior_year_cols = {"D": 2, "E": 2, "F": 4, "G": 4}
    prior_year_mapping = [
        row | {"col_number": col_number}
        for row in mapping
        if (col_number := prior_year_cols.get(row["account_key"][0]))
    ]
    staged_rows = by_hand.append_with_filing_ids(
        [], by_hand.compute_expected_ingest(data_dir)[0]
    )
    files = read_table_rows(data_dir, "delivery_files")
    members = {
        entry[:3]: entry[3]
        for file in files
        for entry in by_hand.iter_archive_members(file)
    }
    documents = sorted(
        by_hand.documents(data_dir), key=lambda document: document[0]["document_id"]
    )
    xml_texts = [
        ("document", row["xml_text"])
        for row, filing in documents
        if filing.status == "accepted"
    ]
    xml_texts += [
        ("archive", members[tuple(row[name] for name in LINEAGE_COLUMNS)].decode())
        for row in staged_rows
    ]

    merged_rows = run_sql(
        f"WITH {BOTH_TABLES} SELECT SIREN, year FROM merged_financials", data_dir
    )
    existing_keys = {tuple(row.values()) for row in merged_rows}
    prior_year_rows = []
    for origin, xml_text in xml_texts:
        row = by_hand.parse_filing(xml_text, prior_year_mapping).row
        closing_date = parse_date(row[CLOSING_DATE_COLUMN])
        prior_closing_date = parse_date(row["date_cloture_precedente"])
        if closing_date and (row["siren"] or "").strip(" "):
            existing_keys.add(
                (row["siren"].strip(" ").rjust(9, "0"), row[CLOSING_DATE_COLUMN][:4])
            )
            if (
                prior_closing_date
                and prior_closing_date < closing_date
                and any(row[name] for name in row if name.startswith("amt_"))
            ):
                overrides = {
                    CLOSING_DATE_COLUMN: row["date_cloture_precedente"],
                    "witness_closing": row[CLOSING_DATE_COLUMN],
                    "origin": origin,
                }
                prior_year_rows.append(
                    row | overrides | {"filing_id": len(prior_year_rows)}
                )
    staged_table = samples.to_arrow_table(
        Path(data_dir), "staged_filings", prior_year_rows
    )
    candidate_years = run_sql(
        f"WITH {FILING_TABLES} FROM company_financials",
        data_dir,
        staged_filings=staged_table,
    )
    missing_years = (
        row
        for row in candidate_years
        if (row["SIREN"], row["year"]) not in existing_keys
    )
    expected = [
        prior_year_rows[row["filing_id"]] | row | {"_DI": row["_di"]}
        for row in missing_years
    ]
    assert {row["origin"] for row in expected} == {"document", "archive"}
    assert_rows(plans.recover_missing_years(spark, data_dir), expected)


def test_recovery_filters_and_ranks_prior_year_comparatives(spark, mapping):
    def make_prior_year_xml(
        siren: int,
        prior_closing_date: str,
        prior_sales: float,
        form_type: str = "C",
        closing_date: str = "20201231",
    ) -> str:
        xml_text = make_accounts_xml(str(siren), 1, form_type, closing_date).replace(
            'm3="1"', f'm4="{prior_sales}"'
        )
        return xml_text.replace(
            "</identite>",
            f"<date_cloture_precedente>{prior_closing_date}</date_cloture_precedente></identite>",
        )

    xml_texts = [
        make_prior_year_xml(1, "20191231", 2000),
        make_prior_year_xml(1, "20191231", 3000),
        make_prior_year_xml(2, "20191231", 4000, "S"),
    ]
    xml_texts += [
        make_prior_year_xml(3, "20191231", 0),
        make_prior_year_xml(4, "20191231", 0.5),
        make_prior_year_xml(5, "20190229", 1),
    ]
    xml_texts += [
        make_prior_year_xml(6, "20211231", 1),
        make_prior_year_xml(7, "20200630", 1),
        make_prior_year_xml(8, "20191231", 1),
    ]
    xml_texts.append(make_prior_year_xml(9, "20191231", 1))
    archive_bytes = make_delivery_archive(
        make_prior_year_xml(1, "20191231", 5000),
        make_prior_year_xml(2, "20191231", 6000),
        make_prior_year_xml(9, "", 0, "C", "20190331"),
    )
    documents_df = spark.createDataFrame(
        enumerate(xml_texts), "document_id bigint, xml_text string"
    )
    archives_df = spark.createDataFrame(
        [(f"{MONTH_FOLDER}/a.zip", archive_bytes)],
        "file_path string, file_bytes binary",
    )
    existing_keys_df = spark.createDataFrame(
        [("000000008", "2019")], "SIREN string, year string"
    )
    recovered_df = recovery.recover_missing_years(
        recovery.extract_prior_year_accounts(documents_df, archives_df, mapping),
        existing_keys_df,
    )
    expected = [(1, "document", 2), (2, "archive", 6), (4, "document", 0)]
    assert_rows(recovered_df.selectExpr("int(SIREN)", "origin", "C_IS_Sales"), expected)
