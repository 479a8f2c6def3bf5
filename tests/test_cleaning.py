"""Tests for detecting and repairing incorrect IDs and amounts. All data errors here are intentional."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq

from ledgermill.analytics.sectors import compute_sector_benchmarks
from ledgermill.functions.metrics import Assumptions
from ledgermill.plans import financials
from ledgermill.plans.cleaning import clean_sources, publish_cleaned
from ledgermill.quality import queries as quality
from ledgermill.quality.company_ids import invalid_company_ids
from ledgermill.quality.keying import locate_keying_errors
from ledgermill.sources.extract import ExtractLayout, parse_extract
from tests.comparing import assert_rows
from tests.samples import filing

BRUN = {
    "denomination": "Atelier Brun",
    "adresse": "1 rue Haute",
    "code_postal": "75001",
}
VERT = {"denomination": "Jardin Vert", "adresse": "2 rue Basse", "code_postal": "75001"}


def test_suggests_corrections_for_mistyped_ids(staging_of):
    staging_df = staging_of(
        *(filing(filing_id, "123456782", **BRUN) for filing_id in range(3)),
        filing(
            3, "123456783", **BRUN | {"denomination": "ATELIER  BRUN", "adresse": None}
        ),
        filing(4, "923456782", **BRUN | {"code_postal": None}),
        filing(5, "12345678200017"),
        filing(6, "12345678X"),
        filing(7, "123456784", **VERT),
        filing(8, "123456790", **BRUN),
    )
    expected = [
        ("123456783", "mistyped", 1, "123456782", 3),
        ("923456782", "mistyped", 1, "123456782", 3),
        ("12345678200017", "establishment_id", 1, "123456782", 3),
        ("12345678X", "malformed", 1, None, 0),
    ]
    assert_rows(invalid_company_ids(staging_df), expected)
    bad_check_digit_row = ("123456784", "bad_check_digit", 1, None, 0)
    assert_rows(
        invalid_company_ids(staging_df, check_digits=True),
        [*expected, bad_check_digit_row],
    )


def test_flags_few_sample_ids_and_suggests_ids_with_more_filings(spark, data_root):
    flagged_rows = quality.invalid_company_ids(
        spark, str(data_root / "sf0.1")
    ).collect()
    mistyped_rows = [row for row in flagged_rows if row.problem == "mistyped"]
    assert 0 < len(mistyped_rows) <= len(flagged_rows) < 250
    assert all(row.filings < row.suggestion_filings for row in mistyped_rows)


def test_identifies_keying_error_that_uniquely_explains_discrepancy(staging_of):
    staging_df = staging_of(
        filing(1, FL=900_000.0, FQ=700.0, FR=90_700.0),
        filing(2, FL=90_000.0, FQ=700.0, FR=-90_700.0),
        filing(3, FL=9000.0, FR=90_000.0),
        filing(4, FL=12_345.0, FR=90_000.0),
        filing(5, FL=90_000.0, FR=95_000.0),
    )
    errors_df = locate_keying_errors(staging_df).drop("worst_gap", "filed_amount")
    unambiguous_rows = [
        (1, 1, "FL", "extra_digit", 90_000),
        (2, 1, "FR", "wrong_sign", 90_700),
    ]
    assert_rows(
        errors_df,
        [*unambiguous_rows, (3, 2, None, None, None), (4, 0, None, None, None)],
    )


def test_cleaning_passes_apply_sequentially(spark, staging_of, tmp_path):
    staging_df = staging_of(
        filing(1, "1", "20161231", EE=5000.0, FL=1000.0, **BRUN),
        filing(2, "1", "20171231", EE=6000.0, FL=2000.0, **BRUN),
        filing(3, "9", "20181231", EE=7e6, FL=3e6, **BRUN),
        filing(4, "00000000100017", "20191231", EE=8000.0, FL=4000.0),
        filing(5, "no id"),
        *(
            filing(filing_id, "9", denomination=f"Client {filing_id}")
            for filing_id in range(6, 10)
        ),
    )
    lines = [(1, "1,2017,2500,6000"), (2, "9,2017,1,1"), (3, "2,2017,7,7")]
    layout = ExtractLayout(("SIREN", "Années de l'exercice", "FL sales", "EE total"))
    raw_df = spark.createDataFrame(lines, "line_id bigint, csv_line string")
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    cleaned = clean_sources(
        staging_df, parse_extract(raw_df.mapInArrow(count_lines, raw_df.schema), layout)
    )
    with patch.object(
        financials, "best_per_closing", wraps=financials.best_per_closing
    ) as dedup_spy:
        release = publish_cleaned(
            cleaned, f"{tmp_path}/financials", f"{tmp_path}/records"
        )
        lineage_df = release.traced(["C_IS_Sales"])
    expected = [
        ("000000001", "2016", "filing", 1, False, False, 1),
        ("000000001", "2017", "extract", 1, False, True, 2),
        ("000000001", "2018", "filing", 3, True, True, 3),
        ("000000001", "2019", "filing", 4, True, False, 4),
        ("000000002", "2017", "extract", 3, False, False, 7),
    ]
    assert_rows(lineage_df, expected)
    assert (lines_read.value, dedup_spy.call_count) == (len(lines), 1)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/records/lineage"),
        [row[:-1] for row in expected],
    )
    parts = map(pq.read_table, sorted(tmp_path.glob("financials/*.parquet")))
    assert [
        (row["SIREN"], row["year"]) for part in parts for row in part.to_pylist()
    ] == [row[:2] for row in expected]
    expected_repairs = [
        ("filing", 3, "agent", "000000009", "000000001", None),
        ("filing", 4, "invalid_id", "00000000100017", "000000001", None),
        ("filing", 3, "unit", "000000001", None, 0.001),
        ("extract", 1, "unit", "000000001", None, 0.001),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/records/repairs"), expected_repairs)
    expected_quarantined = [
        ("filing", 5, "invalid_id"),
        ("extract", 2, "agent"),
        *(("filing", n, "agent") for n in range(6, 10)),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/records/set_aside").drop("old_siren"),
        expected_quarantined,
    )


def test_sector_benchmarks_use_assumed_tax_rate(staging_of):
    staging_df = staging_of(
        filing(1, FL=10_000.0, FR=10_000.0, GF=6000.0, code_activite="4711")
    )
    margins = (
        compute_sector_benchmarks(staging_df, Assumptions(tax_rate=0.5))
        .where("ratio = 'C_IS_NOPAT_Margin'")
        .first()
    )
    assert {value for value in margins if isinstance(value, float)} == {0.2}
