"""Tests for reading CSV extract files and recovering missing company ids."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re

import pytest

from ledgermill.balance import ReconciliationError
from ledgermill.functions.amounts import published_keys
from ledgermill.plans import steps
from ledgermill.plans.financials import company_years
from ledgermill.plans.queries_sql import EXTRACT_TABLES, FILING_TABLES, READ_EXTRACT
from ledgermill.quality import queries as quality
from ledgermill.sources import extract as extract_module
from ledgermill.sources.extract import (
    ExtractLayout,
    load_extract,
    parse_extract,
    read_extract_file,
)
from tests.by_hand import edit_distance
from tests.comparing import assert_rows, run_sql
from tests.samples import write_files

HEADER = 'SIREN,Années de l\'exercice,"FL sales, net",1A total,PC Code postal,DI result,Raison sociale'


def test_reads_file_with_bom_and_crlf_line_endings(spark, tmp_path):
    # Synthetic lines: one is valid and the rest are deliberately malformed.
    lines = [
        HEADER,
        '12,2020, 5 ,9,01000,n/a,"A ""B"", C\\"',
        "",
        "12,20,,,,,",
        '1,2020,,,,,"open',
        "1,2020",
    ]
    (tmp_path / "extract.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    extract_df = read_extract_file(spark, f"{tmp_path}/extract.csv").drop("line_id")
    assert extract_df.columns == [
        "status",
        "SIREN",
        "year",
        "company_name",
        "postcode",
        "_FL",
        "_DI",
    ]
    valid_row = ("ok", "000000012", "2020", 'A "B", C\\', "01000", 5, None)
    assert_rows(
        extract_df,
        [
            valid_row,
            ("bad_key", "000000012", *[None] * 5),
            *[("bad_record", *[None] * 6)] * 3,
        ],
    )


def test_special_characters_and_malformed_lines_do_not_corrupt_valid_rows(spark):
    # Synthetic lines with special characters, alternating between valid records and random noise.
    rng, lines, expected = random.Random(5), [], []
    for line_id in range(0, 6000, 2):
        noise, name, postcode = (
            "".join(rng.choices('"\\, a\n\r\0\uffff', k=rng.randrange(6)))
            for _ in range(3)
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow([1, name, 2020, postcode])
        lines += [
            (line_id, buffer.getvalue().removesuffix("\r\n")),
            (line_id + 1, noise),
        ]
        expected.append((line_id, name.strip(" ") or None, postcode.strip(" ") or None))
    layout = ExtractLayout(
        ("SIREN", "Raison sociale", "Années de l'exercice", "PC Code postal")
    )
    extract_df = parse_extract(
        spark.createDataFrame(lines, "line_id bigint, csv_line string"), layout
    )
    assert_rows(
        extract_df.where("status = 'ok'").select("line_id", "company_name", "postcode"),
        expected,
    )


def test_long_quoted_field_is_not_truncated(spark):
    layout = ExtractLayout(("SIREN", "Années de l'exercice", "Raison sociale"))
    lines_df = spark.createDataFrame(
        [(1, '1,2020,"' + 'a,""' * 200_000 + '"')], "line_id bigint, csv_line string"
    )
    assert_rows(
        parse_extract(lines_df, layout).selectExpr("status", "length(company_name)"),
        [("ok", 600_000)],
    )


def test_every_amount_header_maps_to_a_column(spark, odd_dir):
    extract_df = steps.normalize_headers(spark, odd_dir)
    keys = published_keys(extract_df)
    assert len(keys) == 102
    assert not {"1A", "PC"} & set(keys)
    rows = run_sql(f"WITH {EXTRACT_TABLES} FROM extract_rows", odd_dir)
    assert_rows(
        extract_df,
        [
            row | {f"_{key}": (row["amounts"] or {}).get(key) for key in keys}
            for row in rows
        ],
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("file_name", ["extract.csv", "_late.csv"])
def test_reads_multiline_fields_across_split_boundaries(
    spark, tmp_path, tiny_splits, file_name
):
    # Synthetic names. One spans several input splits and contains text that looks like CSV records.
    rng, buffer = random.Random(7), io.StringIO()
    names = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=rng.randint(1, 8)))
        for _ in range(600)
    ]
    names[300] = "9,2020,,,,,inside\n" * 200
    csv.writer(buffer).writerows(
        [i, 2020, name, "", "", i, name] for i, name in enumerate(names)
    )
    (tmp_path / file_name).write_bytes(f"{HEADER}\n{buffer.getvalue()}".encode())
    extract_df, record_count = load_extract(spark, f"{tmp_path}/{file_name}")
    assert (
        record_count == 600
        and extract_df.select("line_id.file_block_start").distinct().count() > 8
    )
    assert_rows(
        extract_df.select("status", "_DI", "company_name"),
        [("ok", *entry) for entry in enumerate(names)],
    )


def test_unbalanced_quote_does_not_drop_other_rows(spark, tmp_path):
    # Synthetic lines: the first and fifth have an unclosed quote.
    lines = [
        '1,2020,,,,1,"open',
        '2,2020,,,,2,5" disk',
        '3,2020,,,,3,"two',
        'lines"',
        '4,"2020',
        "5,2020,,,,5,x",
    ]
    (tmp_path / "extract.csv").write_text("\n".join([HEADER, *lines]), "utf-8")
    extract_df = read_extract_file(spark, f"{tmp_path}/extract.csv").select(
        "status", "_DI", "company_name"
    )
    valid_rows = [("ok", 2, '5" disk'), ("ok", 3, "two\nlines"), ("ok", 5, "x")]
    assert_rows(extract_df, valid_rows + [("bad_record", None, None)] * 2)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "SIREN,Années de l'exercice,FL sales,DI result\n1,2020,2000,20\n", "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        "DI net,FL gross,YP staff,Années de l'exercice,SIREN\n30,3000,7,2021,2", "utf-8"
    )
    extract_df = read_extract_file(spark, str(tmp_path)).select(
        "year", "_FL", "_DI", "_YP"
    )
    assert_rows(extract_df, [("2020", 2000, 20, None), ("2021", 3000, 30, 7)])
    (tmp_path / "c.csv").write_text("3,2020,1,1\n", "utf-8")
    with pytest.raises(ValueError, match="no header row"):
        read_extract_file(spark, str(tmp_path))


def test_reads_files_with_special_names_in_sorted_order(spark, tmp_path):
    names = [".b.csv", "_late.csv", "_old/c [1] {x} 100%.csv", "_z é.csv.gz", "a.csv"]
    files = {
        name: f"{HEADER}\n{i},2020,,,,,\n9,2020,5,,,{i},\n".encode()
        for i, name in enumerate(names)
    }
    files["_z é.csv.gz"] = gzip.compress(files["_z é.csv.gz"])
    ignored_files = [
        "_SUCCESS",
        "_committed_17",
        "_temporary/0/a.csv",
        ".gone.csv.crc",
        "a.csv.md5",
        "d.csv._COPYING_",
    ]
    write_files(tmp_path, files | dict.fromkeys(ignored_files, b"no header"))
    extract_df = read_extract_file(spark, str(tmp_path))
    assert_rows(
        company_years(None, extract_df, columns=["_DI"]),
        [(f"{n:09d}", 2020, 0) for n in (0, 1, 2, 3, 4, 9)],
    )
    assert (
        extract_df.where("SIREN = '000000001'").first().line_id.file_path
        == f"file:{tmp_path}/_late.csv"
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        read_extract_file(spark, f"{tmp_path}/absent")


def test_dropped_line_fails_reconciliation(spark, tmp_path, monkeypatch):
    (tmp_path / "extract.csv").write_text(f"{HEADER}\n1,2020,,,,,\n\n", "utf-8")
    assert load_extract(spark, str(tmp_path)).records == 2
    monkeypatch.setattr(
        extract_module,
        "parse_extract",
        lambda *args: parse_extract(*args).where("status = 'ok'"),
    )
    with pytest.raises(ReconciliationError, match="2 were due, and 1"):
        load_extract(spark, str(tmp_path))


def test_deduplication_breaks_ties_by_earliest_line_across_splits(
    spark, tmp_path, tiny_splits
):
    lines = [f"{i // 7},2020,5,,,{i}," for i in range(700)]
    (tmp_path / "extract.csv").write_text("\n".join([HEADER, *lines]), "utf-8")
    extract_df = read_extract_file(spark, f"{tmp_path}/extract.csv")
    assert extract_df.select("line_id.file_block_start").distinct().count() > 8
    assert_rows(
        company_years(None, extract_df, columns=["_DI"]),
        [(f"{n:09d}", 2020, 7 * n) for n in range(100)],
    )


@pytest.mark.parametrize(
    ("headings", "message"),
    [
        (("SIREN", "Années de l'exercice", "FL sales", "FL again"), "give the code FL"),
        (("SIREN",), "no heading Ann"),
    ],
)
def test_invalid_header_raises(headings, message):
    with pytest.raises(ValueError, match=message):
        ExtractLayout(headings)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_fuzzy_match_finds_all_candidates_for_unkeyed_lines(spark, folder, request):
    def normalize_name(name: str | None) -> str:
        return re.sub(r"\s+", " ", (name or "").lower(), flags=re.ASCII).strip(" ")

    data_dir = request.getfixturevalue(folder)
    filings = run_sql(
        f"WITH {FILING_TABLES} SELECT DISTINCT SIREN, denomination, code_postal FROM usable",
        data_dir,
    )
    expected = []
    for line in run_sql(
        f"FROM ({READ_EXTRACT}) WHERE status = 'bad_key' AND SIREN IS NULL", data_dir
    ):
        line_name = normalize_name(line["company_name"])
        same_postcode = [
            row
            for row in filings
            if line_name and line["postcode"] and row["code_postal"] == line["postcode"]
        ]
        scored = [
            (edit_distance(line_name, name), row["SIREN"])
            for row in same_postcode
            if (name := normalize_name(row["denomination"]))
        ]
        candidates = [pair for pair in scored if pair[0] <= 2]
        distance, siren = min(candidates, default=(None, None))
        expected.append(
            (line["line_id"], siren, distance, len({siren for _, siren in candidates}))
        )
    assert any(row[2] for row in expected)
    assert_rows(quality.match_unkeyed_extract(spark, data_dir), expected)
