"""Test data builders. All companies, amounts and corrupt files here are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import random
import warnings
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONTH_FOLDER = "landing/Bilans_Donnees_Saisies/flux/2024/08"

# A synthetic document truncated in the middle of a tag.
TRUNCATED_XML = "<bilans><bil"

NAMES = (
    "Atelier Brun",
    " ATELIER \t brun ",
    "Atelier Brün",
    'Le "Bon", Coin\\',
    "Deux\nlignes\r\net\rplus",
    "\\N",
    "#1 🦉 hibou",
    '\\"',
    "ab",
    "",
    " ",
    None,
)
AMOUNTS = (
    None,
    None,
    0.0,
    -0.0,
    400.0,
    500.0,
    1500.0,
    -2500.0,
    12345.67,
    2e6,
    -3e5,
    math.nan,
    math.inf,
    -math.inf,
)
INVALID_DATES = (
    None,
    "",
    "20210229",
    "2020-12-31",
    "202012",
    "00000101",
    "20201231\n",
    "２０２０１２３１",
    " 20201231",
)


def filing(
    filing_id: int, siren: str | None = "1", closing: str | None = "20201231", **fields
) -> dict:
    """Build a staged filing row. Uppercase fields are account amounts in currency units."""
    row = {
        "code_type_bilan": "C",
        "code_motif": "00",
        "delivered_at": datetime(2021, 8, 2),
    }
    row |= {
        f"amt_{name.lower()}" if name.isupper() else name: value
        for name, value in fields.items()
    }
    delivery = {
        "delivery_year": f"{row['delivered_at']:%Y}",
        "delivery_month": f"{row['delivered_at']:%m}",
    }
    return {
        "filing_id": filing_id,
        "siren": siren,
        "date_cloture_exercice": closing,
        **delivery,
        **row,
    }


def make_filing_xml(
    pages: str = '<page numero="02"><liasse code="DI" m1="5000"/></page>',
    identity: str | None = None,
) -> str:
    """Build a filing XML document containing the given pages."""
    if identity is None:
        identity = (
            "<siren>12</siren><date_cloture_exercice>20201231</date_cloture_exercice>"
        )
    return f"<bilans><bilan><identite>{identity}</identite><detail>{pages}</detail></bilan></bilans>"


def make_accounts_xml(
    siren: str, sales: float, form_type: str = "C", closing: str = "20201231"
) -> str:
    """Build a valid filing XML document that reports sales and a net result."""
    identity = (
        f"<siren>{siren}</siren><date_cloture_exercice>{closing}</date_cloture_exercice>"
        f"<code_type_bilan>{form_type}</code_type_bilan><code_motif>00</code_motif>"
    )
    return make_filing_xml(
        f'<page numero="03"><liasse code="DI" m1="400"/><liasse code="FL" m3="{sales}"/></page>',
        identity,
    )


def make_zip(
    *entries: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_delivery_archive(*documents: str | bytes) -> bytes:
    """Build an archive with a single inner ZIP containing the documents."""
    return make_zip(
        (
            "lot.zip",
            make_zip(*((f"{index}.xml", text) for index, text in enumerate(documents))),
        )
    )


def make_edge_case_documents() -> list[str]:
    """Build filing documents covering every layout and error case, including intentionally malformed XML."""

    def make_cell_xml(value: str) -> str:
        return make_filing_xml(
            f'<page numero="02"><liasse code="DI" m1="7"/><liasse code="ZZ" m2="{value}"/></page>'
        )

    def make_comparative_xml(siren: str, cell_attrs: str) -> str:
        identity = f"<siren>{siren}</siren><date_cloture_precedente>20191231</date_cloture_precedente>"
        return make_filing_xml(
            f'<page numero="03"><liasse code="FL" {cell_attrs}/><liasse code="FL" m4="9"/></page>',
            identity,
        )

    cell_values = (
        " 007 ",
        "+.5e-1",
        "5.",
        "-0",
        "",
        " ",
        "1 2",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "٣",
        "1&#10;",
        ".",
    )
    return [
        *map(make_cell_xml, cell_values),
        *(
            "",
            " ",
            make_filing_xml()[:-3],
            make_filing_xml() + "x",
            make_filing_xml() + make_filing_xml(),
            make_filing_xml(identity="<a>x & y</a>"),
            make_filing_xml(identity="<a>\x01</a>"),
        ),
        *(
            "<avis/>",
            "<bilans/>",
            make_filing_xml().replace("</bilan>", "</bilan><bilan/>"),
            make_filing_xml().replace("bilans", "autre"),
        ),
        *(
            make_filing_xml(identity=""),
            make_filing_xml(identity="text"),
            make_filing_xml(""),
            make_filing_xml("<!-- <page numero='02'/> -->"),
        ),
        *(
            make_filing_xml("<page/>"),
            make_filing_xml('<page numero="2"/>'),
            make_filing_xml('<page numero=" 02"/>'),
            make_filing_xml('<page/><page numero="03"/>'),
        ),
        make_filing_xml('<page numero="02"><liasse code="DI" m2="5"/></page>'),
        make_filing_xml(
            '<page numero="02"><liasse code="DI" m1="-0.0"/><liasse code="DI" m1="5"/></page>'
        ),
        make_filing_xml(
            '<page numero="07"><liasse code="DI" m1="5"/></page><page numero="02"><liasse code="DI"/></page>'
        ),
        make_filing_xml(
            "<page numero='03'><liasse m1='1'/><liasse code='di'/><liasse m4='2' code='HJ' m5='x' page='9'/></page>"
        ),
        make_filing_xml(
            '<page numero="01"><liasse code="AT" m1="100.1" m3="99.1"/><liasse code="AT" m1="9" m2="2" m3="5"/>'
            '<liasse m3="2"/></page><page numero="02"><liasse code="EE" m1="50"/></page>'
            '<page numero="01"><liasse code="CO" m1="3" m2="1" m3="1"/></page>'
        ),
        make_filing_xml(
            identity="<siren> 1 </siren><siren>2</siren><adresse/><Siren>3</Siren><note> 🦉 </note>"
        ),
        make_filing_xml(
            identity="<denomination>\n A &amp; <![CDATA[<B>]]><!-- x -->  C\t</denomination><adresse> </adresse>"
        ),
        '\ufeff<?xml version="1.0" encoding="ISO-8859-1"?>\r\n'
        + make_filing_xml(identity="<denomination>Été</denomination>"),
        make_filing_xml().replace("<bilans>", '<bilans xmlns="urn:example:accounts">'),
        *(
            make_comparative_xml(siren, 'm4="2000001"')
            for siren in ("1", " 2 ", "3", "4", "5", "")
        ),
        *(make_comparative_xml("1", 'm3="1"'), make_filing_xml(), make_filing_xml()),
    ]


def make_edge_case_files() -> dict[str, bytes]:
    """Build landing area files covering every error case. The corruption is intentional."""
    valid_archive = make_delivery_archive(
        make_accounts_xml("1", 9e6), make_accounts_xml("777", 5000, "S")
    )
    inner_zip = make_zip(("a.xml", make_accounts_xml("778", 1000)))
    uncompressed_zip = make_zip(
        ("good.xml", make_filing_xml()),
        ("bad.xml", "<damaged/>"),
        method=zipfile.ZIP_STORED,
    )
    mixed_archive = make_zip(
        ("one.zip", b"overwritten"),
        ("one.zip", inner_zip),
        (
            "deep/two.zip",
            make_zip(
                ("a.xml", "lost"),
                ("a.xml", make_filing_xml()),
                ("b.XML", make_filing_xml()),
                ("c/d.xml", b"\xff<a/>"),
            ),
        ),
        ("cut.zip", inner_zip[:40]),
        ("checksum.zip", uncompressed_zip.replace(b"<damaged/>", b"<DAMAGED/>")),
        ("empty.zip", make_zip()),
        ("blank.zip", b""),
        ("upper.ZIP", inner_zip),
        ("loose.xml", make_filing_xml()),
    )
    return {
        f"{MONTH_FOLDER}/sound.zip": valid_archive,
        f"{MONTH_FOLDER}/sound.zip.md5": hashlib.md5(valid_archive)
        .hexdigest()
        .upper()
        .encode()
        + b"  sound.zip",
        f"{MONTH_FOLDER}/extra/it's 100% a+copy ${{spark.master}}.zip": valid_archive,
        f"{MONTH_FOLDER}/documents.zip": make_delivery_archive(
            *make_edge_case_documents()
        ),
        f"{MONTH_FOLDER}/mixed.zip": mixed_archive,
        f"{MONTH_FOLDER}/mixed.zip.md5": b"\xffshort",
        f"{MONTH_FOLDER}/cut.zip": valid_archive[:-30],
        f"{MONTH_FOLDER}/empty.zip": make_zip(),
        f"{MONTH_FOLDER}/upper.ZIP": valid_archive,
        "landing/Bilans_Donnees_Saisies/flux/2024/no_month.zip": valid_archive,
        "landing/elsewhere/cut.zip": valid_archive[:10],
    }


def _make_edge_case_filings(account_keys: list[str], rng: random.Random) -> list[dict]:
    """Generate filings from small value pools so ties are common. About a third belong to company 1."""
    choice = rng.choice
    rows: list[dict] = []
    for filing_id in rng.sample(range(1, 2000), 700):
        siren = (
            choice(["1", " 01 ", "000000001"])
            if rng.random() < 1 / 3
            else str(rng.randrange(2, 40))
        )
        closing = f"{rng.randrange(2016, 2024)}{choice(['1231'] * 6 + ['0630', '0701', '0131', '1215'])}"
        delivered_at = datetime(2018, 1, 1) + timedelta(
            days=83 * rng.randrange(28), hours=choice([0, 6])
        )
        row = filing(
            filing_id,
            choice([siren] * 40 + [None, "", " ", "12345678901234", "\t7"]),
            choice([closing] * 90 + list(INVALID_DATES)),
            code_type_bilan=choice(["C", "C", "K", "S", "B", "A", "c", "C ", None]),
            code_motif=choice(["00", "00", "01", "1A", "06", "1a", None]),
            duree_exercice=choice(
                ["12"] * 6
                + ["6", "01", "24", "25", "00", "012", " 6", "12 mois", "12\n", None]
            ),
            date_cloture_precedente=choice(
                [f"{int(closing[:4]) - 1}1231"] * 4 + ["00000000", None]
            ),
            code_activite=choice(["9001Z"] * 5 + ["90.02", "47", "4", "", None]),
            code_postal=choice(["75001", "75001", "75002", "", None]),
            denomination=choice(NAMES),
            adresse=choice(
                [
                    f"{rng.randrange(400)} rue Haute",
                    f"{rng.randrange(400)}  RUE haute",
                    "",
                    None,
                ]
            ),
            delivered_at=delivered_at,
            **{key: choice(AMOUNTS) for key in account_keys},
        )
        row["amt_fl"] = choice(
            [1000.0 * rng.randrange(1, 12)] * 6
            + [2e6, 1e7, 5e7, 3e16, 0.0, -5e3, None, math.nan]
        )
        row["amt_di"] = choice([-4000.0, -4000.0, -400.0, 9000.0, None])
        if rows and rng.random() < 0.15:
            delivery_fields = {
                name: row[name]
                for name in row
                if name.startswith(("filing_id", "deliver"))
            }
            row = (
                choice(rows)
                | delivery_fields
                | choice([{}, {}, {"siren": siren}, {"amt_aa": 0.0}])
            )
        rows += [row] * choice([1] * 9 + [3])
    return rows


def _make_edge_case_lines(headers: list[str], rng: random.Random) -> list[str]:
    choice = rng.choice
    amounts = [
        "",
        "",
        "0",
        "7",
        " -12.5 ",
        "1e3",
        "+.5",
        "n/a",
        "1 204",
        "12,5",
        "NaN",
        "1d",
    ]

    def make_csv_line(siren: str, year: str, name: str = "") -> str:
        fields = [siren, name, choice(["75001", "75001", " 75002 ", ""]), year]
        fields += [choice(amounts) for _ in headers[4:-1]] + [
            choice(["", 'a "note", with \\'])
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
        ).writerow(fields)
        return buffer.getvalue()

    years = [*map(str, range(2015, 2025)), " 2020 ", "", "2018/2019", "20"]
    name_variants = [
        "atelier brun",
        "ATELIR  BRUNO",
        "telier bru",
        "atelier",
        "#1 hibou",
        "#1 🦆 hibo",
        "x",
        "abcd",
        "",
    ]
    lines = [
        make_csv_line(choice(["1", " 001", str(rng.randrange(2, 50))]), choice(years))
        for _ in range(250)
    ]
    lines += [
        make_csv_line(choice(["", " "]), "2020", name) for name in name_variants * 3
    ]
    key_only_line = "5,,,2020" + "," * (len(headers) - 4)
    return [
        *lines,
        *lines[:5],
        "",
        "1,2",
        key_only_line,
        key_only_line + ",",
        key_only_line + '"open',
        key_only_line + ',"open',
        key_only_line + '5" disk',
    ]


def write_files(output_dir: Path, files: dict[str, bytes]) -> None:
    """Write files under output_dir, creating parent directories as needed."""
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)


def to_arrow_table(
    reference_dir: Path, table_name: str, rows: Iterable[dict]
) -> pa.Table:
    """Convert rows to an Arrow table using the schema of an existing Parquet table."""
    return pa.Table.from_pylist(
        list(rows), pq.read_schema(reference_dir / f"{table_name}.parquet")
    )


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> None:
    """Write the sample tables with edge-case rows added and each table's row order shuffled."""
    rng = random.Random(7)
    table_names = (
        "staged_filings",
        "delivery_files",
        "filing_documents",
        "extract_lines",
        "extract_header",
        "code_mapping",
    )
    tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    monday = datetime(2024, 12, 30)

    tables["staged_filings"] += _make_edge_case_filings(
        [row["account_key"] for row in tables["code_mapping"]], rng
    )
    tables["delivery_files"] += [
        {"file_path": path, "modified_at": monday, "file_bytes": content}
        for path, content in make_edge_case_files().items()
    ]
    tables["filing_documents"] += [
        {
            "document_id": index,
            "member_name": "a.xml",
            "delivered_at": monday - timedelta(hours=12 * index),
            "xml_text": text,
        }
        for index, text in enumerate(make_edge_case_documents())
    ]
    headers = [
        row["heading"]
        for row in sorted(tables["extract_header"], key=lambda row: row["field_number"])
    ]
    tables["extract_lines"] += [
        {"line_id": index, "csv_line": line}
        for index, line in enumerate(_make_edge_case_lines(headers, rng))
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow_table(sample_dir, name, rows), output_dir / f"{name}.parquet"
        )
