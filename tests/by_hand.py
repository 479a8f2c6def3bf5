"""Slow, pure-Python reference implementations of jobs that SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from ledgermill.functions.keys import IDENTITY_COLUMNS
from tests.comparing import read_table_rows

CELLS = ("m1", "m2", "m3", "m4")
NUMBER_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass
class Filing:
    """A parsed filing. ``row`` is its staging record, set only if all amounts are numeric."""

    status: str
    identity: dict[str, str] = field(default_factory=dict)
    pages: list[str | None] | None = None
    lines: list[dict] | None = None
    row: dict | None = None

    def numbered_lines(self) -> list[tuple]:
        """Return the line number, page, code and four cells for each line of a successfully parsed filing."""
        lines = enumerate(self.lines if self.row else [], start=1)
        return [
            (i, line["page"], line.get("code"), *(float(line.get(c, 0)) for c in CELLS))
            for i, line in lines
        ]


def _children(parents: list, name: str | None = None) -> list:
    nodes = (
        node
        for parent in parents
        for node in parent.childNodes
        if node.nodeType == node.ELEMENT_NODE
    )
    return [node for node in nodes if name in (None, node.tagName)]


def parse_filing(text: str, mapping: list[dict]) -> Filing:
    """Parse and validate an XML document, and apply the code mapping."""
    try:
        bilans = _children(_children([minidom.parseString(text)], "bilans"), "bilan")
    except ExpatError:
        return Filing("bad_xml")
    fields = _children(_children(bilans, "identite"))
    pages = _children(_children(bilans, "detail"), "page")
    if len(bilans) != 1 or not fields or not pages:
        return Filing("bad_structure")

    filing = Filing(
        "bad_amount",
        pages=[dict(page.attributes.items()).get("numero") for page in pages],
        lines=[],
    )
    for node in reversed(fields):
        parts = (
            part.data for part in node.childNodes if part.nodeType != part.COMMENT_NODE
        )
        filing.identity[node.tagName] = "".join(parts).strip(" \t\r\n")
    for page, number in zip(pages, filing.pages):
        filing.lines += [
            dict(line.attributes.items()) | {"page": number}
            for line in _children([page], "liasse")
        ]
    if not all(
        NUMBER_PATTERN.fullmatch(line.get(cell, "0").strip(" "))
        for line in filing.lines
        for cell in CELLS
    ):
        return filing

    filing.row = {name: filing.identity.get(name) or None for name in IDENTITY_COLUMNS}
    for account in mapping:
        matches = [
            line
            for line in filing.lines
            if line.get("code") == account["starting_from"]
        ]
        amount = (
            float(matches[0].get(f"m{account['col_number']}", 0)) if matches else None
        )
        filing.row["amt_" + account["account_key"].lower()] = amount
    if not {"02", "03"} & set(filing.pages):
        filing.status = "no_statement"
    else:
        filing.status = "zero_result" if filing.row["amt_di"] == 0 else "accepted"
    return filing


def documents(data_dir: str) -> list[tuple[dict, Filing]]:
    """Return each standalone document paired with its parsed filing."""
    mapping = read_table_rows(data_dir, "code_mapping")
    return [
        (row, parse_filing(row["xml_text"], mapping))
        for row in read_table_rows(data_dir, "filing_documents")
    ]


def _read_zip_entries(content: bytes, suffix: str) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                item.filename: archive.read(item)
                for item in archive.infolist()
                if item.filename.endswith(suffix)
            }
    except zipfile.BadZipFile:
        return None


def iter_archive_members(file: dict) -> Iterator[tuple[str, str, str, bytes | None]]:
    """Yield the XML members of a landing file. Unreadable ZIPs are yielded with ``None`` as their content."""
    path = file["file_path"]
    inner_zips = (
        _read_zip_entries(file["file_bytes"], ".zip") if path.endswith(".zip") else {}
    )
    if inner_zips is None:
        yield path, "", "", None
    for inner_name, inner_bytes in (inner_zips or {}).items():
        members = _read_zip_entries(inner_bytes, ".xml")
        for member_name, content in (
            {"": None} if members is None else members
        ).items():
            yield path, inner_name, member_name, content


def parse_delivery_folders(path: str) -> tuple[str | None, str | None]:
    """Extract the delivery year and month from a path's directory names."""
    folders = path.partition("Bilans_Donnees_Saisies/")[2].split("/")[:-1]
    return (folders[1], folders[2]) if len(folders) >= 3 else (None, None)


def parse_member(content: bytes | None, mapping: list[dict]) -> Filing:
    """Parse and validate content yielded by ``iter_archive_members``."""
    try:
        return (
            Filing("bad_archive")
            if content is None
            else parse_filing(content.decode(), mapping)
        )
    except UnicodeDecodeError:
        return Filing("bad_encoding")


def count_members(file: dict) -> list[tuple[str, str, int]]:
    """Count the XML members in each readable inner ZIP of a landing file."""
    inner_zips = (
        _read_zip_entries(file["file_bytes"], ".zip")
        if file["file_path"].endswith(".zip")
        else None
    )
    members_by_zip = {
        name: _read_zip_entries(inner_bytes, ".xml")
        for name, inner_bytes in (inner_zips or {}).items()
    }
    return [
        (file["file_path"], name, len(members))
        for name, members in members_by_zip.items()
        if members is not None
    ]


def compute_expected_ingest(
    data_dir: str, mapping: list[dict] | None = None
) -> tuple[list[dict], list[dict]]:
    """Return the expected staged rows and rejects for a data directory, using its stored mapping by default."""
    mapping = mapping or read_table_rows(data_dir, "code_mapping")
    staged = []
    rejects = []
    for file in read_table_rows(data_dir, "delivery_files"):
        year, month = parse_delivery_folders(file["file_path"])
        if year is None and file["file_path"].endswith(".zip"):
            rejects.append(
                {
                    "file_path": file["file_path"],
                    "inner_name": "",
                    "member_name": "",
                    "reason": "bad_path",
                }
            )
            continue
        for *names, content in iter_archive_members(file):
            origin = dict(zip(("file_path", "inner_name", "member_name"), names))
            filing = parse_member(content, mapping)
            if filing.status == "accepted":
                staged.append(
                    origin
                    | filing.row
                    | {"delivery_year": year, "delivery_month": month}
                )
            else:
                rejects.append(origin | {"reason": filing.status})
    return staged, rejects


def count_delivery_outcomes(data_dir: str) -> Counter:
    """Count archives, inner ZIPs and members by outcome."""
    staged, rejects = compute_expected_ingest(data_dir)
    levels = (
        (
            "members"
            if row["member_name"]
            else "inner_zips" if row["inner_name"] else "files"
        )
        for row in rejects
    )
    totals = Counter(zip(levels, (row["reason"] for row in rejects)))
    rejected_paths = {row["file_path"] for row in rejects if not row["inner_name"]}
    for file in read_table_rows(data_dir, "delivery_files"):
        if (
            file["file_path"].endswith(".zip")
            and file["file_path"] not in rejected_paths
        ):
            totals.update(
                {
                    ("files", "passed"): 1,
                    ("inner_zips", "passed"): len(count_members(file)),
                }
            )
    return totals + Counter({("members", "passed"): len(staged)})


def append_with_filing_ids(
    existing_rows: list[dict], new_rows: list[dict]
) -> list[dict]:
    """Append new rows to the existing staging rows, assigning sequential filing IDs in source path order."""
    next_id = max((row["filing_id"] for row in existing_rows), default=0) + 1
    sorted_rows = sorted(
        new_rows,
        key=lambda row: (row["file_path"], row["inner_name"], row["member_name"]),
    )
    return existing_rows + [
        row | {"filing_id": next_id + i} for i, row in enumerate(sorted_rows)
    ]


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]
