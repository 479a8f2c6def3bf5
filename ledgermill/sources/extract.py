"""Read the second data source: a CSV extract with about one line per company and year, and amounts in thousands."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermill.balance import check_counts_match
from ledgermill.functions.amounts import (
    parse_decimal,
    published_name,
    prevent_codegen_fusion,
)
from ledgermill.functions.keys import normalize_company_id
from ledgermill.functions.text import quoted
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.csv_records import (
    LINE_ORDER_COLUMNS,
    ends_in_quotes,
    parse_fields,
    read_lines,
    rejoin_records,
    strip_carriage_return,
)
from ledgermill.workspace import checkpointed, stored

# Column headings of the extract's non-amount fields.
ID_HEADING = "SIREN"
YEAR_HEADING = "Années de l'exercice"
NAME_HEADING = "Raison sociale"
POSTCODE_HEADING = "PC Code postal"

# The layout of each distinct header is broadcast to all tasks. A folder with more than this cannot be one extract.
MOST_HEADERS = 1_000


@dataclass(frozen=True)
class ExtractLayout:
    """A validated header row."""

    headings: tuple[str, ...]

    def __post_init__(self) -> None:
        if missing := [
            heading
            for heading in (ID_HEADING, YEAR_HEADING)
            if heading not in self.headings
        ]:
            raise ValueError(
                f"The extract has no heading {' and no heading '.join(missing)}"
            )
        codes = [key for key, _ in self.accounts]
        if duplicates := sorted({code for code in codes if codes.count(code) > 1}):
            raise ValueError(
                f"Several headings of the extract give the code {', '.join(duplicates)}"
            )

    @classmethod
    def from_table(cls, header: DataFrame) -> ExtractLayout:
        """Build a layout from a DataFrame with ``field_number`` and ``heading`` columns."""
        fields = header.select("field_number", "heading").collect()
        return cls(tuple(heading for _, heading in sorted(fields)))

    @cached_property
    def accounts(self) -> list[tuple[str, int]]:
        """The account key and index of each amount field.

        A heading's first word is an account code if it has two characters. PC (the postcode) and words
        containing a 1 are excluded, so the extract never supplies account 1A.
        """
        first_words = (heading.split(" ")[0] for heading in self.headings)
        codes = (
            (word, index) for index, word in enumerate(first_words) if len(word) == 2
        )
        return [
            (code.upper(), index)
            for code, index in codes
            if code != "PC" and "1" not in code
        ]

    @cached_property
    def places(self) -> dict[str, int]:
        """The index of each field that is used, keyed by heading or, for amounts, by account key."""
        text_headings = (ID_HEADING, YEAR_HEADING, NAME_HEADING, POSTCODE_HEADING)
        text_indexes = {
            heading: self.headings.index(heading)
            for heading in text_headings
            if heading in self.headings
        }
        return text_indexes | dict(self.accounts)

    def text(self, heading: str) -> str:
        """Return SQL for a trimmed text field of ``record``, which is null if the field is empty or missing."""
        if heading not in self.headings:
            return "string(NULL)"
        return f"nullif(trim(record[{self.headings.index(heading)}]), '')"


def _cast_records(
    records_df: DataFrame, layout: ExtractLayout, *passthrough_columns: str
) -> DataFrame:
    siren = normalize_company_id(F.expr(layout.text(ID_HEADING)))
    year = F.regexp_substr(F.expr(layout.text(YEAR_HEADING)), F.lit(r"^[0-9]{4}\z"))
    status = (
        F.when(F.col("record").isNull(), "bad_record")
        .when(siren.isNull() | year.isNull(), "bad_key")
        .otherwise("ok")
    )
    return records_df.withColumns(
        {"status": status, "SIREN": siren, "year": year}
    ).selectExpr(
        "line_id",
        "status",
        "SIREN",
        f"{prevent_codegen_fusion('year')} AS year",
        f"{layout.text(NAME_HEADING)} AS company_name",
        f"{layout.text(POSTCODE_HEADING)} AS postcode",
        *(
            f"{parse_decimal(f'get(record, {index})')} AS {quoted(published_name(key))}"
            for key, index in layout.accounts
        ),
        *passthrough_columns,
    )


def _parse_record(text: Column, field_count: Column | int) -> Column:
    """Parse a record into its fields, or null unless it has exactly ``field_count`` of them.

    A generator expression is evaluated once, whereas a plain column would be inlined into each downstream filter.
    """
    valid_records = F.filter(
        F.array(parse_fields(text)), lambda fields: F.array_size(fields) == field_count
    )
    return F.explode_outer(valid_records).alias("record")


def parse_extract(lines: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Parse rows of ``line_id`` and ``csv_line`` into typed columns. Also supports streaming DataFrames.

    ``status`` is ``bad_record`` for a wrong field count or an unclosed quote, in which case all values are
    null; ``bad_key`` if the id or a four-digit year is missing; and ``ok`` otherwise. An amount that is not a
    plain decimal becomes null without affecting the line's other values.
    """
    return _cast_records(
        lines.select("line_id", _parse_record(F.col("csv_line"), len(layout.headings))),
        layout,
    )


def _file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (first line, if it qualifies), count of other ``lines`` and ``has_breaks`` flag."""
    text = F.col("text")
    # Grouping by the few candidate header lines avoids the sort needed to aggregate a string per file.
    header_groups_df = lines.groupBy(
        "file_path",
        F.when(text.contains(YEAR_HEADING), strip_carriage_return(text)).alias(
            "header"
        ),
    ).agg(
        F.min(F.when(F.col("file_block_start") == 0, F.col("sequence"))).alias("first"),
        F.max(ends_in_quotes(text)).alias("has_breaks"),
        F.count("*").alias("lines"),
    )
    return header_groups_df.groupBy("file_path").agg(
        F.min_by("header", "first").alias("header"),
        F.max("has_breaks").alias("has_breaks"),
        (F.sum("lines") - F.min_by("lines", "first")).alias("lines"),
    )


def _parse_layout(header: str) -> ExtractLayout:
    return ExtractLayout(tuple(next(csv.reader([header]))))


def _read_irregular_files(
    lines: DataFrame, files: DataFrame, headers: Iterable[str], id_heading: str | None
) -> DataFrame:
    """Reassemble multiline records and align each file's fields to a common layout."""
    layouts = {
        header: _parse_layout(header)
        for header in sorted(headers, key=lambda header: (-len(header), header))
    }
    common_layout = ExtractLayout(
        tuple(
            dict.fromkeys(name for layout in layouts.values() for name in layout.places)
        )
    )
    layout_rows = [
        (
            header,
            len(layout.headings),
            [layout.places.get(name) for name in common_layout.headings],
            (
                layout.headings.index(id_heading)
                if id_heading in layout.headings
                else None
            ),
        )
        for header, layout in layouts.items()
    ]
    layouts_df = lines.sparkSession.createDataFrame(
        layout_rows, "header string, width int, places array<int>, id_place int"
    )
    files = checkpointed(files.join(F.broadcast(layouts_df), "header"))
    lines = lookup_join(
        lines,
        files.select("file_path", "has_breaks", "width"),
        ["file_path"],
        "sequence",
    )
    rejoined_df = rejoin_records(lines.where("has_breaks"))
    records_df = (
        lines.where("NOT has_breaks").select(rejoined_df.columns).union(rejoined_df)
    )

    text = strip_carriage_return(F.col("text"))
    with_layout_df = lookup_join(records_df, files, ["file_path"], "sequence").where(
        text != F.col("header")
    )
    line_count = F.size(
        F.filter(
            F.split("text", "\n"),
            lambda line: strip_carriage_return(line) != F.col("header"),
        )
    )
    parsed_df = with_layout_df.select(
        *LINE_ORDER_COLUMNS,
        "places",
        "id_place",
        line_count.alias("lines"),
        _parse_record(text, F.col("width")),
    )
    line_id = (
        F.struct(*LINE_ORDER_COLUMNS)
        if id_heading is None
        else F.get("record", "id_place").try_cast("bigint")
    )
    aligned_fields = F.when(
        F.col("record").isNotNull(),
        F.array(F.transform("places", lambda index: F.get("record", index))),
    )
    records_df = parsed_df.select(
        line_id, "lines", F.explode_outer(aligned_fields)
    ).toDF("line_id", "lines", "record")
    return _cast_records(records_df, common_layout, "lines")


def _scan_records(
    spark: SparkSession, path: str, id_heading: str | None
) -> tuple[DataFrame, int]:
    """Return the typed records, with the number of ``lines`` each spans, and the total count of non-header lines."""
    lines_df = read_lines(spark, path)
    files_df = _file_headers(lines_df)
    header_stats = (
        files_df.groupBy("header")
        .agg(F.max("has_breaks"), F.sum("lines"))
        .take(MOST_HEADERS + 1)
    )
    headers, has_breaks, line_counts = (
        zip(*header_stats) if header_stats else ([None], [], [])
    )
    if None in headers:
        raise ValueError(
            f"A file of the extract at {path} has no header row with the heading {YEAR_HEADING}"
        )
    if len(headers) > MOST_HEADERS:
        raise ValueError(
            f"The files of the extract at {path} have more than {MOST_HEADERS} different headers"
        )
    if len(headers) > 1 or any(has_breaks) or id_heading is not None:
        return _read_irregular_files(lines_df, files_df, headers, id_heading), sum(
            line_counts
        )
    records_df = lines_df.select(
        F.struct(*LINE_ORDER_COLUMNS).alias("line_id"),
        strip_carriage_return(F.col("text")).alias("csv_line"),
    )
    typed_df = parse_extract(
        records_df.where(F.col("csv_line") != headers[0]), _parse_layout(headers[0])
    )
    return typed_df.withColumn("lines", F.lit(1)), sum(line_counts)


def read_extract_file(
    spark: SparkSession, path: str, id_heading: str | None = None
) -> DataFrame:
    """Read a CSV file with a header row, or a folder of them, into the output schema of ``parse_extract``.

    Each file, of any name and at any depth, is parsed using its own header, and missing accounts are null. Records end
    in LF or CRLF, and quoted fields may contain either; only files with such fields are shuffled. ``line_id`` is the
    number in the ``id_heading`` column or, if none is given, the record's position in the files.
    """
    return _scan_records(spark, path, id_heading)[0].drop("lines")


class LoadedExtract(NamedTuple):
    """The typed extract, materialized in the shared folder, and its record count."""

    rows: DataFrame
    records: int


def load_extract(spark: SparkSession, path: str) -> LoadedExtract:
    """Read the extract like :func:`read_extract_file` and materialize it, so jobs that reuse it parse it only once.

    Raises ``ReconciliationError`` unless the stored records span exactly as many lines as the header scan counted.
    """
    (records_df, expected_line_count), observation = (
        _scan_records(spark, path, None),
        Observation(),
    )
    observed_df = records_df.observe(
        observation, F.count("*").alias("records"), F.sum("lines").alias("lines")
    )
    stored_df = stored(observed_df.drop("lines"), "extract")
    check_counts_match(
        f"lines of {path}", expected_line_count, observation.get["lines"] or 0
    )
    return LoadedExtract(stored_df, observation.get["records"])


def unusable_lines(extract: DataFrame) -> DataFrame:
    """Return the invalid lines with their identifying columns and rejection reason."""
    invalid_df = extract.where(F.col("status") != "ok")
    return invalid_df.selectExpr(
        "line_id", "SIREN", "year", "company_name", "postcode", "status AS reason"
    )
