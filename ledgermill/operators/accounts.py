"""Validate parsed filings and transform them into form lines or one wide row of accounts per filing.

For ingestion, the mapping is compiled into lookups on each filing's own array of lines, so form lines are
never shuffled. The same accounts are also available in long format, with the source line of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.amounts import DECIMAL_PATTERN, select_amounts, staged_name
from ledgermill.functions.keys import IDENTITY_COLUMNS
from ledgermill.functions.text import literal, quoted
from ledgermill.sources.filings import CELLS
from ledgermill.sources.mapping import CodeMapping

ACCEPTED = "accepted"
FILING_REJECT_REASONS = (
    "bad_xml",
    "bad_structure",
    "bad_amount",
    "no_statement",
    "zero_result",
)

# The equity and liabilities page and the income statement page. A filing must have at least one of them.
STATEMENT_PAGES = ("02", "03")


def _first_with_code(array_sql: str, code: str) -> str:
    return f"get({array_sql}, int(array_position(lines.code, {literal(code)})) - 1)"


def first_line_sql(code: str) -> str:
    """Return SQL for a filing's first form line with this code (null if there is none)."""
    return _first_with_code("lines", code)


def cell_amount_sql(cell: str) -> str:
    """Return SQL that casts a cell of a well-formed filing to a double. Blank cells become 0."""
    return f"coalesce(try_cast({cell} AS DOUBLE), 0D)"


def identity_field_sql(name: str) -> str:
    """Return SQL for an identity field (null if it is missing or empty)."""
    return f"nullif(try_element_at(identity, {literal(name)}), '')"


def has_invalid_amount() -> Column:
    """Check whether any populated cell of a filing is not a decimal number."""
    # Check all cells with one regex by prefixing each with a control character that is illegal in XML.
    cells = F.concat_ws("\x01", F.lit(""), *(f"lines.{cell}" for cell in CELLS))
    return cells.rlike(rf"\x01(?! *{DECIMAL_PATTERN} *(?:\x01|\z))")


def has_statement() -> Column:
    """Check whether a filing has at least one of the statement pages."""
    return F.arrays_overlap("pages", F.lit(list(STATEMENT_PAGES))).eqNullSafe(True)


def net_result(mapping: CodeMapping) -> Column:
    """Return a filing's net result as filed, or null if the line is missing."""
    line = first_line_sql(mapping.net_result.line_code)
    return F.expr(
        f"if({line} IS NULL, NULL, {cell_amount_sql(f'{line}.m{mapping.net_result.cell}')})"
    )


def filing_status(mapping: CodeMapping) -> Column:
    """Return ``accepted`` or the first reject reason that applies to a parsed filing.

    A net result of 0 indicates an empty filing and is rejected; a filing with no net result line is accepted.
    """
    return (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(has_invalid_amount(), "bad_amount")
        .when(~has_statement(), "no_statement")
        .when(net_result(mapping) == 0, "zero_result")
        .otherwise(ACCEPTED)
    )


def accepted_filings(parsed: DataFrame, mapping: CodeMapping) -> DataFrame:
    """Return the parsed filings that pass all validation checks."""
    return parsed.where(filing_status(mapping) == ACCEPTED)


def well_formed_filings(parsed: DataFrame) -> DataFrame:
    """Return the parsed filings with valid structure and amounts, without applying business rules."""
    return parsed.where(F.col("fault").isNull() & ~has_invalid_amount())


def identity_columns(fields: Sequence[str] = IDENTITY_COLUMNS) -> list[str]:
    """Return one SQL select expression per identity field."""
    return [f"{identity_field_sql(name)} AS {quoted(name)}" for name in fields]


def build_wide_accounts(
    parsed: DataFrame, mapping: CodeMapping, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, the identity fields and one ``amt_`` column per account (null if its line is missing)."""
    numeric_df = parsed.selectExpr(
        "*",
        *(
            f"transform(lines.{m}, cell -> {cell_amount_sql('cell')}) AS {m}"
            for m in CELLS
        ),
    )
    amounts = {
        staged_name(key): _first_with_code(f"m{cell}", line_code)
        for key, line_code, cell in mapping.accounts
    }
    return select_amounts(
        numeric_df, [*keep_cols, *identity_columns(mapping.identity)], amounts
    )


def explode_raw_lines(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode filings into one row per form line, numbered in document order, with raw cell values."""
    lines = parsed.select(*keep_cols, F.posexplode("lines").alias("position", "line"))
    line_exprs = (
        "position + 1 AS line_number",
        "line.page AS page_number",
        "line.code AS line_code",
    )
    return lines.selectExpr(
        *keep_cols, *line_exprs, *(f"line.{cell}" for cell in CELLS)
    )


def explode_numeric_lines(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode well-formed filings into form lines with numeric cells. Blank cells become 0."""
    numeric_cells = {cell: F.expr(cell_amount_sql(cell)) for cell in CELLS}
    return explode_raw_lines(well_formed_filings(parsed), keep_cols).withColumns(
        numeric_cells
    )


def map_lines_to_accounts(
    parsed: DataFrame, mapping: CodeMapping, filing_cols: Sequence[str]
) -> DataFrame:
    """Return one row per well-formed filing and account, with its first form line and ``amount`` (null if no line).

    Equivalent to left joining the mapping to each filing's own lines, but without a shuffle.
    """
    accounts = ", ".join(
        f"({literal(key)}, {literal(line_code)}, {cell})"
        for key, line_code, cell in mapping.accounts
    )
    cell_exprs = (
        f"if(line IS NULL, NULL, {cell_amount_sql(f'line.{cell}')}) AS {cell}"
        for cell in CELLS
    )
    return (
        parsed.selectExpr(
            *filing_cols,
            "lines",
            f"inline(array({accounts})) AS (account_key, line_code, col_number)",
        )
        .selectExpr(
            "*", "nullif(int(array_position(lines.code, line_code)), 0) AS line_number"
        )
        .selectExpr("*", "get(lines, line_number - 1) AS line")
        .selectExpr("* EXCEPT (lines, line)", "line.page AS page_number", *cell_exprs)
        .withColumn("amount", F.element_at(F.array(*CELLS), F.col("col_number")))
    )


def pivot_mapped_lines(
    mapped: DataFrame, mapping: CodeMapping, filing_cols: Sequence[str]
) -> DataFrame:
    """Pivot ``map_lines_to_accounts`` output to one row per filing, with ``amt_`` columns as in ``build_wide_accounts``."""
    wide_df = (
        mapped.groupBy(*filing_cols).pivot("account_key", mapping.keys).max("amount")
    )
    return wide_df.toDF(*filing_cols, *map(staged_name, mapping.keys))
