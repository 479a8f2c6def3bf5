"""Data quality checks on the content of XML filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.keys import (
    CLOSING_DATE_COLUMN,
    PERIOD_KEY,
    normalize_company_id,
)
from ledgermill.operators.accounts import (
    accepted_filings,
    cell_amount_sql,
    filing_status,
    first_line_sql,
    identity_field_sql,
    well_formed_filings,
)
from ledgermill.operators.joins import salted_join
from ledgermill.plans.financials import select_best_filings
from ledgermill.sources.filings import CELLS, parse_filings
from ledgermill.sources.mapping import CodeMapping
from ledgermill.workspace import checkpointed

# Allow a rounding difference of one currency unit, plus an epsilon for floating-point error in amounts with cents.
ROUNDING_TOLERANCE = "1.000001D"


def validate_filings(documents: DataFrame, mapping: CodeMapping) -> DataFrame:
    """Return each document's validation status, with page and line counts if it is structurally valid."""
    return parse_filings(documents, ["document_id"]).select(
        "document_id",
        filing_status(mapping).alias("status"),
        F.array_size("pages").alias("page_count"),
        F.array_size("lines").alias("line_count"),
    )


def identity_field_drift(documents: DataFrame) -> DataFrame:
    """Profile the presence, completeness, cardinality and maximum length of identity fields per delivery year."""
    parsed = parse_filings(documents, [F.year("delivered_at").alias("delivery_year")])
    fields = parsed.select(
        "delivery_year", F.explode("identity").alias("field_name", "value")
    )
    value_counts = fields.groupBy("delivery_year", "field_name", "value").count()
    is_populated = F.col("value") != ""
    return value_counts.groupBy("delivery_year", "field_name").agg(
        F.sum("count").alias("documents"),
        F.sum(F.when(is_populated, F.col("count")).otherwise(0)).alias("filled"),
        F.count_if(is_populated).alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def mapping_coverage(documents: DataFrame, mapping_table: DataFrame) -> DataFrame:
    """Report usage of every populated or mapped form cell, to find unmapped cells and unused mappings.

    Codes are deduplicated within each document, so counting documents does not require shuffling form lines.
    """
    abs_amounts = (
        f"transform(lines, line -> struct(line.code, abs({cell_amount_sql(f'line.{cell}')}) AS size))"
        for cell in CELLS
    )
    populated = ", ".join(
        f"filter({cells}, cell -> cell.code IS NOT NULL AND cell.size > 0)"
        for cells in abs_amounts
    )
    well_formed = well_formed_filings(parse_filings(documents, []))
    form_columns = well_formed.selectExpr(
        f"posexplode(array({populated})) AS (position, filled)"
    )
    # Emit one entry per populated cell, plus one with a null size per distinct code to count documents.
    document_markers = "transform(array_distinct(filled.code), code -> struct(code, double(NULL) AS size))"
    entries = form_columns.selectExpr(
        "position + 1 AS col_number",
        f"inline(concat(filled, {document_markers})) AS (line_code, size)",
    )
    usage = entries.groupBy("line_code", "col_number").agg(
        F.count("size").alias("filled_lines"),
        F.count_if(F.isnull("size")).alias("documents"),
        F.sum("size").alias("absolute_total"),
    )
    mapped = (
        mapping_table.where(F.col("col_number").between(1, len(CELLS)))
        .groupBy(F.col("starting_from").alias("line_code"), "col_number")
        .agg(
            F.array_join(F.sort_array(F.collect_list("account_key")), ",").alias(
                "account_keys"
            )
        )
    )
    return mapped.join(usage, ["line_code", "col_number"], "full").fillna(
        0, usage.columns[2:]
    )


def asset_line_checks(documents: DataFrame) -> DataFrame:
    """Find asset lines whose stated net differs from gross minus write-downs. Runs per document, without a shuffle."""
    gross, written_down, stated_net = (
        cell_amount_sql(f"line.{cell}") for cell in CELLS[:3]
    )
    checks_sql = f"""
        transform(lines, (line, position) -> if(line.page = '01', struct(
            position + 1 AS line_number, line.code AS line_code, {gross} AS gross, {written_down} AS written_down,
            {stated_net} AS stated_net, {gross} - {written_down} - {stated_net} AS gap), NULL))"""
    results = well_formed_filings(parse_filings(documents, ["document_id"])).selectExpr(
        "document_id",
        f"filter({checks_sql}, line -> abs(line.gap) > {ROUNDING_TOLERANCE}) AS failed",
        "bigint(size(filter(lines.page, page -> page = '01'))) AS checked_lines",
    )
    return results.selectExpr(
        "document_id",
        "inline(failed)",
        "bigint(size(failed)) AS failed_lines",
        "checked_lines",
    )


def comparative_restatements(
    documents: DataFrame, mapping: CodeMapping, staging: DataFrame
) -> DataFrame:
    """Compare the prior-year sales reported in each accepted filing with the sales filed for that period."""
    comparatives = accepted_filings(
        parse_filings(documents, ["document_id"]), mapping
    ).select(
        "document_id",
        normalize_company_id(F.expr(identity_field_sql("siren"))).alias("SIREN"),
        F.expr(identity_field_sql("date_cloture_precedente")).alias(
            CLOSING_DATE_COLUMN
        ),
        F.expr(f"try_cast({first_line_sql('FL')}.m4 AS DOUBLE)").alias(
            "comparative_sales"
        ),
    )
    filed = select_best_filings(staging, ["FL"]).where("amt_fl IS NOT NULL")
    return salted_join(
        checkpointed(comparatives.dropna()), filed, PERIOD_KEY, "document_id"
    ).selectExpr(
        "document_id",
        "SIREN",
        f"{CLOSING_DATE_COLUMN} AS previous_closing",
        "filing_id",
        "comparative_sales",
        "amt_fl AS filed_sales",
        "comparative_sales - amt_fl AS difference",
        f"abs(comparative_sales - amt_fl) > {ROUNDING_TOLERANCE} AS restated",
    )
