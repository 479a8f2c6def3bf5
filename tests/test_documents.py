"""Test the XML filing queries against a plain Python reference parse of every document."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgermill.functions.keys import IDENTITY_COLUMNS
from ledgermill.plans import queries as plans
from ledgermill.plans import steps
from ledgermill.plans.queries_sql import BEST_FILING, READ_EXTRACT
from ledgermill.quality import queries as quality
from ledgermill.quality.queries_sql import FILING_FATES
from tests import by_hand
from tests.comparing import assert_rows, run_sql, read_table_rows


@pytest.fixture(scope="module")
def filings(odd_dir) -> dict[int, by_hand.Filing]:
    return {
        document["document_id"]: filing
        for document, filing in by_hand.documents(odd_dir)
    }


def test_validation_reports_first_matching_reject_reason(spark, odd_dir, filings):
    assert len({filing.status for filing in filings.values()}) == 6
    expected = [
        (
            doc_id,
            filing.status,
            filing.pages and len(filing.pages),
            filing.pages and len(filing.lines),
        )
        for doc_id, filing in filings.items()
    ]
    assert_rows(quality.validate_filings(spark, odd_dir), expected)


def test_form_lines_are_listed_in_document_order(spark, odd_dir, filings):
    expected = [
        (doc_id, *line)
        for doc_id, filing in filings.items()
        for line in filing.numbered_lines()
    ]
    assert_rows(plans.list_form_lines(spark, odd_dir), expected)


def test_extracts_accounts_from_accepted_filings(spark, odd_dir, filings):
    expected = [
        {"document_id": doc_id, **filing.row}
        for doc_id, filing in filings.items()
        if filing.status == "accepted"
    ]
    assert_rows(plans.extract_accounts(spark, odd_dir), expected)


def test_lookups_and_pivot_return_same_accounts(spark, odd_dir, filings):
    rows = [
        {"document_id": doc_id, **filing.row}
        for doc_id, filing in filings.items()
        if filing.row
    ]
    cells = [
        (row["document_id"], name[4:].upper(), amount)
        for row in rows
        for name, amount in row.items()
        if name.startswith("amt_")
    ]
    assert_rows(steps.attach_identity(spark, odd_dir), rows)
    assert_rows(steps.select_mapped_cell(spark, odd_dir), cells)
    assert_rows(steps.pivot_accounts(spark, odd_dir), rows)
    joined_df = steps.join_mapping(spark, odd_dir).selectExpr(
        "document_id", "account_key", "line_number IS NULL"
    )
    assert_rows(
        joined_df, [(doc_id, key, amount is None) for doc_id, key, amount in cells]
    )


def test_parse_and_filter_steps_match_reference(spark, odd_dir, filings):
    parsed_filings = {
        doc_id: filing for doc_id, filing in filings.items() if filing.pages
    }
    trees = {
        row.document_id: json.loads(row.tree)
        for row in steps.parse_filings(spark, odd_dir).collect()
        if row.tree
    }
    assert {doc_id: tree["identity"] for doc_id, tree in trees.items()} == {
        doc_id: filing.identity for doc_id, filing in parsed_filings.items()
    }

    identities = [
        (doc_id, *(filing.identity.get(name) or None for name in IDENTITY_COLUMNS))
        for doc_id, filing in parsed_filings.items()
    ]
    assert_rows(steps.project_identity(spark, odd_dir), identities)
    statement_rows = [
        (doc_id, ",".join(filter(None, filing.pages)))
        for doc_id, filing in parsed_filings.items()
        if {"02", "03"} & {*filing.pages}
    ]
    assert_rows(steps.filter_statement_pages(spark, odd_dir), statement_rows)
    net_results = [
        (doc_id, filing.row["amt_di"])
        for doc_id, filing in parsed_filings.items()
        if filing.row and filing.row["amt_di"] != 0
    ]
    assert_rows(steps.filter_net_result(spark, odd_dir), net_results)


def test_non_numeric_cells_are_cast_to_null(spark, odd_dir, filings):
    def parse_number(text: str) -> float | None:
        return (
            float(text) if by_hand.NUMBER_PATTERN.fullmatch(text.strip(" ")) else None
        )

    expected = [
        (
            doc_id,
            line_number,
            line["page"],
            line.get("code"),
            *(parse_number(line.get(cell, "0")) for cell in by_hand.CELLS),
        )
        for doc_id, filing in filings.items()
        for line_number, line in enumerate(filing.lines or [], start=1)
    ]
    assert_rows(steps.cast_cells(spark, odd_dir), expected)


def test_collects_rejects_from_all_three_tables(spark, odd_dir, filings):
    expected = [
        ("filing_documents", doc_id, filing.status)
        for doc_id, filing in filings.items()
        if filing.status != "accepted"
    ]
    filing_outcomes = run_sql(FILING_FATES, odd_dir)
    extract_rows = run_sql(READ_EXTRACT, odd_dir)
    expected += [
        ("staged_filings", row["filing_id"], "bad_key")
        for row in filing_outcomes
        if row["fate"] == "bad_key"
    ]
    expected += [
        ("extract_lines", row["line_id"], row["status"])
        for row in extract_rows
        if row["status"] != "ok"
    ]
    assert_rows(steps.reject_invalid(spark, odd_dir), expected)


def test_identity_field_drift(spark, odd_dir):
    values_by_year_and_field = defaultdict(list)
    for document, filing in by_hand.documents(odd_dir):
        for name, value in filing.identity.items():
            values_by_year_and_field[document["delivered_at"].year, name].append(value)
    expected = [
        (
            *key,
            len(values),
            sum(map(bool, values)),
            len(set(values) - {""}),
            max(map(len, values)),
        )
        for key, values in values_by_year_and_field.items()
    ]
    assert_rows(quality.identity_field_drift(spark, odd_dir), expected)


def test_mapping_coverage(spark, odd_dir, filings):
    keys_by_cell = defaultdict(list)
    usages_by_cell = defaultdict(list)
    for account in read_table_rows(odd_dir, "code_mapping"):
        keys_by_cell[account["starting_from"], account["col_number"]].append(
            account["account_key"]
        )
    for doc_id, filing in filings.items():
        for _, _, code, *cells in filing.numbered_lines():
            for column, amount in enumerate(cells, start=1):
                if code is not None and amount:
                    usages_by_cell[code, column].append((doc_id, abs(amount)))
    expected = [
        (
            *cell,
            ",".join(sorted(keys_by_cell[cell])) or None,
            len(usages),
            len(dict(usages)),
            sum(abs_amount for _, abs_amount in usages),
        )
        for cell in {*keys_by_cell, *usages_by_cell}
        for usages in [usages_by_cell[cell]]
    ]
    assert_rows(quality.mapping_coverage(spark, odd_dir), expected)


def test_flags_asset_lines_off_by_more_than_one(spark, odd_dir, filings):
    expected = []
    for doc_id, filing in filings.items():
        checked_lines = [
            (
                line_number,
                code,
                gross,
                depreciation,
                net,
                float(
                    Decimal(str(gross)) - Decimal(str(depreciation)) - Decimal(str(net))
                ),
            )
            for line_number, page, code, gross, depreciation, net, _ in filing.numbered_lines()
            if page == "01"
        ]
        failed_lines = [line for line in checked_lines if abs(line[-1]) > 1]
        expected += [
            (doc_id, *line, len(failed_lines), len(checked_lines))
            for line in failed_lines
        ]
    assert expected
    assert_rows(quality.asset_line_checks(spark, odd_dir), expected)


def test_comparative_restatements(spark, odd_dir, filings):
    best_filings = {
        (row["SIREN"], row["date_cloture_exercice"]): row
        for row in run_sql(BEST_FILING, odd_dir)
    }
    expected = []
    for doc_id, filing in filings.items():
        if filing.status != "accepted" or not filing.row["siren"]:
            continue
        prior_period_key = (
            filing.row["siren"].rjust(9, "0"),
            filing.row["date_cloture_precedente"],
        )
        comparative_sales = next(
            (line.get("m4") for line in filing.lines if line.get("code") == "FL"), None
        )
        filed_sales = best_filings.get(prior_period_key, {}).get("amt_fl")
        if comparative_sales is not None and filed_sales is not None:
            difference = float(comparative_sales) - filed_sales
            filing_id = best_filings[prior_period_key]["filing_id"]
            expected.append(
                (
                    doc_id,
                    *prior_period_key,
                    filing_id,
                    float(comparative_sales),
                    filed_sales,
                    difference,
                    abs(difference) > 1,
                )
            )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(quality.comparative_restatements(spark, odd_dir), expected)
