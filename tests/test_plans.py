"""Tests for physical plan structure, which determines how the jobs perform on a cluster."""

from __future__ import annotations

import re

import pytest

from ledgermill import workspace
from ledgermill.analytics import sectors
from ledgermill.analytics.companies import find_loss_streaks
from ledgermill.operators.accounts import accepted_filings, build_wide_accounts
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.plans import queries as plans
from ledgermill.plans import steps
from ledgermill.plans.financials import company_years, full_table
from ledgermill.plans.ingest import parse_and_validate
from ledgermill.quality import queries as quality
from ledgermill.sources import tables
from ledgermill.sources.filings import parse_filings
from ledgermill.workspace import checkpointed


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", explain_plan(df), re.MULTILINE))


def test_publish_uses_two_shuffles_and_partially_deduplicates_first(spark, sample_dir):
    financials_df = full_table(tables.staging(spark, sample_dir))
    plan = explain_plan(financials_df)
    assert count_plan_nodes(financials_df, "Exchange") == 2
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert "Python" not in plan


def test_analysis_prunes_unused_account_columns(spark, sample_dir):
    streaks_df = find_loss_streaks(tables.staging(spark, sample_dir))
    assert set(re.findall(r"amt_(\w+):double", explain_plan(streaks_df))) == {
        "fl",
        "di",
        "dl",
        "do",
    }
    assert count_plan_nodes(streaks_df, "Exchange") == 2


def test_xml_is_parsed_once_and_mapped_without_shuffle(spark, sample_dir, mapping):
    parsed_df = parse_filings(
        tables.read(spark, sample_dir, "filing_documents"), ["document_id"]
    )
    accounts_df = build_wide_accounts(
        accepted_filings(parsed_df, mapping), mapping, ["document_id"]
    ).where("document_id > 7")
    assert (
        count_plan_nodes(accounts_df, "ArrowEvalPython"),
        count_plan_nodes(accounts_df, "Exchange"),
    ) == (1, 0)
    assert "GreaterThan(document_id,7)" in explain_plan(accounts_df)


def test_archives_are_read_once_and_shuffled_once(
    spark, sample_dir, mapping, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        workspace,
        "checkpointed",
        lambda df: checkpoint_inputs.append(df.select("*")) or checkpointed(df),
    )
    result = parse_and_validate(tables.read_archives(spark, sample_dir), mapping)
    assert [
        (count_plan_nodes(df, "Scan"), count_plan_nodes(df, "Exchange"))
        for df in (*checkpoint_inputs, result.rows)
    ] == [(1, 1), (1, 0)]


@pytest.mark.parametrize(
    "query", [quality.validate_filings, plans.list_form_lines, steps.join_mapping]
)
def test_documents_are_not_shuffled_at_any_scale(spark, data_root, query):
    assert [
        count_plan_nodes(query(spark, str(data_root / scale)), "Exchange")
        for scale in ("sf0.001", "sf0.1")
    ] == [0, 0]


def test_union_of_sources_avoids_global_sort(spark, sample_dir):
    assert "rangepartitioning" not in explain_plan(
        steps.union_common_columns(spark, sample_dir)
    )


def test_sector_leaders_apply_top_n_before_shuffle_without_full_ranking(
    spark, sample_dir, monkeypatch
):
    checkpoint_plans = []
    monkeypatch.setattr(
        sectors,
        "checkpointed",
        lambda df: checkpoint_plans.append(explain_plan(df)) or checkpointed(df),
    )
    leaders_df = sectors.find_sector_leaders(tables.staging(spark, sample_dir))
    assert "row_number(), 10, Partial" in checkpoint_plans[1]
    assert count_plan_nodes(
        leaders_df, "Window"
    ) == 0 and "rangepartitioning" not in "".join(
        [*checkpoint_plans, explain_plan(leaders_df)]
    )


def test_extract_line_is_split_once(spark, sample_dir):
    company_years_df = company_years(
        None, tables.extract(spark, sample_dir), columns=["C_IS_Sales"]
    )
    assert explain_plan(company_years_df).count("split(csv_line") == 1


def test_conflict_preview_avoids_global_sort(spark, sample_dir):
    plan = explain_plan(quality.conflict_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.delivery_inventory,
        quality.filing_fates,
        quality.source_conflicts,
        quality.invalid_company_ids,
        quality.comparative_restatements,
    ],
)
def test_growing_tables_are_not_broadcast_even_when_small(spark, sample_dir, query):
    assert count_plan_nodes(query(spark, sample_dir), "BroadcastExchange") == 0


def test_keys_are_broadcast_only_below_size_limit(spark):
    large_df = spark.range(10**9)
    keys_df = spark.range(10**7).where("id < 100")
    assert (
        count_plan_nodes(
            large_df.join(broadcast_if_small(keys_df), "id"), "BroadcastHashJoin"
        )
        == 1
    )
    assert (
        count_plan_nodes(
            large_df.join(broadcast_if_small(keys_df, limit=1000), "id"),
            "BroadcastHashJoin",
        )
        == 0
    )
