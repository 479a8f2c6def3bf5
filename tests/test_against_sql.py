"""Check that every query with reference SQL matches DuckDB on data with many ties and invalid records."""

from __future__ import annotations

import pytest

from ledgermill.analytics import queries as analytics
from ledgermill.analytics import queries_sql as analytics_sql
from ledgermill.analytics.peers import find_comparable_companies
from ledgermill.plans import queries as plans
from ledgermill.plans import queries_sql as plans_sql
from ledgermill.plans import steps, steps_sql
from ledgermill.quality import queries as quality
from ledgermill.quality import queries_sql as quality_sql
from ledgermill.sources import tables
from tests.comparing import assert_matches_sql

CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in (
        (plans, plans_sql),
        (steps, steps_sql),
        (quality, quality_sql),
        (analytics, analytics_sql),
    )
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("levels_per_block", [2, 13])
def test_finds_comparable_companies_across_block_boundaries(
    spark, sample_dir, levels_per_block
):
    comparables_df = find_comparable_companies(
        tables.staging(spark, sample_dir), levels_per_block=levels_per_block
    )
    assert_matches_sql(comparables_df, analytics_sql.COMPARABLE_COMPANIES, sample_dir)
