"""Tests that storage layouts used to avoid a shuffle or rebuild give the same results as a full rebuild."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
from ledgermill.plans.financials import full_table
from ledgermill.sinks.bucketed import BucketedFolder
from ledgermill.sources import tables
from tests.comparing import assert_rows
from tests.samples import (
    MONTH_FOLDER,
    make_accounts_xml,
    make_delivery_archive,
    write_files,
)
from tests.test_plans import count_plan_nodes


def select_test_accounts(staging_df):
    """Drop all amount columns except ``amt_fl`` and ``amt_di`` to keep query plans small."""
    return staging_df.select(
        [
            name
            for name in staging_df.columns
            if "amt_" not in name or name in ("amt_fl", "amt_di")
        ]
    )


def test_bucketed_parts_aggregate_as_one_table_without_shuffle(spark, tmp_path):
    folder = BucketedFolder(spark, f"{tmp_path}/by id", "id", 3)
    parts = [folder.write(spark.range(100), "numbers") for _ in range(3)]
    counts_df = folder.read(parts[:2], "id bigint").groupBy("id").count()
    assert (
        count_plan_nodes(counts_df, "Exchange") == 0
        and spark.catalog.listTables(pattern="bucketed_*") == []
    )
    assert_rows(counts_df, [(i, 2) for i in range(100)])
