"""Reprocess all archives after a mapping correction and report the resulting changes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.functions.amounts import published_keys, published_name
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.functions.text import quoted
from ledgermill.plans import job
from ledgermill.sources.staging import read_staging


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two releases and classify each company-year as ``new``, ``removed``, ``changed`` or ``kept``.

    ``changed_keys`` lists the accounts whose published amounts differ, in code point order. An account missing from a
    release is treated as 0. The output also includes sales and EBITDA from both releases.
    """
    keys = sorted({*published_keys(old_df), *published_keys(new_df)})

    def select_diff_columns(release: DataFrame, prefix: str) -> DataFrame:
        amounts = (
            quoted(name) if name in release.columns else "0D"
            for name in map(published_name, keys)
        )
        metrics = (f"C_IS_Sales AS {prefix}_sales", f"C_IS_EBITDA AS {prefix}_ebitda")
        return release.selectExpr(
            *YEAR_KEY, f"array({', '.join(amounts)}) AS {prefix}", *metrics
        )

    changed_keys = F.filter(
        F.lit(keys), lambda _, i: F.get("old", i) != F.get("new", i)
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change_expr = """CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'removed'
        WHEN changed_keys = '' THEN 'kept' ELSE 'changed' END AS change"""
    return (
        select_diff_columns(old_df, "old")
        .join(select_diff_columns(new_df, "new").hint("merge"), YEAR_KEY, "full")
        .withColumn("changed_keys", F.when(in_both, F.array_join(changed_keys, ",")))
        .selectExpr(
            *YEAR_KEY,
            change_expr,
            "changed_keys",
            "old_sales",
            "new_sales",
            "old_ebitda",
            "new_ebitda",
        )
    )


def backfill(
    spark: SparkSession, old: job.JobSettings, new: job.JobSettings
) -> DataFrame:
    """Run the job with the corrected mapping in the ``new`` settings and diff the result against the ``old`` release.

    The mapping determines which filings are rejected, so staging cannot be patched in place. The new staging must be
    empty, and new and old output paths must not overlap, as the old outputs stay in use until consumers switch over.
    If a backfill is interrupted after staging the filings, run ``job.republish`` to complete it.
    """
    old_release = job.read_published_table(spark, old)
    output_dirs = (
        [storage.qualify_path(spark, path).rstrip("/") + "/" for path in run.outputs]
        for run in (old, new)
    )
    for old_dir, new_dir in product(*output_dirs):
        if old_dir.startswith(new_dir) or new_dir.startswith(old_dir):
            raise ValueError(
                f"A backfill leaves {old_dir} as it is, so it cannot write to {new_dir}"
            )
    if not read_staging(spark, new.staging_path).isEmpty():
        raise ValueError(
            f"A backfill needs fresh staging, and {new.staging_path} holds filings"
        )
    return diff_releases(old_release, job.run(spark, new).table)
