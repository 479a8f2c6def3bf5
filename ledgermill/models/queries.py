"""The models as queries over a data folder. What they fit is saved under ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.models import (
    anomalies,
    losses,
    sales,
    sales_index,
    sector_guess,
    segments,
)
from ledgermill.sources import tables
from ledgermill.workspace import new_run_path


def estimate_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales from the balance sheet, for filings without an income statement and for a test set."""
    return sales.estimate_missing_sales(
        tables.staging(spark, data_dir), new_run_path(spark, "sales-model")
    )


def predict_next_year_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company reports a net loss next year."""
    return losses.predict_next_year_loss(
        tables.staging(spark, data_dir), new_run_path(spark, "loss-model")
    )


def infer_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's sector from its accounts and return it alongside the reported sector."""
    return sector_guess.infer_missing_sector(tables.staging(spark, data_dir))


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight business-model segments by cost structure, margin and working capital."""
    return segments.company_segments(
        tables.staging(spark, data_dir), new_run_path(spark, "segment-centres")
    )


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly sales index per sector, controlling for changes in which companies file."""
    return sales_index.like_for_like_index(tables.staging(spark, data_dir))


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank filings by how anomalous they are relative to their sector and the company's own history."""
    return anomalies.score_filing_anomalies(tables.staging(spark, data_dir))
