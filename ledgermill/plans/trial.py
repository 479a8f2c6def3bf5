"""Trial runs of the job, whose outputs go to new folders under ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.plans import job
from ledgermill.sources import tables
from ledgermill.workspace import new_run_path


def job_settings(spark: SparkSession, data_dir: str) -> job.JobSettings:
    """Build settings to run the job on a data directory's entire landing area, with fresh output paths."""
    run_dir = new_run_path(spark, "job")
    return job.JobSettings(
        mapping_path=tables.path(data_dir, "code_mapping"),
        landing_table=tables.path(data_dir, "delivery_files"),
        archive_folder="/",
        staging_path=f"{run_dir}/staging",
        output_path=f"{run_dir}/financials",
        rejects_path=f"{run_dir}/rejects",
    )


def publish_to_new_folder(
    spark: SparkSession, staging: DataFrame | None, extract: DataFrame | None
) -> DataFrame:
    """Publish one or both sources to a new directory and return the full table as stored."""
    run_dir = new_run_path(spark, "release")
    return job.publish(
        staging, extract, f"{run_dir}/financials", f"{run_dir}/rejects"
    ).table
