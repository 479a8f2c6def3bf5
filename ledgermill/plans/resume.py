"""Resumable ingestion that can be safely interrupted and restarted at any point."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.operators.joins import prefilter_by_bitmap
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.plans.ingest import ingest, read_quarantine
from ledgermill.sources.mapping import CodeMapping
from ledgermill.sources.staging import read_staging
from ledgermill.workspace import checkpointed, new_run_path


@dataclass(frozen=True)
class ResumableIngest:
    """Ingests archives in steps and records each completed step in a ledger table.

    Each step writes to staging, rejects and the ledger, in that order. If a step is interrupted, its archives
    remain pending, and the next run appends only the rows that have not been written yet.
    """

    mapping: CodeMapping
    staging_path: str
    rejects_path: str
    ledger_path: str
    archives_per_step: int = 20_000

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Return the completed archives with the number of the run that completed each one."""
        return storage.read_or_empty(
            spark, self.ledger_path, "file_path string, run_number int"
        )

    def _staged_paths(self, spark: SparkSession) -> DataFrame:
        staging = read_staging(spark, self.staging_path)
        return staging.selectExpr(
            "file_path"
            if "file_path" in staging.columns
            else "string(NULL) AS file_path"
        )

    def _steps(self, pending: DataFrame) -> DataFrame:
        """Assign each path to a ``step``, with partially ingested archives (``begun``) first."""
        spark = pending.sparkSession
        staged = self._staged_paths(spark)
        rejected = read_quarantine(spark, self.rejects_path).select("file_path")
        started = (
            prefilter_by_bitmap(staged.union(rejected), pending, ["file_path"])
            .distinct()
            .withColumn("begun", F.lit(True))
        )
        flagged = pending.join(started.hint("merge"), "file_path", "left").fillna(False)
        ordered = with_ordered_window(flagged, [], [F.desc("begun"), "file_path"])
        return ordered.selectExpr(
            "file_path", "begun", f"(position - 1) div {self.archives_per_step} AS step"
        )

    def run(self, archives: DataFrame) -> int:
        """Ingest archives missing from the ledger and return their count. Writes no output if none are pending.

        The backlog is computed once and written to shared storage partitioned by step, so each step reads only its
        own partition.
        """
        spark = archives.sparkSession
        ledger = self.ledger(archives.sparkSession)
        pending = checkpointed(
            archives.select("file_path").join(
                ledger.hint("merge"), "file_path", "left_anti"
            )
        )
        if pending.isEmpty():
            return 0
        run_number = (ledger.agg(F.max("run_number")).first()[0] or 0) + 1
        backlog = checkpointed(self._steps(pending))
        backlog_path = new_run_path(spark, "backlog")
        pending_count, started_count = backlog.agg(
            F.count("*"), F.count_if("begun")
        ).first()
        if "file_bytes" in archives.columns:
            backlog = prefilter_by_bitmap(archives, backlog, ["file_path"]).join(
                backlog.hint("merge"), "file_path"
            )
        backlog.write.partitionBy("step").parquet(backlog_path)
        for step, offset in enumerate(range(0, pending_count, self.archives_per_step)):
            step_archives = spark.read.parquet(f"{backlog_path}/step={step}")
            ingest(
                step_archives,
                self.mapping,
                self.staging_path,
                self.rejects_path,
                skip_known=offset < started_count,
            )
            ledger_entries = step_archives.select(
                "file_path", F.lit(run_number).alias("run_number")
            )
            ledger_entries.hint("rebalance").write.parquet(
                self.ledger_path, mode="append"
            )
        return pending_count

    def report(self, spark: SparkSession) -> DataFrame:
        """Per finished archive: ``done`` or why it was refused whole, and its rows in staging and quarantine."""
        staged = self._staged_paths(spark)
        combined = (
            self.ledger(spark)
            .unionByName(
                staged.withColumn("staged", F.lit(True)), allowMissingColumns=True
            )
            .unionByName(
                read_quarantine(spark, self.rejects_path), allowMissingColumns=True
            )
        )
        archive_reject_reason = F.max(
            F.when(F.col("inner_name") == "", F.col("reason"))
        )
        report = combined.groupBy("file_path").agg(
            F.coalesce(archive_reject_reason, F.lit("done")).alias("status"),
            F.count("staged").alias("staged_rows"),
            F.count("reason").alias("rejected_rows"),
            F.min("run_number").alias("run_number"),
        )
        return report.where(F.col("run_number").isNotNull())
