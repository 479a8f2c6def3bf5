"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint like :func:`checkpointed`, and also return aggregate metrics observed without an extra scan.

    Metrics are collected in the write stage, where Spark counts each task once regardless of retries.
    """
    if not measures:
        return checkpointed(rows), {}
    obs = Observation()
    return checkpointed(
        rows.observe(obs, *(expr.alias(name) for name, expr in measures.items()))
    ), dict(obs.get)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize like :func:`checkpointed`, but as Parquet, to allow column pruning and predicate pushdown."""
    output_path = new_run_path(rows.sparkSession, label)
    rows.write.parquet(output_path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)
