"""Serialization and Arrow batch size utilities for code that runs in Python workers."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes. The JVM and Python both hold copies of each batch."""
    previous_size = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, previous_size)
