"""Build a Spark session tuned for these jobs. The library produces the same results with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # HotSpot does not JIT-compile larger methods, so whole-stage codegen is slower above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds the digest of every document seen and outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Static settings that cannot be changed after Spark starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache all of a job's generated classes to avoid recompiling them for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. ``overrides`` take precedence over all defaults, and ``spark-submit`` over ``TUNING_CONFIG``."""
    spark = (
        SparkSession.builder.appName("ledgermill")
        .config(map={**STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
