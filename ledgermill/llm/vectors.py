"""Embedding validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_valid_vectors(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per id, with ``vec_id``, ``embedding`` and ``extra_columns``.

    Rows with a null in any of these columns, or a null or non-finite component, are dropped. The remaining rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = (
        embeddings.select(F.col("vec_id").cast("long"), "embedding", *extra_columns)
        .dropna()
        .where(is_finite)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(F.struct("embedding", *extra_columns)).alias("least"))
        .select("vec_id", "least.*")
    )
