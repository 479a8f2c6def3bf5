"""Cluster companies into business-model segments using k-means on their profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.analytics.peers import PROFILE_FEATURES, build_company_profiles
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.sinks.parquet import replace_table
from ledgermill.workspace import checkpointed


def _assign_clusters(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    profile = F.struct(*PROFILE_FEATURES)
    if not profiles.agg(F.min(profile) < F.max(profile)).first()[0]:
        # K-means requires at least two distinct points.
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    return (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        .fit(points)
        .transform(points)
    )


def company_segments(
    staging: DataFrame, centroids_path: str, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each company's ``segment`` and its ``distance`` to the segment's centroid (mean profile).

    Also writes the centroids to ``centroids_path``, with the number of ``companies`` in each segment.
    """
    clustered = _assign_clusters(
        checkpointed(build_company_profiles(staging)), num_segments, seed
    )
    means = clustered.groupBy("segment").agg(
        F.count("*").alias("companies"),
        *(F.avg(name).alias(name) for name in PROFILE_FEATURES),
    )
    centroids = replace_table(means, centroids_path).select(
        "segment", F.struct(*PROFILE_FEATURES).alias("centre")
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in PROFILE_FEATURES
    )
    # Safe to broadcast: there is one centroid per segment, regardless of data size.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        *YEAR_KEY, "segment", f"sqrt({squared_distance}) AS distance"
    )
