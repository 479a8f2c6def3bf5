"""Entity resolution across company ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import normalize_text
from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import with_group_aggregates
from ledgermill.operators.selection import usable_filings
from ledgermill.workspace import checkpointed


def cluster_company_identities(staging: DataFrame) -> DataFrame:
    """Cluster company ids that are linked, directly or transitively, by filing under the same name and address.

    Each id is linked only to the lowest id for each name and address it used. This yields the same connected
    components as linking all pairs, with only one edge per row.
    """
    identities = checkpointed(
        usable_filings(staging)
        .select(
            "SIREN",
            normalize_text("denomination").alias("name"),
            normalize_text("adresse").alias("address"),
        )
        .distinct()
    )
    edges = with_group_aggregates(
        identities.dropna(), ["name", "address"], "SIREN", first_user=(F.min, "SIREN")
    )
    components = connected_components(edges, "SIREN", "first_user").withColumnRenamed(
        "node", "SIREN"
    )
    # The root (lowest id) of each cluster has no row in components, so it is added separately.
    members = with_group_aggregates(
        components, ["component"], "SIREN", others=(F.sum, F.lit(1))
    )
    roots = (
        components.groupBy("component")
        .agg(F.count("*").alias("others"))
        .withColumn("SIREN", F.col("component"))
    )
    return (
        identities.select("SIREN")
        .distinct()
        .join(members.unionByName(roots).hint("merge"), "SIREN", "left")
        .selectExpr(
            "SIREN",
            "coalesce(component, SIREN) AS cluster_id",
            "coalesce(others, 0) + 1 AS cluster_size",
        )
    )
