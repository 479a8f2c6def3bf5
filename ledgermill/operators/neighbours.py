"""Approximate nearest neighbour search in low dimensions using shifted Z-order curves.

Each curve sorts the points in an order that mostly preserves locality. The curve is split into equal-sized blocks,
regardless of density, and each block is searched by brute force. The curves' grids are offset from each other, so
neighbours separated on one curve can share a block on another (Liao, Lopez and Leutenegger, "High
Dimensional Similarity Search with Space Filling Curves", 2001). The cost is linear in the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.ordering import with_ordered_window
from ledgermill.workers import register_pickle_by_value
from ledgermill.workspace import checkpointed

register_pickle_by_value(__name__)


def _with_z_order(points: DataFrame, features: Sequence[str], curves: int) -> DataFrame:
    bits = 62 // len(features)
    cell_exprs = (
        f"bigint((({name} + 1) / 2 + curve / {curves}) * {1 << (bits - 1)}) AS cell_{axis}"
        for axis, name in enumerate(features)
    )
    ndim = len(features)
    interleaved = " | ".join(
        "("
        + " | ".join(
            f"shiftleft(cell_{axis} & {1 << bit}, {bit * (ndim - 1) + axis})"
            for bit in range(bits)
        )
        + ")"
        for axis in range(ndim)
    )
    shifted = points.selectExpr(
        "*", f"explode(sequence(0, {curves - 1})) AS curve"
    ).selectExpr("*", *cell_exprs)
    return shifted.selectExpr(*points.columns, "curve", f"{interleaved} AS z")


def _search_block(block: pa.Table, features: Sequence[str], k: int) -> pa.Table:
    block = block.sort_by("point")
    vectors = np.column_stack([block[name].to_numpy() for name in features])
    k = min(k, len(vectors) - 1)
    centred = vectors - vectors.mean(axis=0)
    # Omit the query point's squared norm: it is constant across its candidates and does not affect the ranking.
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    neighbour_idx = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(vectors)), k)
    distance = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    return pa.table(
        {
            "point": block["point"].take(query_idx),
            "neighbour": block["point"].take(neighbour_idx),
            "distance": distance,
        }
    )


def approx_nearest_neighbours(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    curves: int = 3,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``k`` approximate neighbours per point: rank (``place``), ``neighbour`` and exact Euclidean ``distance``.

    Features must be in [-1, 1]. An odd number of curves keeps the grids offset at every scale.
    """

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, features, k)

    key_type = points.schema[key].dataType.simpleString()
    z_indexed = _with_z_order(
        checkpointed(points.select(F.col(key).alias("point"), *features)),
        features,
        curves,
    )
    ordered = with_ordered_window(z_indexed, ["curve"], ["z", *features, "point"])
    block_expr = f"(position - 1) * greatest(group_rows div {block_rows}, 1) div group_rows AS block"
    candidates = (
        ordered.selectExpr("curve", block_expr, "point", *features)
        .groupBy("curve", "block")
        .applyInArrow(
            search, f"point {key_type}, neighbour {key_type}, distance double"
        )
    )
    # The collected set is bounded: each point has at most k candidates per curve.
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    ranked = (
        candidates.groupBy("point")
        .agg(top_k.alias("best"))
        .select("point", F.posexplode("best"))
    )
    return ranked.selectExpr(
        f"point AS {key}", "pos + 1 AS place", "col.neighbour", "col.distance"
    )
