"""Near-duplicate embedding detection using multiprobe cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). A hash is the signed axis nearest to
a vector after a pseudo-random rotation: three rounds of sign flips and a fast Hadamard transform. In each table, a
vector has a primary bucket keyed by several hashes and also probes the next-closest buckets.

Candidate pairs are verified locally within bounded-size tiles. A pair is counted only in the first table that finds
it, so tiles emit an edge count and one spanning edge per vector, and pairs are never materialised as rows.

Dense clusters of near-duplicates skip pairwise comparison. By the triangle inequality, vectors within half the
threshold angle of a pivot form a clique, whose edge count follows from its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.buckets import (
    TILE_KEYS,
    assign_blocks,
    filter_shared_buckets,
    tiled,
)
from ledgermill.llm.ragged import GOLDEN_GAMMA, RaggedArray, mix64
from ledgermill.llm.tasks import map_groups
from ledgermill.llm.vectors import select_valid_vectors
from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import salted_join, with_group_aggregates
from ledgermill.workspace import checkpointed, stored

BLOCK_ROWS = 768

_LEAST_DIMENSIONS = 64
_VALUES_AT_ONCE = 1 << 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column in place. Column length must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(-1, 2, columns.shape[1] << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH scheme for cosine similarity >= ``threshold``. A lower threshold needs more tables or fewer hashes."""

    threshold: float = 0.98
    tables: int = 10
    hashes: int = 3
    probes: int = 4

    def _table_keys(self, columns: np.ndarray, table: int) -> np.ndarray:
        codes, margins = [], []
        for hash_index in range(table * self.hashes, (table + 1) * self.hashes):
            seeds = mix64(
                np.arange(3 * len(columns), dtype="u8") * GOLDEN_GAMMA
                + np.uint64(hash_index)
            )
            rotated = columns
            for flips in (seeds & 1).reshape(3, -1, 1):
                rotated = hadamard_transform(rotated * (1 - 2 * flips.astype("f4")))
            axes = np.argsort(-np.abs(rotated.T), axis=1)[:, :3]
            projections = np.take_along_axis(rotated.T, axes, axis=1)
            codes.append(mix64(seeds[2 * axes + (projections < 0)]))
            margins.append(np.abs(projections[:, :1]) - np.abs(projections[:, 1:]))
        primary_bucket = sum(code[:, :1] for code in codes)
        probe_buckets = np.hstack(
            [primary_bucket - code[:, :1] + code[:, 1:] for code in codes]
        )
        closest = np.argsort(np.hstack(margins), axis=1)[:, : self.probes - 1]
        return np.hstack(
            [primary_bucket, np.take_along_axis(probe_buckets, closest, axis=1)]
        )

    def keys(self, embeddings: pa.Array) -> pa.Array:
        """Return each non-zero vector's bucket keys in table order: the primary bucket, then the extra probes."""
        vectors = RaggedArray.from_lists(embeddings)
        keys = np.zeros((len(vectors), self.tables * self.probes), np.uint32)
        for length in np.unique(vectors.lengths).tolist():
            width = max(1 << (length - 1).bit_length(), _LEAST_DIMENSIONS)
            rows = np.flatnonzero(vectors.lengths == length)
            for batch_rows in np.array_split(
                rows, min(len(rows), 1 + len(rows) * width // _VALUES_AT_ONCE)
            ):
                columns = np.ascontiguousarray(
                    _l2_normalize(vectors.take(batch_rows).padded(width)).T, "f4"
                )
                keys[batch_rows] = np.hstack(
                    [self._table_keys(columns, table) for table in range(self.tables)]
                )
        return RaggedArray(
            keys.view("i4").ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        ).to_lists()


def _compute_cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    sides = [RaggedArray.from_lists(side) for side in (ones, others)]
    width = max(side.lengths.max(initial=1) for side in sides)
    return pa.array(
        np.einsum("vd,vd->v", *(_l2_normalize(side.padded(width)) for side in sides))
    )


def _assign_cliques(
    hashed: DataFrame, hot_buckets: DataFrame, scheme: CrossPolytopeLSH
) -> DataFrame:
    """Assign each vector a ``clique``, identified by the collision-free hash of its pivot's id.

    The candidate is the minimum ``pivot`` across the vector's ``hot_buckets``, so a dense cluster shares one pivot.
    A vector is its own pivot if that candidate is too far away or it is in no hot bucket.
    """
    default_clique = F.xxhash64("vec_id")
    candidate_cliques = hot_buckets.groupBy("vec_id").agg(
        F.min("pivot").alias("clique")
    )
    candidates = candidate_cliques.join(
        hashed.select("vec_id", "embedding").hint("merge"), "vec_id"
    )
    pivots = hashed.select(
        default_clique.alias("clique"), F.col("embedding").alias("of_pivot")
    )
    # Compare against the cosine of half the threshold angle, with a margin for rounding error.
    is_near_pivot = (
        F.arrow_udf(_compute_cosine_similarities, "double")("embedding", "of_pivot")
        >= ((1 + scheme.threshold) / 2) ** 0.5 + 1e-9
    )
    members = (
        salted_join(candidates, pivots, ["clique"], "vec_id")
        .where(is_near_pivot)
        .select("vec_id", "clique")
    )
    assignments = hashed.select("vec_id", "copies").join(
        members.hint("merge"), "vec_id", "left"
    )
    return assignments.withColumn("clique", F.coalesce("clique", default_clique))


def _count_intra_clique_edges(cliques: DataFrame) -> DataFrame:
    aggregated = with_group_aggregates(
        cliques, ["clique"], "vec_id", size=(F.sum, "copies"), root=(F.min, "vec_id")
    )
    return aggregated.selectExpr(
        "vec_id AS original", "size - copies AS links", "root"
    ).where("links > 0")


def _find_component_roots(
    size: int, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    roots = np.arange(size)
    while len(ones):
        np.minimum.at(roots, np.maximum(ones, others), np.minimum(ones, others))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[ones] != roots[others]
        ones = roots[ones[unmerged]]
        others = roots[others[unmerged]]
    return roots


def _verify_tiles(
    scheme: CrossPolytopeLSH, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    """Verify cross-clique candidate pairs, where the smaller id probes the larger id's primary bucket.

    Each tile must be sorted by id, and its rows must include the ``keys`` of the earlier tables.
    """
    columns = {
        name: batch[name].to_numpy()
        for name in ("vec_id", "copies", "clique", "probe", "block", *TILE_KEYS)
    }
    vectors = RaggedArray.from_lists(batch["embedding"])
    keys = (
        RaggedArray.from_lists(batch["keys"])
        .padded(scheme.tables * scheme.probes)
        .reshape(len(batch), scheme.tables, -1)
    )
    ids = columns["vec_id"]
    blocks = columns["block"]
    cliques = columns["clique"]
    counts = np.zeros(len(batch), np.int64)
    roots = ids.copy()
    for tile in tiles:
        is_candidate = (ids[tile, None] < ids[tile]) & (
            columns["probe"][tile] % scheme.probes == 0
        )
        is_candidate &= cliques[tile, None] != cliques[tile]
        if columns["low_block"][tile.start] != columns["high_block"][tile.start]:
            is_candidate &= blocks[tile, None] != blocks[tile]
        left, right = np.nonzero(is_candidate)
        for earlier_keys in keys[
            tile, : columns["probe"][tile.start] // scheme.probes
        ].swapaxes(0, 1):
            if len(left):
                is_unseen = (earlier_keys[left] != earlier_keys[right, :1]).all(axis=1)
                left, right = left[is_unseen], right[is_unseen]
        if len(left):
            tile_vectors = vectors.take(np.arange(tile.start, tile.stop))
            unit_vectors = _l2_normalize(
                tile_vectors.padded(tile_vectors.lengths.max())
            )
            is_match = (unit_vectors @ unit_vectors.T)[left, right] >= scheme.threshold
            left, right = left[is_match], right[is_match]
            np.add.at(counts[tile], left, columns["copies"][tile][right])
            np.add.at(counts[tile], right, columns["copies"][tile][left])
            roots[tile] = ids[tile][
                _find_component_roots(len(unit_vectors), left, right)
            ]
    return pa.record_batch({"original": ids, "links": counts, "root": roots}).filter(
        counts > 0
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    scheme: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts matches with other vectors, and ``component_id`` is the minimum id in the connected component.
    Only vectors with the same ``label`` and dimension are compared, using double-precision cosine similarity. A row
    has no matches and is kept if its id, label or ``embedding`` is null, or if the embedding is zero or has a null or
    non-finite value. Rows with the same id are treated as one vector, and exact duplicates are hashed only once.
    Other columns are ignored.
    """
    valid_vectors = select_valid_vectors(embeddings, "label").where(
        F.exists("embedding", lambda x: x != 0)
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    valid_vectors = valid_vectors.withColumn("fingerprint", fingerprint)
    duplicate_aggs = {"original": (F.min, "vec_id"), "copies": (F.sum, F.lit(1))}
    duplicate_groups = stored(
        with_group_aggregates(
            valid_vectors, ["fingerprint"], "vec_id", **duplicate_aggs
        ).drop("fingerprint"),
        "vectors",
    )
    keys_udf = F.arrow_udf(lambda embedding: scheme.keys(embedding), "array<int>")
    hashed = stored(
        duplicate_groups.where("vec_id = original").withColumn(
            "keys", keys_udf("embedding")
        ),
        "hashed",
    )

    probes = hashed.selectExpr(
        "vec_id",
        "label",
        "size(embedding) AS length",
        "posexplode(keys) AS (probe, key)",
    )
    table = F.expr(f"probe div {scheme.probes}")
    members = probes.select(
        "vec_id", "probe", F.xxhash64("label", "length", table, "key").alias("bucket")
    )
    primary_member_id = F.when(F.col("probe") % scheme.probes == 0, F.col("vec_id"))
    bucket_aggs = {
        "least": (F.min, "vec_id"),
        "last_host": (F.max, primary_member_id),
        "pivot": (F.min, F.xxhash64("vec_id")),
    }
    shared_buckets = filter_shared_buckets(members, "vec_id", **bucket_aggs)
    candidates = checkpointed(
        shared_buckets.where("vec_id <= last_host AND least < last_host").drop(
            "least", "last_host"
        )
    )

    cliques = checkpointed(
        _assign_cliques(hashed, candidates.where(F.col("members") > block_rows), scheme)
    )
    with_cliques = candidates.drop("members", "pivot").join(
        cliques.drop("copies").hint("merge"), "vec_id"
    )
    with_blocks = assign_blocks(
        checkpointed(with_cliques), "vec_id", "clique", block_rows
    )
    with_embeddings = with_blocks.join(
        hashed.select("vec_id", "copies", "embedding", "keys").hint("merge"), "vec_id"
    )
    tiles = tiled(
        with_embeddings.withColumn(
            "keys", F.slice("keys", 1, (table * scheme.probes).cast("int"))
        )
    )
    verify = partial(_verify_tiles, scheme)
    cross_clique_edges = map_groups(
        tiles, TILE_KEYS, verify, "original long, links long, root long", ["vec_id"]
    )
    edges = checkpointed(cross_clique_edges.union(_count_intra_clique_edges(cliques)))

    counts = edges.groupBy("original").agg(F.sum("links").alias("links"))
    components = connected_components(edges, "original", "root").withColumnRenamed(
        "node", "original"
    )
    results = salted_join(
        duplicate_groups.select("vec_id", "original", "copies"),
        counts.join(components.hint("merge"), "original", "left"),
        ["original"],
        "vec_id",
        "left",
    )
    rows = embeddings.select(F.col("vec_id").cast("long")).join(
        results.hint("merge"), "vec_id", "left"
    )
    return rows.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, original, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))
