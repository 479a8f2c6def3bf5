"""Tests for vector search and near-duplicate embedding detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import polytope, queries
from ledgermill.llm import search as search_module
from ledgermill.llm.buckets import tiled
from ledgermill.llm.polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from ledgermill.llm.search import (
    ColumnarIndex,
    quantise_embeddings,
    find_top_inner_products,
)
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import find_connected_components, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def brute_force_nearest_neighbours(
    vectors: dict[int, list[float]], query_step: int
) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in (vec_id for vec_id in quantised if vec_id % query_step == 0):
        neg_scores = [
            (
                -sum(
                    a * b for a, b in zip(quantised[query_id], quantised[candidate_id])
                ),
                candidate_id,
            )
            for candidate_id in quantised
            if candidate_id != query_id
        ]
        rows += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(neg_scores)[:5], 1)
        ]
    return rows


def search(spark, rows, **options):
    vectors_df = quantise_embeddings(
        table(spark, rows, EMBEDDINGS_SCHEMA, "vector score rank least")
    )
    return find_top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, **options
    )


@pytest.mark.parametrize("scale", [1, 1e6])
def test_search_is_exact_across_blocks_with_ties_and_edge_cases(spark, scale):
    vectors = dict(
        enumerate(
            (np.random.default_rng(0).normal(size=(400, 19)) * scale).tolist(), -20
        )
    )
    vectors |= dict.fromkeys(range(500, 530), vectors[0]) | {
        600: [],
        605: [0.0] * 19,
        610: [3.0],
        611: [0.5] * 40,
    }
    vectors |= {615: [1.0, 0.0], 801: [2e7, 0.0]}
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*vectors.items(), *enumerate(INVALID_EMBEDDINGS, 700)]
    ]
    rows += [rows[20], (None, vectors[0], 1)]
    assert_rows(
        search(spark, rows, block_values=1500),
        brute_force_nearest_neighbours(vectors, 5),
    )


def test_search_ranks_large_values_and_raises_on_overflow(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [2e7, 0.0],
        2: [2.0**46, 1 - 2.0**46],
        3: [1e9 + 0.3, 7.0],
        5: [1e5, 1e5],
    }
    assert_rows(
        search(spark, [(*entry, 0) for entry in vectors.items()]),
        brute_force_nearest_neighbours(vectors, 5),
    )
    for too_large in (1e300, 1e15):
        with pytest.raises(Exception, match="does not fit 64 bits"):
            search(spark, [(0, [1.0], 0), (1, [too_large], 0)]).collect()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_with_few_candidates(spark, count):
    vectors = {vec_id: [1.0 - vec_id, -0.3] for vec_id in range(count)}
    assert_rows(
        search(spark, [(*entry, 0) for entry in vectors.items()]),
        brute_force_nearest_neighbours(vectors, 5),
    )


def test_search_on_sample_data(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_root / "sf0.1", "embeddings")
    }
    assert_rows(
        queries.nearest_vectors(spark, str(data_root / "sf0.1")),
        brute_force_nearest_neighbours(vectors, 50),
    )


def test_intermediate_hits_stay_bounded_with_many_candidates_and_partitions(
    spark, monkeypatch
):
    hit_counts = []
    original_ranked = search_module._ranked
    monkeypatch.setattr(
        search_module,
        "_ranked",
        lambda hits, k: hit_counts.append(hits.count()) or original_ranked(hits, k),
    )
    vectors = np.random.default_rng(3).integers(-99, 99, (30_000, 8))
    vectors[::3] = 99
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    ).repartition(60)
    result_df = find_top_inner_products(
        vectors_df.where("vec_id < 40"), vectors_df, block_values=1500
    )
    scores = np.where(np.eye(40, len(vectors)), -(2**40), vectors[:40] @ vectors.T)
    top_ids = np.argsort(-scores, kind="stable")[:, :5].tolist()
    expected = [
        (query_id, rank, candidate_id, scores[query_id, candidate_id])
        for query_id in range(40)
        for rank, candidate_id in enumerate(top_ids[query_id], 1)
    ]
    assert_rows(result_df, [tuple(map(int, row)) for row in expected])
    assert len(hit_counts) == 3 and max(hit_counts) < 40 * 5 * 25


def test_search_skips_blocks_of_low_norm_vectors(monkeypatch):
    indexed_blocks = []
    monkeypatch.setattr(
        search_module,
        "ColumnarIndex",
        lambda block: indexed_blocks.append(block) or ColumnarIndex(block),
    )
    batch = pa.record_batch(
        {"vec_id": range(1000), "vector": [[1000 - i, 1] for i in range(1000)]}
    )
    initial_scores = np.full((2, 1), search_module._NO_SCORE)
    (hits,) = search_module._InnerProductSearcher(
        search_module._VectorBlock.of(batch[:1]), initial_scores, 2, 100
    ).hits([batch])
    assert (hits["vec_id"].to_pylist(), len(indexed_blocks)) == ([1, 2], 1)


def test_bounds_prune_most_candidates():
    vectors = np.floor(np.random.default_rng(0).normal(0, 32, (5000, 64)))
    query_indices, _, _ = ColumnarIndex(vectors).survivors(vectors[:20], 5)
    assert 20 * 5 <= len(query_indices) < 20 * 50


def test_near_duplicate_vectors_with_skewed_buckets_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 48))
    vectors = [centres[0] + rng.normal(0, 0.13, 48) for _ in range(90)]
    vectors += [centre + rng.normal(0, 0.1, 48) for centre in centres for _ in range(3)]
    vectors += (
        [vectors[0]] * 20
        + [vectors[95] * 1e-30, vectors[96][:47]]
        + [centres[1] * 3] * 2
    )
    vectors += [
        np.array([math.cos(step / 6), math.sin(step / 6)]) for step in range(20)
    ]
    vectors += [
        centres[2] + rng.normal(0, stddev, 48)
        for stddev in [0.01] * 60 + [0.1, 0.2] * 15
    ]
    vectors += [vectors[-40]] * 3
    valid_rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors, -3)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a, left_label), (right_id, b, right_label) in combinations(
            valid_rows, 2
        )
        if (left_label, len(a)) == (right_label, len(b))
        and np.dot(a, b) >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)
    ]
    rows = valid_rows + [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*INVALID_EMBEDDINGS, [], [0.0, 0.0]] * 2, 700)
    ]
    rows += [
        valid_rows[5],
        (None, valid_rows[1][1], 0),
        (800, valid_rows[1][1], None),
        (801, valid_rows[1][1], None),
    ]
    ids = [vec_id for vec_id, _, _ in rows]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(set(ids) - {None}, edges)
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA, "bucket keys copies kept"), block_rows=16
    )
    assert_rows(
        result_df,
        [
            (
                vec_id,
                degrees[vec_id],
                components.get(vec_id),
                components.get(vec_id) == vec_id,
            )
            for vec_id in ids
        ],
    )


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, tiles = np.random.default_rng(2), []
    monkeypatch.setattr(
        polytope, "tiled", lambda members: tiles.append(tiled(members)) or tiles[0]
    )
    vectors = (
        rng.normal(size=32)
        + rng.normal(size=(1503, 32)) * np.c_[[0.16, 0.2, 0.3] + [0.02] * 1500]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=64
    )
    assert_rows(
        result_df.select("vec_id", "n_links"),
        list(enumerate(((unit_vectors @ unit_vectors.T >= 0.98).sum(0) - 1).tolist())),
    )
    assert (
        tiles[0].count()
        < 1.1 * len(rows) * CrossPolytopeLSH.tables * CrossPolytopeLSH.probes
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("dimensions", [64, 300])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(dimensions):
    lsh = CrossPolytopeLSH()
    rng = np.random.default_rng(0)
    query_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(2000, dimensions, 2))
    )[0].transpose(2, 0, 1)
    similar_vectors = 0.98 * query_vectors + math.sqrt(1 - 0.98**2) * orthogonal_vectors
    probe_keys, similar_keys, orthogonal_keys = (
        np.reshape(
            lsh.keys(pa.array(vectors.tolist())).to_pylist(),
            (len(vectors), lsh.tables, -1),
        )
        for vectors in (query_vectors, similar_vectors, orthogonal_vectors)
    )
    assert (probe_keys == similar_keys[:, :, :1]).any(axis=(1, 2)).mean() >= 0.999
    assert (probe_keys == orthogonal_keys[:, :, :1]).any(axis=(1, 2)).mean() <= 0.001


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.array_equal(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))
