"""Test BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm.ball_tree import BallTreeNode, TopKScores, SparseRows
from ledgermill.llm.lexical import Bm25, rank_documents
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25_ranking(
    rows, items, k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_terms = [(doc_id, terms(text)) for doc_id, text in rows if terms(text)]
    total_length = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    ranked = []
    for item_id, text in items:
        candidates, query_terms = [], terms(text)
        for doc_id, counts in doc_terms:
            length_norm = 100 - b + b * counts.total() * len(doc_terms) // total_length
            tf_weights = {
                term: 10**9 * tf // (1000 * tf + k1 * length_norm)
                for term, tf in counts.items()
            }
            score = sum(
                query_terms[term] * idf[term] * tf_weights[term] for term in counts
            )
            candidates += [(-score, doc_id)] * (score > 0 and doc_id is not None)
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return ranked


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        columns,
        matrix[rows, columns],
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
    )


def check_tree_search(
    vectors: np.ndarray, queries: np.ndarray, k: int, leaf_rows: int
) -> int:
    """Check the ball tree's top-k results against the matrix product and return the number of scores it computed."""
    top_k = TopKScores(len(queries), k)
    num_scored = BallTreeNode(
        to_sparse_rows(vectors), np.arange(len(vectors)), leaf_rows
    ).search(to_sparse_rows(queries), top_k)
    for all_scores, top_scores, top_ids in zip(
        queries @ vectors.T, top_k.scores, top_k.ids
    ):
        expected = sorted(
            (-score, row) for row, score in enumerate(all_scores) if score
        )[:k]
        assert [
            (-score, row) for score, row in zip(top_scores, top_ids) if score
        ] == expected
    return num_scored


@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.sampled_from([0, 999_990]),
    st.floats(0, 1),
)
@settings(deadline=None, database=None)
def test_pruning_preserves_top_k_results_and_ties(seed, num_rows, base, density):
    rng = np.random.default_rng(seed)
    vector_pool = (base + rng.integers(1, 4, (8, 6))) * (rng.random((8, 6)) < density)
    queries = rng.integers(0, 3, (5, 6)) * rng.choice([1, 10**9])
    check_tree_search(
        vector_pool[rng.integers(8, size=num_rows)], queries, k=3, leaf_rows=2
    )


def test_bounds_prune_subtrees_containing_query_terms():
    rng = np.random.default_rng(0)
    topics = 1 + 1000 * (rng.random((32, 200)) < 0.1)
    vectors = topics[rng.integers(32, size=4096)] + rng.integers(0, 30, (4096, 200))
    assert (
        vectors.all()
        and check_tree_search(vectors, topics, k=5, leaf_rows=16) < 0.25 * 32 * 4096
    )


@pytest.mark.parametrize(
    ("block_bytes", "constants"), [(8 << 20, (12, 25)), (2500, (20, 75))]
)
def test_ranking_matches_brute_force_with_duplicates_and_edge_cases(
    spark, block_bytes, constants
):
    rows = [
        (seed, generate_text(seed, 5 + seed % 90, language))
        for seed, language in enumerate(list(SYLLABLES) * 100, -9)
    ]
    rows += (
        [(1000 + i, rows[30][1].upper()) for i in range(150)]
        + make_edge_case_rows()
        + [(7, "a second text of one id")]
    )
    items = [
        (seed, generate_text(-seed, 12, language))
        for seed, language in enumerate(list(SYLLABLES) * 4)
    ]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, rows[30][1]),
        items[0],
        (None, "KA ka second"),
        (201, generate_text(1, 60_000)),
    ]
    corpus_df = documents(spark, rows, "score rank length terms")
    queries_df = table(spark, items, ITEMS_SCHEMA, "doc_id size query")
    ranked_df = rank_documents(
        corpus_df, queries_df, 7, Bm25(*constants), block_bytes, leaf_rows=4
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(ranked_df, brute_force_bm25_ranking(rows, items, 7, *constants))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "ka")]),
        ([(1, "ka")], []),
        ([(1, None), (2, "?")], [(1, "ka")]),
        ([(1, "ka")], [(1, None)]),
    ],
)
def test_returns_no_rows_when_nothing_matches(spark, rows, items):
    assert (
        rank_documents(
            documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
