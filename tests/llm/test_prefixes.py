"""Tests for prefix filtering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from ledgermill.llm.prefixes import may_link, build_prefix_buckets
from tests.llm.corpus import table

SCHEMA = "set_id long, doc_id long, component long, elements array<long>"


@pytest.mark.parametrize("percent", [50, 80])
def test_candidates_include_all_similar_pairs_with_few_duplicates(spark, percent):
    rng = random.Random(percent)
    sets = [
        {
            *rng.sample(range(size), size - rng.randint(0, size // 6)),
            *rng.sample(range(200), rng.randint(0, 4)),
        }
        for size in rng.choices([1, 4, 5, 20, 25, 40], k=300)
    ]
    sets_df = table(
        spark,
        [
            (-1 - doc_id, doc_id, doc_id, list(elements))
            for doc_id, elements in enumerate(sets)
        ],
        SCHEMA,
    )
    candidate_counts = Counter()
    for _, bucket in groupby(
        sorted(build_prefix_buckets(sets_df, percent).collect()), lambda row: row.bucket
    ):
        _, ids, _, groups, positions, rarer_elements = map(np.array, zip(*bucket))
        sizes = np.array([len(sets[doc_id]) for doc_id in ids])
        for i in range(len(ids)):
            candidates = np.flatnonzero((ids > ids[i]) & (groups != groups[i]))
            candidates = candidates[
                may_link(percent, sizes, positions, rarer_elements, i, candidates)
            ]
            candidate_counts.update(
                (ids[i], candidate_id) for candidate_id in ids[candidates]
            )
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    }
    assert len(similar_pairs) > 500 and similar_pairs <= set(candidate_counts)
    assert candidate_counts.total() < 1.2 * len(candidate_counts)
