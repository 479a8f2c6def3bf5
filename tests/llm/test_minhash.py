"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import minhash, queries
from ledgermill.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgermill.llm.ragged import RaggedArray
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, width: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(
            [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
        )
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(start: int, count: int) -> list[str]:
    return [f"w{number}" for number in range(start, start + count)]


@pytest.mark.parametrize(
    ("width", "crowd_rows"), [(2, 1000), (5, 1000), (2, 8), (5, 0)]
)
def test_groups_match_brute_force_on_chains_near_threshold_clusters_and_edge_cases(
    spark, width, crowd_rows
):
    rng = random.Random(width)
    texts = [make_numbered_words(8 * step, 100) for step in range(25)]
    texts += [
        make_numbered_words(1000, 80)
        + make_numbered_words(10_000 + 100 * i, rng.randint(8, 30))
        for i in range(60)
    ]
    for _ in range(120):
        texts.append(make_numbered_words(2000, 40 * width))
        for position in rng.sample(range(0, 40 * width, 2 * width), rng.randint(3, 6)):
            texts[-1][position] = f"other{position}"
    texts += [
        make_numbered_words(3000, size + width - 1) for size in (80, 100, 126)
    ] + [["Same", "TEXT"], ["same\t", "text"]] * 40
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts), -5),
        *make_edge_case_rows(),
        *make_edge_case_rows(9100),
    ]
    rows += [(9000, "same text"), (9500, "É"), (9501, "é")]
    docs_df = documents(spark, rows, "bucket component kept salt party place")
    groups_df = find_near_duplicate_groups(
        docs_df, MinHash(width), block_rows=16, crowd_rows=crowd_rows
    )
    assert_rows(groups_df, brute_force_duplicate_groups(rows, width))


def test_pages_sharing_only_a_template_are_not_candidate_pairs(spark):
    """All pages share a bucket and 75% of their words. Only the last ten are near-duplicates of another page."""
    pages = [
        make_numbered_words(0, 75) + make_numbered_words(100 * page, 25)
        for page in range(1, 2001)
    ]
    docs_df = documents(
        spark,
        enumerate(map(" ".join, pages + [[*page, "more"] for page in pages[:10]])),
    )
    members_df = docs_df.selectExpr(
        "doc_id", "0 AS band", "0L AS bucket", "doc_id AS component"
    )
    candidate_pairs = set()
    for group_col, split_df in minhash._split_large_buckets(
        members_df, docs_df, MinHash(2), minhash.LARGE_BUCKET_ROWS
    ).items():
        for _, bucket in groupby(
            sorted(split_df.select("bucket", "doc_id", group_col).collect()),
            lambda row: row.bucket,
        ):
            candidate_pairs |= {
                (a.doc_id, b.doc_id)
                for a, b in combinations(bucket, 2)
                if a[group_col] != b[group_col]
            }
    assert candidate_pairs == {(page, 2000 + page) for page in range(10)}


def test_large_star_graph_limits_centre_replication_and_batch_size(spark):
    centre_expr = "named_struct('n_shingles', 9, 'doc_id', 0L) AS centre"
    members_df = spark.range(250_000).selectExpr(
        "id AS doc_id", "9 AS n_shingles", "250000 AS members", centre_expr
    )
    batch_sizes = [
        row["count"]
        for row in minhash._build_initial_stars(members_df, MinHash())
        .groupBy("batch")
        .count()
        .collect()
    ]
    assert sum(batch_sizes) - len(batch_sizes) == 249_999
    assert len(batch_sizes) == 2000 and max(batch_sizes) < 200


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_documents(spark, sample_dir),
        brute_force_duplicate_groups(rows, 2),
    )


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_densified_signatures_estimate_jaccard_similarity_at_any_set_size(size):
    hasher, match_counts = MinHash(words=1), []
    for start in range(0, 400_000, 10_000):
        texts = pa.array(
            " ".join(make_numbered_words(start + shift, size))
            for shift in (0, size // 9)
        )
        signature_a, signature_b = map(
            hasher.signature, hasher.shingle_sets(RaggedArray.from_binary(texts))
        )
        match_counts.append(
            sum(a == b for a, b in zip(signature_a, signature_b, strict=True))
        )
    assert np.mean(match_counts) / hasher.bins == pytest.approx(0.8, abs=0.02)
    assert min(match_counts) >= hasher.least_agreement


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    expected = [
        (2, f"{text} more", "clash"),
        (4, None, "clash"),
        (5, None, "clash"),
        (None, text, "clash"),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows, "kept")), expected)
    assert drop_near_duplicates(documents(spark, [])).collect() == []
