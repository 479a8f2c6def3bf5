"""Test that tiling covers every candidate pair without comparing a large group against itself."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from ledgermill.llm.buckets import assign_blocks, tiled
from tests.llm.corpus import table

# Group sizes per bucket: a large group with small ones, a single group, two large groups, all singletons, and one pair.
GROUP_SIZES = [[400, 2, 2, 1], [50], [30, 30, 3], [1] * 40, [1, 1]]


def test_each_cross_group_pair_belongs_to_exactly_one_tile(spark):
    rows = [
        (bucket, 1000 * group + i, group)
        for bucket, sizes in enumerate(GROUP_SIZES)
        for group, size in enumerate(sizes)
        for i in range(size)
    ]
    tiled_rows = tiled(
        assign_blocks(
            table(spark, rows, "bucket long, id long, kind long"), "id", "kind", 8
        )
    ).collect()
    tiles = defaultdict(list)
    for row in sorted(tiled_rows):
        tiles[row.bucket, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (bucket, left.id, right.id)
        for (bucket, low, high), members in tiles.items()
        for left, right in combinations(members, 2)
        if left.kind != right.kind and (low == high or left.block != right.block)
    )
    expected_pairs = [
        (*left[:2], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and left[2] != right[2]
    ]
    assert pair_counts == Counter(expected_pairs)
    rows_per_bucket = Counter(row.bucket for row in tiled_rows)
    assert rows_per_bucket[0] == 400 + 5 * 51 and rows_per_bucket[1] == 0
    assert max(map(len, tiles.values())) <= 4 * 8
