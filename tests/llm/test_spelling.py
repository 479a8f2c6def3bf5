"""Tests for spelling variant grouping against pairwise edit distances. All words and typos are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from ledgermill.llm import spelling
from ledgermill.llm.spelling import count_words, group_variants
from tests.by_hand import edit_distance
from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

WORD_COUNTS_SCHEMA = "word string, n long"


def reference_spelling_groups(counts: dict[str, int], pairs) -> list[tuple]:
    """Return the expected `group_variants` rows for the given word counts and pairs at edit distance 1."""
    neighbours = {word: [] for word in counts}
    for left, right in pairs:
        neighbours[left].append(right)
        neighbours[right].append(left)
    most_frequent = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbours.items()
        if variants
    }
    corrections = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def find_one_edit_pairs(words) -> list[tuple[str, str]]:
    candidates = (
        (left, right)
        for left, right in combinations(words, 2)
        if abs(len(left) - len(right)) < 2
    )
    return [pair for pair in candidates if edit_distance(*pair) == 1]


@pytest.mark.parametrize("bucket_rows", [3, spelling.BUCKET_ROWS])
def test_finds_each_single_edit_pair_once(spark, bucket_rows):
    rng = random.Random(2)
    words = {"".join(rng.choices("aab", k=rng.randint(1, 11))) for _ in range(500)}
    words |= {f"ab{letter}ab" for letter in "\0éÉ\uffff\U0001f989"} | {
        f"crowded{chr(0x4E00 + offset)}" for offset in range(75)
    }
    counts = {word: rng.choice([2, 2, 19, 20, 200, 5000]) for word in sorted(words)}
    counts |= {"chain" + "x" * step: 2 * 10**step for step in range(12)}
    grouped_df = group_variants(
        table(spark, counts.items(), WORD_COUNTS_SCHEMA, "form root length start"),
        bucket_rows=bucket_rows,
    )
    assert grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_rows(
        grouped_df, reference_spelling_groups(counts, find_one_edit_pairs(counts))
    )


def test_long_common_prefix_avoids_all_pairs_comparison(spark):
    words = [
        ("antidisestablishmentarianism" + "".join(suffix), 2)
        for suffix in product("abcdef", repeat=5)
    ]
    bucketed_df = spelling._assign_word_buckets(
        table(spark, words, WORD_COUNTS_SCHEMA), bucket_rows=100
    )
    bucket_sizes_df = bucketed_df.groupBy("length", "start", "end", "sides").count()
    max_bucket_size, comparisons = bucket_sizes_df.agg(
        F.max("count"), F.expr("sum(count * count)")
    ).first()
    assert (
        max_bucket_size <= 100 and comparisons < 200 * len(words) < len(words) ** 2 / 30
    )


def test_handles_edge_case_counts_and_very_long_words(spark):
    long_word = "ka" * 150_000
    rows = [
        (long_word, 40),
        (long_word[:-1], 3),
        (f"{long_word[:1000]}x{long_word[1001:]}", 2),
        (long_word[:-1], 1),
    ]
    rows += [(None, 5), ("", 5), ("none", None), ("zero", 0), ("alone", 1)]
    grouped_df = group_variants(table(spark, rows, WORD_COUNTS_SCHEMA))
    expected = [
        (300_000, None, 40, 2),
        (299_999, 300_000, 4, 1),
        (300_000, 300_000, 2, 1),
        (5, None, 1, 0),
    ]
    assert_rows(
        grouped_df.selectExpr("length(word)", "length(form)", "n", "n_near"), expected
    )


def test_word_counts_match_regex_reference(spark):
    rows = [
        (seed, generate_text(seed, 400, "bb").title()) for seed in range(20)
    ] + make_edge_case_rows()
    rows += [
        (None, "ÉtéÉtéÉ éééééé ABCDEFG abcdefg1abcdefgĀabc×def¿abcdefgh"),
        (1, "abcd"),
        (2, "efgh"),
    ] * 2
    words = (
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]{7,}", text or "")
    )
    counts = Counter(word.encode().lower().decode() for word in words)
    assert_rows(
        count_words(documents(spark, rows, "word n")),
        [entry for entry in counts.items() if entry[1] >= 2],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "unrepeated")]])
def test_input_without_repeated_words_returns_no_rows(spark, rows):
    assert group_variants(count_words(documents(spark, rows))).collect() == []
