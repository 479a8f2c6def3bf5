"""Tests comparing the generic operators with naive reference implementations that do not scale."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermill.analytics import queries as analytics
from ledgermill.analytics.sectors import get_trading_years
from ledgermill.operators import fuzzy
from ledgermill.operators.clipping import sigma_clip
from ledgermill.operators.components import connected_components
from ledgermill.operators.fuzzy import generate_candidate_pairs, fuzzy_join
from ledgermill.operators.joins import (
    prefilter_by_bitmap,
    salted_join,
    with_group_aggregates,
)
from ledgermill.operators.neighbours import approx_nearest_neighbours
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.quantiles import exact_quantiles
from ledgermill.sources import tables
from ledgermill.workspace import checkpointed
from tests.by_hand import edit_distance
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with 80% of rows on key 0, some null keys, and duplicate and null values."""
    return spark.range(5000).selectExpr(
        "id",
        "if(id % 5 > 0, 0, nullif(id % 97, 5)) AS key",
        "nullif(xxhash64(id) % 50, 7) AS value",
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_window_matches_builtin_window_functions(skewed, keys):
    order_by = [F.desc("value"), "id"]
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(*order_by)
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(ordered_window),
            "group_rows": F.count("*").over(group_window),
            "running_id": F.sum("id").over(ordered_window),
            "total_id": F.sum("id").over(group_window),
            "previous_value": F.lag("value").over(ordered_window),
            "least_earlier_id": F.min("id").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    actual_df = with_ordered_window(
        skewed, keys, order_by, cumulate=["id"], previous=["value"], least=["id"]
    )
    assert_rows(actual_df.select(*expected_df.columns), expected_df.collect())


def test_exact_quantiles_use_nearest_rank(skewed):
    quantiles = {
        "first": Fraction(1, 5000),
        "half": Fraction(1, 2),
        "most": Fraction(9, 10),
        "last": Fraction(1),
    }
    df = skewed.dropna(subset="key").selectExpr("key", "pow(value, 3) / 1e4 AS value")
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * q) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in df.groupBy("key").agg(F.collect_list("value")).collect()
    ]
    assert_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_salting_preserves_results_and_reduces_skew(spark, skewed):
    df = skewed.dropna(subset="key")
    group_window = Window.partitionBy("key")
    aggregated_df = with_group_aggregates(
        df, ["key"], "id", lowest=(F.min, "value"), total=(F.sum, "id")
    )
    expected_df = df.select(
        "key",
        "id",
        "value",
        F.min("value").over(group_window),
        F.sum("id").over(group_window),
    )
    assert_rows(aggregated_df, expected_df.collect())

    lookup_df = spark.range(50).selectExpr("id AS key", "string(id) AS name")
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", "left")
    assert_rows(joined_df, skewed.join(lookup_df, "key", "left").collect())
    assert max(max_partition_rows(aggregated_df), max_partition_rows(joined_df)) < 1000


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 5000), (256, 1000), (1 << 20, 720)]
)
def test_bitmap_prefilter_has_no_false_negatives(skewed, words, most_kept):
    retained_ids = {
        row.id
        for row in prefilter_by_bitmap(
            skewed, skewed.where("id % 7 = 0"), ["id", "key"], words
        ).collect()
    }
    assert retained_ids >= set(range(0, 5000, 7))
    assert len(retained_ids) <= most_kept


def test_connected_components_handles_long_chains_and_star_graph(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *((2900, leaf) for leaf in range(2000, 2500)),
    ]
    edges += [(3000, 3000), (3001, 3002), (3002, 3003), (3003, 3001), (3002, 3001)]
    components = [
        range(61),
        range(1000, 1100),
        [*range(2000, 2500), 2900],
        range(3001, 3004),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "one int, other int"), "one", "other"
    )
    assert_rows(
        actual_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


@pytest.mark.parametrize("crowd", [0, 32])
def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark, crowd):
    rng = random.Random(2)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🦉"])
                + text[pos + rng.randrange(2) :]
            )
        return text or "a"

    reference_texts = {
        "".join(rng.choices("abé🦉 ", k=length))
        for length in range(1, 30)
        for _ in range(4)
    }
    probes = {
        apply_random_edits(text) for text in sorted(reference_texts) for _ in range(6)
    }
    pairs = (
        (probe, text)
        for probe in probes
        for text in reference_texts
        if abs(len(probe) - len(text)) <= 2
    )
    expected = [
        ("x", *pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    actual_df = fuzzy_join(
        spark.createDataFrame(
            [("x", text) for text in probes], "block string, probe string"
        ),
        spark.createDataFrame(
            [(block, text) for text in reference_texts for block in "xy"],
            "block string, known string",
        ),
        "block",
        "probe",
        "known",
        crowd,
    )
    assert_rows(actual_df, expected)


def test_long_common_prefix_generates_few_candidate_pairs(spark):
    rng = random.Random(4)
    names = [
        f"societe civile immobiliere {''.join(rng.choices(ascii_lowercase, k=7))}"
        for _ in range(20_000)
    ]
    misspellings = {f"{name[:-1]}é": name for name in names[::10]}
    join_sides = (
        [("75001", text) for text in texts] for texts in (misspellings, names)
    )
    pairs = generate_candidate_pairs(
        *(
            spark.createDataFrame(side, "block string, text string")
            for side in join_sides
        )
    ).collect()
    assert {(pair.probe, pair.text) for pair in pairs} >= misspellings.items()
    assert len(pairs) < 100 * len(misspellings)


def test_signatures_are_partitioned_by_count_regardless_of_input_bytes(
    spark, monkeypatch
):
    rng, checkpoints = random.Random(5), []
    names = ["".join(rng.choices(ascii_lowercase, k=24)) for _ in range(1000)]
    texts_df = spark.createDataFrame(
        [("75001", name) for name in names], "block string, text string"
    ).coalesce(1)
    monkeypatch.setattr(fuzzy, "_SIGNATURES_PER_TASK", 10_000)
    monkeypatch.setattr(
        fuzzy,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    assert_rows(
        generate_candidate_pairs(texts_df, texts_df).distinct(),
        [("75001", name, name) for name in names],
    )
    for checkpoint_df in checkpoints:
        assert (
            checkpoint_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 20_000
        )
    assert generate_candidate_pairs(texts_df.limit(0), texts_df).isEmpty()


def test_nearest_neighbours_across_many_blocks_with_duplicate_points(spark):
    rng = np.random.default_rng(3)
    feature_cols = list("abcde")
    centroids = rng.uniform(-0.8, 0.8, (10, 5))[rng.integers(10, size=8000)]
    vectors = np.vstack(
        [
            (centroids + rng.normal(0, 0.1, centroids.shape)).clip(-1, 1),
            np.ones((4000, 5)),
        ]
    )
    points_df = spark.createDataFrame(
        [(i, *map(float, vector)) for i, vector in enumerate(vectors)],
        ["id", *feature_cols],
    )
    actual_pdf = (
        approx_nearest_neighbours(points_df, "id", feature_cols, 5)
        .orderBy("id", "place")
        .toPandas()
    )

    assert list(actual_pdf["place"]) == [1, 2, 3, 4, 5] * len(vectors)
    assert not actual_pdf.duplicated(["id", "neighbour"]).any()
    assert (actual_pdf["id"] != actual_pdf["neighbour"]).all()
    assert np.allclose(
        actual_pdf["distance"],
        np.linalg.norm(
            vectors[actual_pdf["id"]] - vectors[actual_pdf["neighbour"]], axis=1
        ),
    )
    distances = actual_pdf["distance"].to_numpy().reshape(-1, 5)
    exact_kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors[:2000]
        ]
    )
    assert (distances[:2000] <= exact_kth_distances[:, None] + 1e-9).mean() > 0.97
    assert not distances[8000:].any()


def reference_sigma_clip(values: list[float]) -> tuple:
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("bins_per_octave", [1, 64])
def test_sigma_clip_matches_exact_arithmetic(spark, bins_per_octave):
    rng = np.random.default_rng(4)
    groups = {
        "wild": rng.standard_cauchy(3000).tolist(),
        "far from zero": (1000 + rng.standard_t(3, 500) / 100).tolist(),
        "at the limit": [0.1] * 9 + [0.7],
        "equal but one": [0.1] * 30 + [5.0],
        "equal": [0.3] * 7,
        "alone": [0.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    actual_df = sigma_clip(df, ["name"], "x", bins_per_octave=bins_per_octave)
    assert_rows(
        actual_df,
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )


def test_clipped_sector_margins_match_reference(spark, sample_dir):
    trading_years_df = get_trading_years(
        tables.staging(spark, sample_dir), ["C_IS_EBITDA_Margin"]
    )
    groups = (
        trading_years_df.groupBy("sector", "year")
        .agg(F.collect_list("C_IS_EBITDA_Margin"))
        .collect()
    )
    expected = [
        (sector, year, *reference_sigma_clip(margins))
        for sector, year, margins in groups
    ]
    assert_rows(analytics.clipped_sector_margins(spark, sample_dir), expected)
