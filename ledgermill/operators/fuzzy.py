"""Exact similarity join for strings within an edit distance of two, without comparing all pairs.

Each string is split into eight segments. Two edits affect at most two of them, so a matching string contains the
other six unchanged, only shifted by any insertions or deletions. For each choice of two segments, both sides
emit a signature that hashes the other six, and only strings that share a signature are compared.

A signature bucket can grow large when many strings have three quarters in common. Oversized buckets are split again
on the two differing segments, which are within two edits whenever the full strings are, so no match is lost.
"""

from __future__ import annotations

from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import (
    prefilter_by_bitmap,
    salted_join,
    with_group_aggregates,
)
from ledgermill.workspace import checkpointed, checkpoint_with_metrics

MAX_EDITS = 2
CROWD = 16
_SEGMENTS = 8
_SIGNATURES_PER_TASK = 1 << 18


def _repartition_for_signatures(texts: DataFrame, max_shift: int) -> DataFrame:
    """Repartition the strings based on the number of signatures they will generate.

    Spark sizes tasks by input bytes, so a single task would otherwise explode every string into hundreds of rows.
    """
    texts, metrics = checkpoint_with_metrics(texts, count=F.count("*"))
    num_shifts = 2 * max_shift * (max_shift + 1) + 1
    num_tasks = ceil(
        metrics["count"] * comb(_SEGMENTS, 2) * num_shifts / _SIGNATURES_PER_TASK
    )
    return texts.repartition(
        max(num_tasks, texts.sparkSession.sparkContext.defaultParallelism),
        "block",
        "text",
    )


def _generate_signatures(texts: DataFrame, max_shift: int) -> DataFrame:
    """Generate one row per pair of edited segments in ``part`` and per possible change in their lengths.

    The output ``signature`` also hashes the unedited segments, and ``part`` becomes the two edited segments.
    """
    remaining_shift = f"({max_shift} - abs(first_shift))"
    segment_pairs = (
        _repartition_for_signatures(texts, max_shift)
        .selectExpr("*", f"explode(sequence(0, {_SEGMENTS - 2})) AS first_cut")
        .selectExpr(
            "*", f"explode(sequence(first_cut + 1, {_SEGMENTS - 1})) AS second_cut"
        )
        .selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) AS first_shift")
        .selectExpr(
            "*",
            f"explode(sequence(-{remaining_shift}, {remaining_shift})) AS second_shift",
        )
        .selectExpr("*", "length(part) - first_shift - second_shift AS plain_length")
        .where("plain_length > 0")
    )

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * plain_length div {_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(part, {start} + 1, {end} - ({start}))"

    head_end = offset_sql("first_cut")
    middle_start = f"{offset_sql('first_cut + 1')} + first_shift"
    middle_end = f"{offset_sql('second_cut')} + first_shift"
    tail_start = f"{offset_sql('second_cut + 1')} + first_shift + second_shift"
    unedited = f"left(part, {head_end}), {substring_sql(middle_start, middle_end)}, substr(part, {tail_start} + 1)"
    return segment_pairs.selectExpr(
        "block",
        "text",
        f"xxhash64(signature, plain_length, first_cut, second_cut, {unedited}) AS signature",
        f"concat({substring_sql(head_end, middle_start)}, {substring_sql(middle_end, tail_start)}) AS part",
    )


def generate_candidate_pairs(
    probes: DataFrame, reference: DataFrame, max_bucket_size: int = CROWD
) -> DataFrame:
    """Return candidate pairs of ``probe`` and reference ``text``. Both inputs need ``block`` and ``text`` columns."""
    init_exprs = ("block", "text", "xxhash64(block) AS signature", "text AS part")
    probes, reference = probes.selectExpr(*init_exprs), prefilter_by_bitmap(
        reference, probes, ["block"]
    ).selectExpr(*init_exprs)
    pairs = None
    while True:
        probes = checkpointed(_generate_signatures(probes, MAX_EDITS).distinct())
        filtered_reference = prefilter_by_bitmap(
            _generate_signatures(reference, 0), probes, ["signature"]
        )
        buckets = with_group_aggregates(
            filtered_reference, ["signature"], "text", texts=(F.sum, F.lit(1))
        )
        buckets = checkpointed(
            buckets.withColumn(
                "crowded",
                (F.col("texts") > max_bucket_size) & (F.length("part") > MAX_EDITS),
            )
        )
        filtered_probes = prefilter_by_bitmap(probes, buckets, ["signature"])
        leaf_buckets = buckets.where("NOT crowded").select("signature", "block", "text")
        new_pairs = salted_join(
            filtered_probes.withColumnRenamed("text", "probe"),
            leaf_buckets,
            ["signature", "block"],
            "probe",
        )
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        reference = buckets.where("crowded")
        if reference.isEmpty():
            return pairs.select("block", "probe", "text")
        probes = prefilter_by_bitmap(probes, reference, ["signature"])


def fuzzy_join(
    probes: DataFrame,
    reference: DataFrame,
    block_col: str,
    probe_col: str,
    reference_col: str,
    max_bucket_size: int = CROWD,
) -> DataFrame:
    """Return all probe and reference pairs that share a blocking key and are within two edits, with their ``distance``.

    Each side must contain distinct, non-empty strings. Pass the smaller side as ``probes``, as it is exploded by shift.
    """
    sides = (
        probes.select(block_col, probe_col),
        reference.select(block_col, reference_col),
    )
    pairs = generate_candidate_pairs(
        *(side.toDF("block", "text") for side in sides), max_bucket_size
    )
    matches = pairs.withColumn(
        "distance", F.levenshtein("probe", "text", MAX_EDITS)
    ).where("distance >= 0")
    return matches.distinct().toDF(block_col, probe_col, reference_col, "distance")
