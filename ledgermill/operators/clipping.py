"""Iterative sigma clipping for groups of any size, run to convergence in a few passes over the data.

The values retained in a group always form an interval. Each pass aggregates every unconverged group into
histogram bins (count, mean, variance, min and max) and clips the bins for as long as the thresholds fall
between them. A threshold inside a bin is still exact, but computing the next mean requires another pass. Bins
are finer near the interval bounds, where the next thresholds will fall. The number of bins is bounded by the
range of a double, not by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import broadcast_if_small
from ledgermill.workers import register_pickle_by_value
from ledgermill.workspace import checkpointed

register_pickle_by_value(__name__)

# Retain values exactly at the threshold, even if floating-point error puts them slightly outside it.
_TOLERANCE = 1 + 1e-12

_STATE_SCHEMA = "low double, high double, total bigint, rounds int, kept bigint, mean double, deviation double, done boolean"


def _clip_histogram(bins: pa.Table, keys: Sequence[str], num_sigmas: float) -> pa.Table:
    bins = bins.sort_by("least")
    state = bins.select(["low", "high", "total", "rounds"]).slice(0, 1).to_pylist()[0]
    bin_stats = np.array(
        [
            bins[name].to_numpy()
            for name in ("size", "centre", "variance", "least", "greatest")
        ]
    )
    state["total"] = state["total"] or int(bin_stats[0].sum())
    while True:
        bin_count, bin_mean, bin_variance, bin_min, bin_max = bin_stats
        mean, stddev = bin_min[0], 0.0
        if bin_min[0] < bin_max.max():
            mean = np.average(bin_mean, weights=bin_count)
            stddev = np.sqrt(
                np.average(bin_variance + (bin_mean - mean) ** 2, weights=bin_count)
            )
        max_deviation = num_sigmas * stddev * _TOLERANCE
        in_bounds = (bin_min >= mean - max_deviation) & (
            bin_max <= mean + max_deviation
        )
        if in_bounds.all():
            break
        state["low"], state["high"] = max(state["low"], mean - max_deviation), min(
            state["high"], mean + max_deviation
        )
        state["rounds"] += 1
        if not (
            in_bounds
            | (bin_max < mean - max_deviation)
            | (bin_min > mean + max_deviation)
        ).all():
            break
        bin_stats = bin_stats[:, in_bounds]
    state |= {
        "rounds": np.int32(state["rounds"]),
        "kept": int(bin_count.sum()),
        "mean": mean,
        "deviation": stddev,
    }
    state["done"] = bool(in_bounds.all())
    return pa.table(
        {name: bins[name].slice(0, 1) for name in keys}
        | {name: [value] for name, value in state.items()}
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_sigmas: float = 3,
    bins_per_octave: int = 64,
) -> DataFrame:
    """Remove values more than ``num_sigmas`` standard deviations from their group's mean until no outliers remain.

    Returns the ``kept`` and ``removed`` counts, the number of ``rounds`` that removed values, and the ``mean`` and
    population standard ``deviation`` of the retained values. Keys must be non-null and values must be finite.
    """

    def clip_group(bins: pa.Table) -> pa.Table:
        return _clip_histogram(bins, keys, num_sigmas)

    values = checkpointed(df.select(*keys, F.col(value_col).alias("value")))
    schema = f"{values.select(*keys).schema.toDDL().replace(' NOT NULL', '')}, {_STATE_SCHEMA}"
    origin = "CASE WHEN rounds = 0 THEN 0 WHEN value - low < high - value THEN low ELSE high END"
    bin_key = [
        origin,
        f"sign(value - {origin})",
        f"floor(log2(abs(value - {origin})) * {bins_per_octave})",
    ]
    remaining = values.selectExpr(
        "*",
        "double('-inf') AS low",
        "double('inf') AS high",
        "0L AS total",
        "0 AS rounds",
    )
    pass_results = []
    while True:
        bins = remaining.groupBy(
            *keys, "low", "high", "total", "rounds", *map(F.expr, bin_key)
        ).agg(
            F.count("*").alias("size"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        pass_results.append(
            checkpointed(bins.groupBy(*keys).applyInArrow(clip_group, schema))
        )
        unconverged = (
            pass_results[-1]
            .where("NOT done")
            .select(*keys, "low", "high", "total", "rounds")
        )
        if unconverged.isEmpty():
            break
        remaining = values.join(broadcast_if_small(unconverged), list(keys)).where(
            "value BETWEEN low AND high"
        )
    converged = reduce(DataFrame.unionByName, pass_results).where("done")
    return converged.selectExpr(
        *keys, "kept", "total - kept AS removed", "rounds", "mean", "deviation"
    )
