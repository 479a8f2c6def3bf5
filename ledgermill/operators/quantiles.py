"""Exact quantiles for groups of any size, using the nearest-rank method (no interpolation)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.operators.joins import broadcast_if_small
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.workspace import checkpointed

QUARTILES = {
    "lower_quartile": Fraction(1, 4),
    "median": Fraction(1, 2),
    "upper_quartile": Fraction(3, 4),
}

# Histogram buckets per unit of log(1 + |value|). The full range of a double needs fewer than 400,000 buckets.
_BUCKET_RESOLUTION = 256


def _quantile_rank(count_col: str, q: Fraction) -> Column:
    """Return the rank of quantile ``q``: ``ceil(count * q)``, computed with integer arithmetic."""
    return F.expr(
        f"({count_col} * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the named quantiles per group from a ``count`` of each value. Use only when cardinality is bounded."""
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )
    rank_conditions = {
        name: F.col("so_far") >= _quantile_rank("total", q)
        for name, q in quantiles.items()
    }
    return cumulative.groupBy(*keys).agg(
        *(
            F.min(F.when(condition, F.col(value_col))).alias(name)
            for name, condition in rank_conditions.items()
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``count`` of non-null values and the named quantiles for each group.

    A histogram locates the bucket containing each quantile, so only the values in those buckets are shuffled and
    sorted. ``df`` is read twice, and its keys must be non-null.
    """
    bucket = F.expr(
        f"bigint(sign({value_col}) * log1p(abs({value_col})) * {_BUCKET_RESOLUTION})"
    )
    values = df.where(F.col(value_col).isNotNull()).withColumn("bucket", bucket)
    window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "bucket").agg(F.count("*").alias("size"))
    histogram = histogram.withColumns(
        {
            "count": F.sum("size").over(window),
            "below": F.sum("size").over(window.orderBy("bucket")) - F.col("size"),
        }
    )
    ranks_in_bucket = {
        name: _quantile_rank("count", q) - F.col("below")
        for name, q in quantiles.items()
    }
    target_buckets = histogram.withColumns(ranks_in_bucket).unpivot(
        [*keys, "bucket", "size", "count"], list(quantiles), "quantile", "place"
    )
    target_buckets = broadcast_if_small(
        checkpointed(target_buckets.where("place BETWEEN 1 AND size"))
    )

    by_value = values.join(target_buckets, [*keys, "bucket"]).groupBy(
        *keys, "quantile", "place", "count", value_col
    )
    by_value = with_ordered_window(
        by_value.agg(F.count("*").alias("ties")),
        [*keys, "quantile"],
        [value_col],
        cumulate=["ties"],
    )
    candidates = by_value.where("running_ties >= place").groupBy(*keys, "count")
    return candidates.agg(
        *(
            F.min(F.when(F.col("quantile") == name, F.col(value_col))).alias(name)
            for name in quantiles
        )
    )
