"""Shared training utilities: the holdout split, balanced sampling, softmax and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import broadcast_if_small
from ledgermill.workspace import checkpointed

_SAMPLE_HASH_RANGE = 1 << 53


def is_held_out(doc_id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the one fold excluded from all training. Null for a null id."""
    return F.crc32(F.col(doc_id_col).cast("string")) % num_folds == 0


def balanced_sample(examples: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct (``label``, ``key``) rows, split evenly across labels. Labels must be non-null.

    Rows are selected by key hash, so the sample is independent of partitioning and duplicates count once.
    """
    distinct = checkpointed(examples.select("label", "key").distinct())
    label_counts = checkpointed(distinct.groupBy("label").count())
    approx_rank = (
        F.pmod(F.xxhash64("key"), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * F.col("count")
    )
    sampled = distinct.join(broadcast_if_small(label_counts), "label").where(
        approx_rank < size / max(label_counts.count(), 1)
    )
    return checkpointed(
        sampled.orderBy(approx_rank, "label", "key").limit(size).select("label", "key")
    )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities along ``axis``, in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter array."""
        self._steps += 1
        # The moments are stored as unscaled decaying sums: their usual factors, 0.1 and sqrt(0.01), cancel out.
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            # The epsilon keeps moments with zero gradient from decaying into subnormal floats, which are very slow.
            update = gradient + 1e-12
            first_moment *= 0.9
            first_moment += update
            update *= update
            second_moment *= 0.99
            second_moment += update
            np.sqrt(second_moment, out=update)
            update += 1e-7
            np.divide(first_moment, update, out=update)
            update *= learning_rate
            param -= update
