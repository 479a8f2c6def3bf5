"""Exact prefix filtering, which splits large groups of similar sets into buckets by their rarest elements.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each set's elements are ranked
by descending frequency, using one global order. In both sets of a pair, the rarest shared element then has a rank
(``place``) of at least the size of their overlap. A set therefore only needs to be indexed by its elements with a
large ``place``, and pages that share nothing but a template never become candidate pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.buckets import filter_shared_buckets
from ledgermill.operators.joins import with_group_aggregates
from ledgermill.workspace import checkpointed, stored

MIN_PREFIX_OVERLAP = 4


def build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket sets so that every cross-component pair with Jaccard similarity >= ``percent`` shares a bucket.

    ``sets`` has a unique ``set_id``, a ``doc_id``, a ``component`` and an array of distinct ``elements``. Each output
    row has an element (``bucket``), its rank (``place``) and the next ``MIN_PREFIX_OVERLAP`` elements (``rarer``).
    Rows with the same ``party`` need no comparison: they are in the same component, or none of them can be the
    smaller set of a matching pair.
    """
    with_sizes = sets.selectExpr(
        "set_id", "doc_id", "component", "bigint(size(elements)) AS size", "elements"
    )
    elements = stored(
        with_sizes.withColumn("bucket", F.explode("elements")).drop("elements"),
        "set-elements",
    )
    # Elements unique to one set sort last, so dropping them does not change the other ranks.
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("members"), "bucket")
    rarer = (
        F.coalesce(F.lead("bucket", 1 + offset).over(frequency_window), "set_id")
        for offset in range(MIN_PREFIX_OVERLAP)
    )
    ranked = filter_shared_buckets(elements, "set_id").withColumns(
        {
            "place": F.row_number().over(frequency_window).cast("long"),
            "rarer": F.array(*rarer),
        }
    )
    prefixes = checkpointed(ranked.where(f"100 * place >= {percent} * size"))
    can_be_smaller = F.expr(f"{100 + percent} * place >= {2 * percent} * size")
    flagged = with_group_aggregates(
        prefixes, ["bucket", "component"], "set_id", leads=(F.max, can_be_smaller)
    )
    exclusion_group = F.xxhash64(F.when(F.col("leads"), F.col("component"))).alias(
        "party"
    )
    return checkpointed(
        flagged.select(
            "bucket", "doc_id", "component", exclusion_group, "place", "rarer"
        )
    )


def may_link(
    percent: int,
    sizes: np.ndarray,
    places: np.ndarray,
    rarer: np.ndarray,
    one: int,
    others: np.ndarray,
) -> np.ndarray:
    """Return a mask of the ``others`` that could match ``one`` with this bucket as their rarest shared element."""
    passes_positional_filter = (100 + percent) * np.minimum(
        places[others], places[one]
    ) >= percent * (sizes[others] + sizes[one])
    return passes_positional_filter & ~(rarer[others, :, None] == rarer[one]).any(
        axis=(1, 2)
    )
