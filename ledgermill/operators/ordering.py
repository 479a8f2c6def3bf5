"""Ranks, running totals and lags over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned by group and sort
order, so a large group spans consecutive partitions. Windows are computed per partition and then adjusted
with offsets from the preceding partitions. Only the first group in a partition can have been split, so the
offsets table has at most two rows per partition, regardless of data size, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.workspace import checkpointed

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows. Range boundaries are sampled, so a checkpoint keeps the partitions stable."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = sorted_df.withColumns(
        {"slice": F.spark_partition_id(), "sequence": F.monotonically_increasing_id()}
    )
    return checkpointed(numbered.withColumn("one", F.lit(1))).withColumn(
        "group", F.struct(*keys, "one")
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    cumulate: Sequence[str],
    previous: Sequence[str],
    least: Sequence[str],
) -> DataFrame:
    boundary_groups = partitioned.where(
        F.col("sequence") % (1 << _ROW_BITS) == 0
    ).select("group")
    partial_aggs = (
        partitioned.join(F.broadcast(boundary_groups), "group", "left_semi")
        .groupBy("group", "slice")
        .agg(
            *(F.sum(name).alias(f"sum_{name}") for name in cumulate),
            *(F.max_by(name, "sequence").alias(f"last_{name}") for name in previous),
            *(F.min(name).alias(f"min_{name}") for name in least),
        )
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return partial_aggs.select(
        "group",
        "slice",
        F.struct(
            *(
                F.sum(f"sum_{name}").over(preceding_window).alias(f"sum_{name}")
                for name in cumulate
            ),
            *(
                F.sum(f"sum_{name}").over(group_window).alias(f"total_{name}")
                for name in cumulate
            ),
            *(
                F.last(f"last_{name}").over(preceding_window).alias(f"last_{name}")
                for name in previous
            ),
            *(
                F.min(f"min_{name}").over(preceding_window).alias(f"min_{name}")
                for name in least
            ),
        ).alias("carry"),
    )


def with_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    cumulate: Sequence[str] = (),
    previous: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Add window columns for each group of ``keys``, or for the whole table. ``order_by`` must have no ties.

    Adds a 1-based ``position`` and ``group_rows``. For each column x in ``cumulate``, adds ``running_x``
    (the sum up to and including the current row) and ``total_x``; in ``previous``, ``previous_x`` (the
    previous row's value); in ``least``, ``least_earlier_x`` (the minimum over all preceding rows).
    """
    cumulate = ["one", *cumulate]
    partitioned = _range_partition(df, keys, order_by)
    partition_window = Window.partitionBy("slice", *keys)
    ordered_window = partition_window.orderBy("sequence")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    local_cols, global_cols = {}, {}
    for name in cumulate:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        local_cols |= {
            running_col: F.sum(name).over(running_window),
            total_col: F.sum(name).over(partition_window),
        }
        global_cols[running_col] = F.col(running_col) + F.coalesce(
            f"carry.sum_{name}", F.lit(0)
        )
        global_cols[total_col] = F.coalesce(f"carry.{total_col}", total_col)
    for name in previous:
        lag_col = f"previous_{name}"
        local_cols[lag_col] = F.lag(name).over(ordered_window)
        global_cols[lag_col] = F.when(
            F.col("running_one") == 1, F.col(f"carry.last_{name}")
        ).otherwise(F.col(lag_col))
    for name in least:
        min_col = f"least_earlier_{name}"
        local_cols[min_col] = F.min(name).over(preceding_window)
        global_cols[min_col] = F.least(min_col, f"carry.min_{name}")

    # Give each range partition its own task. Hash partitioning would put several on some tasks and leave others idle.
    num_partitions = (partitioned.agg(F.max("slice")).first()[0] or 0) + 1
    return (
        partitioned.repartitionById(num_partitions, "slice")
        .withColumns(local_cols)
        .join(
            F.broadcast(
                _compute_partition_offsets(partitioned, cumulate, previous, least)
            ),
            ["group", "slice"],
            "left",
        )
        .withColumns(global_cols)
        .withColumnsRenamed({"running_one": "position", "total_one": "group_rows"})
        .drop("group", "slice", "sequence", "one", "carry")
    )
