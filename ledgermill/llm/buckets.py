"""Find hash buckets with multiple members, and split buckets of any size into bounded tiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import (
    prefilter_by_bitmap,
    salted_join,
    with_group_aggregates,
)
from ledgermill.workspace import checkpointed

TILE_KEYS = ("bucket", "low_block", "high_block")


def filter_shared_buckets(
    members: DataFrame,
    id_col: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one row, adding its ``members`` count and the given aggregates.

    Buckets are salted by ``id_col`` to avoid shuffling a whole bucket to one task.
    """
    shared_buckets_df = checkpointed(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    candidates_df = prefilter_by_bitmap(members, shared_buckets_df, ["bucket"])
    return with_group_aggregates(
        candidates_df, ["bucket"], id_col, members=(F.sum, F.lit(1)), **aggregates
    ).where("members > 1")


def assign_blocks(
    members: DataFrame, id_col: str, group_col: str, block_size: int
) -> DataFrame:
    """Hash-partition each bucket by ``id_col`` into blocks of about ``block_size`` rows for cross-group comparison.

    Adds each row's ``block`` and the number of ``blocks``, starting from block 0, to compare it against. Rows with
    the same ``group_col`` need no comparison, so single-group buckets are dropped. If the largest group exceeds
    ``block_size``, it gets dedicated trailing blocks that are compared only against the other groups' blocks. This
    keeps the work linear for a skewed bucket with many duplicates and few other rows.
    """
    sizes_df = members.groupBy("bucket", group_col).count()
    stats_df = sizes_df.groupBy("bucket").agg(
        F.sum("count").alias("total"), F.max(F.struct("count", group_col)).alias("main")
    )
    multi_group_df = salted_join(
        members, stats_df.where("main.count < total"), ["bucket"], id_col
    )
    hot_count = F.when(F.col("main.count") > block_size, F.col("main.count")).otherwise(
        0
    )
    hot_blocks = F.ceil(hot_count / block_size)
    other_blocks = F.ceil((F.col("total") - hot_count) / block_size)
    in_hot_group = (hot_count > 0) & (F.col(group_col) == F.col("main")[group_col])
    block_offset = F.pmod(
        F.hash(id_col), F.when(in_hot_group, hot_blocks).otherwise(other_blocks)
    )
    return multi_group_df.select(
        *members.columns,
        (F.when(in_hot_group, other_blocks).otherwise(0) + block_offset).alias("block"),
        (F.when(in_hot_group, 0).otherwise(hot_blocks) + other_blocks).alias("blocks"),
    )


def tiled(members: DataFrame) -> DataFrame:
    """Replicate the rows from :func:`assign_blocks` into tiles of one or two blocks, keyed by ``TILE_KEYS``.

    A pair of rows belongs to a tile if their blocks differ or the tile has a single block, so every cross-group
    pair belongs to exactly one tile.
    """
    return (
        members.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumns(
            {
                "low_block": F.least("block", "other_block"),
                "high_block": F.greatest("block", "other_block"),
            }
        )
        .drop("blocks", "other_block")
    )
