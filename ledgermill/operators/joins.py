"""Joins that handle growing inputs and skewed keys.

Throughout the library, joins between two growing tables use a sort-merge hint. Without it, Spark may broadcast
one side based on a size estimate that can be 100 times too low, because it counts an array or a long string as
only a few bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 32 << 20
BITMAP_WORDS = 1 << 20
NUM_SALTS = 1024

_BYTES_PER_VALUE = 16


def _estimate_size_bytes(df: DataFrame) -> int:
    row_string = F.struct(*df.columns).cast("string")
    return (
        df.agg(
            F.sum(F.octet_length(row_string) + _BYTES_PER_VALUE * len(df.columns))
        ).first()[0]
        or 0
    )


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` is at most ``limit`` bytes, otherwise a sort-merge join."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= limit else df.hint("merge")


def prefilter_by_bitmap(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Filter ``rows`` to the keys in ``other``, allowing some false positives, without shuffling ``rows``.

    The keys of ``other`` are hashed into a bitmap of 64-bit words, so at most ``num_words`` small rows are
    broadcast regardless of its size. The false positive rate is about 1.5% per million keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (word_index == F.col("bitmap_word")) & (
        bit_mask.bitwiseAND(F.col("bitmap_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that tolerates heavily skewed join keys in ``rows``.

    The salt is a hash of ``salt_by``. ``other`` is replicated only to the salts that occur for each key, which
    avoids inflating unskewed keys. ``rows`` is read twice.
    """
    salted = _with_salt(rows, salt_by)
    replicated = (
        salted.select(*keys, "salt").distinct().join(other.hint("merge"), list(keys))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join ``lookup_df``, using a broadcast join if it is at most ``limit`` bytes and a salted join otherwise."""
    if _estimate_size_bytes(lookup_df) <= limit:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(rows, lookup_df, keys, salt_by, "left")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, as a skew-safe alternative to a window over ``keys``.

    Specify each aggregate as ``name=(function, column)`` with ``F.min``, ``F.max`` or ``F.sum``. Groups are salted
    by ``salt_by``, so only the per-salt partial aggregates are merged in one task. Keys must be non-null, and
    ``rows`` is read twice.
    """
    salted = _with_salt(rows, salt_by)
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(final_aggs.hint("merge"), [*keys, "salt"]).drop("salt")
