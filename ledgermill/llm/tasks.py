"""Helpers for processing Spark partitions with NumPy in bounded batches and aggregating the results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.ragged import RaggedArray, mark_run_starts

SLICE_BYTES = 1 << 18

_STRIPE_SIZE = 1 << 12
_STRIPE_SCHEMA = "stripe long, places binary, amounts binary"


def make_text_udf(
    func: Callable[[RaggedArray], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on whole UTF-8 encoded texts, about ``slice_bytes`` at a time."""

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk)
                for chunk in RaggedArray.from_binary(texts).slices(slice_bytes)
            ]
        )

    return F.arrow_udf(apply_to_texts, result_type)


def make_struct_array(**fields: Any) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` to ``df`` as columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[bytes], T], source: bytes
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that lazily builds an object from it once per Python worker.

    A worker retains a broadcast value across the tasks that use it, so any state the object caches, such as
    word encodings, is reused by those tasks and freed afterwards.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "object" not in cache:
            cache["object"] = factory(cache["source"])
        return cache["object"]

    return get_or_create


def release_memory() -> None:
    """Release unused memory from the Arrow and system allocators, which a worker otherwise retains across stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and the slices of its groups.

    Unlike ``applyInArrow``, this avoids a Python round trip per group, which matters when most groups have two
    rows. Keys must be non-null integers, and the caller must bound the group size.
    """

    def find_group_starts(batch: pa.RecordBatch) -> list[int]:
        return np.flatnonzero(
            mark_run_starts(*(batch[key].to_numpy() for key in keys))
        ).tolist()

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = find_group_starts(batch)
            if starts[-1]:
                yield func(
                    batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
                )
            pending = [batch[starts[-1] :]]
        for batch in pending:
            yield func(batch, [slice(0, len(batch))])

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply_to_groups, schema)
    )


def _encode_stripes(stripes: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    nonzero = [
        (stripe_id, np.flatnonzero(values), values)
        for stripe_id, values in stripes
        if values.any()
    ]
    return pa.record_batch(
        {
            "stripe": pa.array([stripe_id for stripe_id, _, _ in nonzero], pa.int64()),
            "places": RaggedArray.from_rows(
                [indices.astype("u2") for _, indices, _ in nonzero], "u2"
            ).to_binary(),
            "amounts": RaggedArray.from_rows(
                [values[indices] for _, indices, values in nonzero], "f8"
            ).to_binary(),
        }
    )


def _decode_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        indices = RaggedArray.from_binary(batch["places"], "u2")
        values = RaggedArray.from_binary(batch["amounts"], "f8")
        yield from zip(batch["stripe"].to_pylist(), indices, values)


def sum_over_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``summarise`` returns for each partition.

    The vectors are split into stripes and summed on the executors, so the driver collects only one vector
    regardless of the number of partitions.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _encode_stripes(
            enumerate(
                np.split(summarise(batches), range(_STRIPE_SIZE, size, _STRIPE_SIZE))
            )
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(_STRIPE_SIZE))
        for stripe_id, indices, values in _decode_stripes(batches):
            sums[stripe_id][indices] += values
        yield _encode_stripes(sums.items())

    sums = (
        df.mapInArrow(summarise_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(sum_stripes, _STRIPE_SCHEMA)
    )
    total = np.zeros(size)
    for stripe_id, indices, values in sums.collect():
        total[stripe_id * _STRIPE_SIZE :][np.frombuffer(indices, "u2")] = np.frombuffer(
            values, "f8"
        )
    return total
