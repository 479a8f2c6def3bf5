"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents share vocabulary.

Each document's token ids are feature-hashed into a vector, which is projected to four dimensions. Documents are
range-partitioned and sorted by the Hilbert index of that point, concatenated, and split every ``length`` tokens. Only
the token total of each partition is collected, to compute its start offset. Texts are encoded once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.ragged import RaggedArray, mix64, lengths_to_offsets
from ledgermill.llm.tasks import release_memory
from ledgermill.llm.tokens import TextEncoder, broadcast_encoder
from ledgermill.workers import batches_of
from ledgermill.workspace import stored

DIMENSIONS = 4
AXIS_BITS = 9

_FEATURE_BITS = 9
# Duplicates share a Hilbert index. These salt bits spread them across partitions; the sort key still fits in a double.
_SPREAD_BITS = 16
_TOKENS_PER_QUANTILE_SAMPLE = 512
_LOW_MEMORY_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of integer coordinates, using Skilling's method (2004)."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros(len(points), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            keys = keys << 1 | parity
    return keys


def _project_to_grid(token_ids: RaggedArray) -> np.ndarray:
    """Map each document's hashed, square-root-scaled token frequencies to the grid with a fixed random projection."""
    signs = 1.0 - 2.0 * (
        mix64(np.arange(DIMENSIONS << _FEATURE_BITS, dtype="u8")) & 1
    ).reshape(-1, DIMENSIONS)
    signs -= signs.mean(axis=0)
    features = RaggedArray(
        token_ids.values * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS),
        token_ids.offsets,
    )
    projected = [
        np.sqrt(np.bincount(row, minlength=len(signs)) / len(row)) @ signs
        for row in features
    ]
    return np.rint(
        (np.tanh(np.reshape(projected, (-1, DIMENSIONS))) + 1)
        / 2
        * ((1 << AXIS_BITS) - 1)
    )


def _encode_documents(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    frugal: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids in encoder().encode_documents(batches, end_id):
        if frugal:
            release_memory()
        keys = hilbert_keys(_project_to_grid(token_ids), AXIS_BITS)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "curve": keys,
                "doc_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )


def _assign_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Add a ``range`` partition id. Boundaries are computed once, so counting and splitting see the same partitions.

    Long documents cluster on the curve, so the quantiles are weighted by token count.
    """
    weight = F.ceil(F.col("doc_tokens") / _TOKENS_PER_QUANTILE_SAMPLE).cast("int")
    weighted = documents.select(
        F.explode(F.array_repeat("place", weight)).alias("place")
    )
    quantiles = weighted.approxQuantile(
        "place", [i / ranges for i in range(ranges)], 0.1 / ranges
    )
    bounds = [-np.inf, *sorted(set(quantiles[1:]) or {0.0}), np.inf]
    bucketed = Bucketizer(splits=bounds, inputCol="place", outputCol="range").transform(
        documents
    )
    return bucketed.withColumn("range", F.col("range").cast("int"))


def _split_into_pieces(
    batch: pa.RecordBatch, global_offset: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Split consecutive documents at sequence boundaries. The first starts at ``global_offset`` in the token stream."""
    itemsize = len(batch["ids"][0].as_buffer()) // batch["doc_tokens"][0].as_py()
    row_offset = 0
    for token_ids in RaggedArray.from_binary(batch["ids"], f"<u{itemsize}").slices(
        1 << 20
    ):
        bounds = np.union1d(
            token_ids.offsets,
            np.arange(-global_offset % length, len(token_ids.values), length),
        )
        rows = np.searchsorted(token_ids.offsets, bounds[:-1], "right") - 1
        sequence_ids, offsets = np.divmod(global_offset + bounds[:-1], length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_offset + rows),
                "start": bounds[:-1] - token_ids.offsets[rows],
                "length": np.diff(bounds),
                "ids": RaggedArray(token_ids.values.astype("<u4"), bounds).to_binary(),
                "doc_tokens": token_ids.lengths[rows],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )
        global_offset = global_offset + len(token_ids.values)
        row_offset = row_offset + len(token_ids)


def _split_range_into_pieces(
    starts: np.ndarray, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_offset = 0
    for batch in filter(len, batches):
        yield from _split_into_pieces(
            batch, int(starts[batch["range"][0].as_py()]) + local_offset, length
        )
        local_offset += int(batch["doc_tokens"].to_numpy().sum())


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    ranges: int | None = None,
    frugal: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. All sequences but the last are full.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its token
    ``ids`` as little-endian 32-bit integers, a zero-based ``sequence_id``, and its ``offset`` in that sequence. Every
    document ends with ``end_id``, so a null or empty text yields one token. Duplicate rows and rows with null ids are
    all packed, ties on the curve are broken by a hash of ``doc_id``, and other columns are ignored. The result does
    not depend on the partition count ``ranges``, which defaults to the number of shuffle partitions. Set ``frugal``
    to encode in small batches and release memory after each, at some cost in speed.
    """
    spark = documents.sparkSession
    encode = partial(
        _encode_documents, broadcast_encoder(spark, tokenizer_file), end_id, frugal
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(
        encode, "doc_id long, curve long, doc_tokens long, ids binary"
    )
    sort_key = F.shiftleft("curve", _SPREAD_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << _SPREAD_BITS)
    )
    with batches_of(spark, _LOW_MEMORY_BYTES) if frugal else nullcontext():
        keyed = stored(
            encoded.select(
                sort_key.cast("double").alias("place"), "doc_id", "doc_tokens", "ids"
            ),
            "encoded",
        )

    bucketed = _assign_ranges(
        keyed, ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    token_counts = dict(bucketed.groupBy("range").sum("doc_tokens").collect())
    starts = lengths_to_offsets(
        [
            token_counts.get(range_id, 0)
            for range_id in range(max(token_counts, default=0))
        ]
    )
    sorted_docs = bucketed.repartitionById(len(starts), "range").sortWithinPartitions(
        "place", "doc_id", "ids"
    )
    return sorted_docs.mapInArrow(
        partial(_split_range_into_pieces, starts, length), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``length`` and the start ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(concatenated, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("parts.offset").alias("offsets")
    )
