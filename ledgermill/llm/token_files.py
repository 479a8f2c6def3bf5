"""Store a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

A shard contains, in order: the concatenated token ids of its documents, as little-endian integers that a trainer can
memory-map; the document boundaries; the ascending document ids; and a fixed-size footer. Both tables are Elias-Fano
encoded, so the index takes about two bytes per document instead of sixteen.

The Parquet table ``manifest`` lists each shard with its global token offset. It is written last, and each task
attempt uses unique file names, so a lost executor only leaves orphaned files that are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.llm.elias_fano import EliasFano, encode
from ledgermill.llm.ragged import RaggedArray, lengths_to_offsets, mark_run_starts
from ledgermill.llm.tokens import ENCODE_BYTES, TextEncoder, broadcast_encoder
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.task_files import resolve_filesystem
from ledgermill.workspace import checkpointed

_MAGIC = b"LMTOKEF1"
# Byte sizes of the two tables, null doc id count, first non-null doc id, bytes per token, and magic bytes.
_FOOTER_FORMAT = "<IIIqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENTS_PER_BATCH = 8192
_TOKENS_PER_BATCH = 1 << 21


def _index(doc_ids: pa.Array, lengths: np.ndarray, bytes_per_token: int) -> bytes:
    """Serialize the index tables and footer of a shard. Null doc ids sort first and are recorded as a count."""
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else np.int64(0)
    relative_ids = np.concatenate(
        [np.zeros(doc_ids.null_count, "u8"), (non_null_ids - first_id).view("u8")]
    )
    boundaries = encode(lengths_to_offsets(lengths))
    id_table = encode(relative_ids)
    footer = struct.pack(
        _FOOTER_FORMAT,
        len(boundaries),
        len(id_table),
        doc_ids.null_count,
        first_id,
        bytes_per_token,
        _MAGIC,
    )
    return boundaries + id_table + footer


class ShardReader:
    """Random-access reader for the documents of an open shard. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard")
        boundary_bytes, id_bytes, self._unnamed, self._first_id, self._width, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        tables = file.read_at(
            boundary_bytes + id_bytes, index_end - boundary_bytes - id_bytes
        )
        self._file = file
        self._names = EliasFano(tables[boundary_bytes:])
        self.boundaries = EliasFano(tables[:boundary_bytes])

    def __len__(self) -> int:
        return len(self._names)

    def read(self, start: int, stop: int, shard_start: int = 0) -> pa.RecordBatch:
        """Read the documents at positions ``[start, stop)``, with the same schema as :func:`read_token_files`."""
        indices = np.arange(start, stop + 1)
        offsets = self.boundaries.take(indices).astype(np.int64)
        data = self._file.read_at(
            (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
        )
        token_ids = RaggedArray(
            np.frombuffer(data, f"<u{self._width}").astype("<u4"), offsets - offsets[0]
        )
        raw_doc_ids = self._names.take(indices[:-1]).view("i8") + self._first_id
        doc_ids = pa.array(raw_doc_ids, mask=indices[:-1] < self._unnamed)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )


def _write_shards(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    folder: str,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunks = encoder().encode_documents(
        batches, end_id, min(ENCODE_BYTES, shard_tokens)
    )
    for shard_index, first_chunk in enumerate(chunks):
        file_name = (
            f"shard-{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.tokens"
        )
        file_system, path = resolve_filesystem(folder)
        file_system.create_dir(path)
        doc_ids, lengths, token_count = [], [], 0
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for chunk_doc_ids, token_ids in chain([first_chunk], chunks):
                file.write(token_ids.values)
                doc_ids.append(chunk_doc_ids)
                lengths.append(token_ids.lengths)
                token_count += len(token_ids.values)
                if token_count >= shard_tokens:
                    break
            file.write(
                _index(
                    pa.concat_arrays(doc_ids),
                    np.concatenate(lengths),
                    token_ids.values.itemsize,
                )
            )
        yield pa.record_batch(
            {
                "name": [file_name],
                "documents": [sum(map(len, lengths))],
                "tokens": [token_count],
            }
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write shards of about ``shard_tokens`` in ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = ("doc_id", "tie")
    texts = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    write_partition = partial(
        _write_shards,
        broadcast_encoder(spark, tokenizer_file),
        end_id,
        folder,
        shard_tokens,
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = checkpointed(
        sorted_texts.mapInArrow(
            write_partition, "name string, documents long, tokens long"
        )
    )
    running_totals = with_ordered_window(shards, [], ["name"], cumulate=["tokens"])
    manifest = running_totals.selectExpr(
        "name", "documents", "tokens", "running_tokens - tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{entry['name']}") as file:
            shard = ShardReader(file)
            for start in range(0, len(shard), _DOCUMENTS_PER_BATCH):
                indices = np.arange(
                    start, min(start + _DOCUMENTS_PER_BATCH, len(shard))
                )
                starts = indices[
                    mark_run_starts(shard.boundaries.take(indices) // _TOKENS_PER_BATCH)
                ]
                yield from (
                    shard.read(*bounds, entry["start"])
                    for bounds in zip(starts, [*starts[1:], indices[-1] + 1])
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and little-endian 32-bit ``ids``."""
    folder = storage.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return shards.mapInArrow(
        partial(_read_shards, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )
