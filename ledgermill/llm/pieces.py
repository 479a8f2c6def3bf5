"""SentencePiece encoding and decoding, using a max-plus parallel scan for large documents.

A large document is split into chunks at fixed byte offsets, which may fall inside a word or a character. The state
at a chunk boundary is the piece that covers it and the number of bytes that piece extends past it. The chunks are
distributed across the cluster and encoded in three steps:

1. Compute each chunk's transfer matrix: the best path weight from every entry state to every exit state.
2. Tree-reduce each document's matrices in the max-plus semiring to resolve the state at every boundary.
3. Backtrace each chunk independently between its entry and exit states.

If no piece contains a pair of adjacent bytes, every path has a token break between them. The bytes between a chunk's
first and last forced break (``core``) add the same weight to every matrix entry, so matrices are computed from the two
boundary regions (``rim``) only, and the core is encoded once, word by word. A single-chunk document is encoded
entirely as a core and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from ledgermill.functions.text import quoted
from ledgermill.llm.lattice import GAP, Lattice, Paths, PieceVocabulary
from ledgermill.llm.ragged import RaggedArray, lengths_to_offsets
from ledgermill.llm.tasks import SLICE_BYTES, cache_per_worker, make_text_udf
from ledgermill.llm.tokens import ENCODE_BYTES, CachedWordEncoder
from ledgermill.workspace import stored

CHUNK_BYTES = 1 << 15

_PROBE_TEXT = " Two  spaces,\ta ﬁne naïve internationalisation:\n12345 梦 \U0001fae0 "
_BOUNDARY_TYPE = pa.struct(
    {"bytes": pa.binary(), "before": pa.int32(), "after": pa.int32()}
)
_CHUNKS_TYPE = pa.list_(pa.struct({"rim": _BOUNDARY_TYPE, "core": pa.binary()}))
_CHUNKS_SCHEMA = (
    "array<struct<rim: struct<bytes: binary, before: int, after: int>, core: binary>>"
)


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring. The product is associative."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the states on the best path: one before each matrix and one after the last.

    Multiplies adjacent pairs of matrices, recurses on the products, then recovers the middle state of each pair.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


class PieceEncoder:
    """Executor-side encoder for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_proto)
        self._lattice = Lattice(model)
        self._memo = CachedWordEncoder(
            self._lattice.encode, np.min_scalar_type(model.get_piece_size())
        )
        self._reach = int(self._lattice.sizes.max())
        if self.encode(
            RaggedArray.from_binary(pa.array([_PROBE_TEXT]))
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(
                "Only BPE models that leave their input as it is are supported"
            )

    def _prefixed(self, texts: RaggedArray) -> RaggedArray:
        needs_space = (texts.lengths > 0) & self._lattice.adds_space
        return RaggedArray(
            np.insert(texts.values, texts.offsets[:-1][needs_space], 0x20),
            lengths_to_offsets(texts.lengths + needs_space),
        )

    def _breaks(self, data: np.ndarray) -> np.ndarray:
        return ~self._lattice.joins[data[:-1].astype("u2") << 8 | data[1:]]

    def _encode_cores(self, cores: RaggedArray) -> RaggedArray:
        return self._memo.encode(cores, self._breaks(cores.values))

    def encode(self, texts: RaggedArray) -> pa.Array:
        """Encode single-chunk documents as token ids."""
        return (
            self._encode_cores(self._prefixed(texts))
            .to_lists()
            .cast(pa.list_(pa.int32()))
        )

    def _chunk(self, text: np.ndarray, start: int, end: int) -> dict:
        context_start = max(start - self._reach, 0)
        context_end = min(end + self._reach, len(text))
        breaks = (
            np.flatnonzero(self._breaks(text[start:end])[self._reach : -self._reach])
            + start
            + self._reach
            + 1
        )
        boundary = text[context_start:context_end]
        core = text[:0]
        if len(breaks):
            boundary = np.concatenate(
                [
                    text[context_start : breaks[0]],
                    np.uint8([GAP]),
                    text[breaks[-1] : context_end],
                ]
            )
            core = text[breaks[0] : breaks[-1]]
        return {
            "rim": {
                "bytes": boundary.tobytes(),
                "before": start - context_start,
                "after": context_end - end,
            },
            "core": core.tobytes(),
        }

    def split(self, texts: RaggedArray, chunk_bytes: int) -> pa.Array:
        """Split texts into chunks. Each ``rim`` has a core placeholder and ``before``/``after`` bytes of context."""
        chunks = [
            [
                self._chunk(text, start, min(start + chunk_bytes, len(text)))
                for start in range(0, len(text), chunk_bytes)
            ]
            for text in self._prefixed(texts)
        ]
        return pa.array(chunks, _CHUNKS_TYPE)

    def _states(
        self, edges: RaggedArray, context_start: int, split_offset: int
    ) -> np.ndarray:
        """Return a boundary's sorted states as ``overhang * vocab_size + piece_id``, identical for both its chunks."""
        if split_offset == context_start:
            return self._lattice.byte_ids[[GAP]]
        positions = np.arange(
            max(split_offset - self._reach, context_start), split_offset
        )
        candidates = edges.take(positions)
        overhangs = (
            positions[candidates.owners]
            + self._lattice.sizes[candidates.values]
            - split_offset
        )
        return np.sort(
            (overhangs * len(self._lattice.sizes) + candidates.values)[overhangs >= 0]
        )

    def _cross(
        self,
        boundaries: pa.Array,
        select_states: Callable[[int, np.ndarray], np.ndarray],
    ) -> tuple[RaggedArray, list[np.ndarray], Paths, np.ndarray]:
        """Traverse each chunk's boundary lattice from the entry states chosen by ``select_states``.

        Returns the selected entry states, all exit states of each chunk, the paths, and each path's final state.
        """
        texts = RaggedArray.from_binary(boundaries.field("bytes"))
        edges, offsets = self._lattice.lay_out(texts)
        starts = offsets + boundaries.field("before").to_numpy()
        ends = offsets + texts.lengths - boundaries.field("after").to_numpy()
        entry_states = [
            select_states(row, self._states(edges, *bounds))
            for row, bounds in enumerate(zip(offsets, starts))
        ]
        entry_states = RaggedArray.from_rows(entry_states, "i8")
        exit_states = [self._states(edges, *bounds) for bounds in zip(offsets, ends)]
        overhangs, piece_ids = np.divmod(entry_states.values, len(self._lattice.sizes))
        paths = self._lattice.walk(
            edges,
            starts[entry_states.owners] + overhangs,
            ends[entry_states.owners],
            piece_ids,
        )
        return (
            entry_states,
            exit_states,
            paths,
            paths.overhangs * len(self._lattice.sizes) + paths.last_pieces,
        )

    def transfer(self, boundaries: pa.Array) -> pa.Array:
        """Compute each chunk's transfer matrix as a list of rows."""
        entry_states, exit_states, paths, final_states = self._cross(
            boundaries, lambda _, states: states
        )
        matrices = [
            np.full((n_rows, len(columns)), -np.inf)
            for n_rows, columns in zip(entry_states.lengths, exit_states)
        ]
        for chunk, walk, state, length in zip(
            entry_states.owners[paths.walks], paths.walks, final_states, paths.lengths
        ):
            matrices[chunk][
                walk - entry_states.offsets[chunk],
                np.searchsorted(exit_states[chunk], state),
            ] = -length
        return pa.array(
            [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
        )

    def backtrace(
        self,
        boundaries: pa.Array,
        cores: pa.Array,
        entry_indices: pa.Array,
        exit_indices: pa.Array,
    ) -> pa.Array:
        """Return the ids of the pieces that start in each chunk, given its entry and exit state indices."""
        _, exit_states, paths, final_states = self._cross(
            boundaries, lambda row, states: states[[entry_indices[row].as_py()]]
        )
        target_states = np.array(
            [
                states[index]
                for states, index in zip(exit_states, exit_indices.to_pylist())
            ]
        )
        chunks = []
        boundary_ids = paths.backtrace(
            np.flatnonzero(final_states == target_states[paths.walks])
        )
        for boundary, core in zip(
            boundary_ids,
            self._encode_cores(RaggedArray.from_binary(cores)),
            strict=True,
        ):
            gaps = np.flatnonzero(boundary == self._lattice.byte_ids[GAP])
            chunks.append(
                np.concatenate([boundary[: gaps[0]], core, boundary[gaps[0] + 1 :]])
                if len(gaps)
                else boundary
            )
        return RaggedArray.from_rows(chunks, "i4").to_lists()


def _encode_single_chunk_documents(
    encoder: Callable[[], PieceEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode documents in small output batches, since token ids use more memory than the source text."""
    for batch in filter(len, batches):
        offset = 0
        for texts in RaggedArray.from_binary(batch["text"]).slices(ENCODE_BYTES):
            yield pa.record_batch(
                {
                    "rest": batch["rest"].slice(offset, len(texts)),
                    "ids": encoder().encode(texts),
                }
            )
            offset += len(texts)


def _decode_ids(vocab: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to UTF-8 bytes, stripping the leading space added during encoding."""
    flat_ids, texts = id_lists.flatten(), []
    values = (
        flat_ids.fill_null(vocab.unknown) if flat_ids.null_count else flat_ids
    ).to_numpy()
    for ids in RaggedArray(
        values, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ).slices(1 << 16):
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(vocab.sizes)),
            ids.values,
            vocab.unknown,
        )
        ids = RaggedArray(valid_ids.astype(np.intp), ids.offsets).where(
            vocab.sizes[valid_ids] > 0
        )
        decoded = vocab.surfaces.take(ids.values)
        first_indices = ids.offsets[:-1][ids.lengths > 0]
        starts = decoded.offsets[
            first_indices[
                ~np.isin(
                    ids.values[first_indices], [vocab.unknown, vocab.byte_ids[0x20]]
                )
            ]
        ]
        space_offsets = starts[(decoded.values[starts] == 0x20) & vocab.adds_space]
        text_offsets = decoded.offsets[ids.offsets]
        texts.append(
            RaggedArray(
                np.delete(decoded.values, space_offsets),
                text_offsets - np.searchsorted(space_offsets, text_offsets),
            ).to_binary()
        )
    return pa.concat_arrays(texts)


def _resolve_boundary_states(documents: pa.Array) -> pa.Array:
    states = [
        find_best_states([np.array(matrix) for matrix in matrices.as_py()])
        for matrices in documents
    ]
    transitions = [list(zip(path, path[1:])) for path in states]
    return pa.array(
        transitions,
        pa.list_(pa.struct({"entering": pa.int32(), "leaving": pa.int32()})),
    )


def _make_chunk_udf(
    func: Callable[..., pa.Array], result_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited batches of boundary regions and any other columns."""

    def apply_in_batches(boundaries: pa.Array, *other_columns: pa.Array) -> pa.Array:
        costs = (
            RaggedArray.from_binary(boundaries.field("bytes")).lengths
            / (SLICE_BYTES // 4)
            + chunk_bytes / ENCODE_BYTES
        )
        batch_indices = np.split(
            np.arange(len(boundaries)),
            np.flatnonzero(np.diff(np.cumsum(costs) // 1)) + 1,
        )
        return pa.concat_arrays(
            [
                func(*(column.take(rows) for column in (boundaries, *other_columns)))
                for rows in batch_indices
            ]
        )

    return F.arrow_udf(apply_in_batches, result_type)


def _collect_in_chunk_order(column: str) -> Column:
    """Collect a document's values in chunk order. Spark's maximum string size bounds the size of the result."""
    return F.sort_array(F.collect_list(F.struct("chunk", column)))[column]


def encode_pieces(
    documents: DataFrame, model_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace ``text`` with the exact SentencePiece ``ids`` of the full text, without adding special tokens.

    Null or empty text yields no ids. As in SentencePiece, "▁" counts as a space; invalid UTF-8 becomes U+FFFD.
    Duplicate rows and all other columns are preserved, except that an existing ``ids`` column is overwritten.
    """
    encoder = cache_per_worker(
        documents.sparkSession, PieceEncoder, Path(model_file).read_bytes()
    )
    text = F.replace(
        F.make_valid_utf8(F.coalesce("text", F.lit(""))), F.lit("▁"), F.lit(" ")
    )
    # Pack the passthrough columns into one struct. A placeholder text field ensures it is never empty.
    passthrough = F.struct(
        *map(quoted, documents.drop("text", "ids").columns), F.lit("").alias("text")
    )
    rows = documents.select(passthrough.alias("rest"), text.alias("text"))
    is_multi_chunk = F.octet_length("text") > chunk_bytes

    schema = StructType([rows.schema["rest"]]).add("ids", ArrayType(IntegerType()))
    single_chunk_encoded = rows.where(~is_multi_chunk).mapInArrow(
        partial(_encode_single_chunk_documents, encoder), schema
    )

    split_udf = make_text_udf(
        lambda texts: encoder().split(texts, chunk_bytes), _CHUNKS_SCHEMA
    )
    multi_chunk_docs = rows.where(is_multi_chunk).withColumn(
        "row", F.monotonically_increasing_id()
    )
    exploded = multi_chunk_docs.select(
        "row", "rest", F.posexplode_outer(split_udf("text")).alias("chunk", "parts")
    )
    chunks = stored(
        exploded.selectExpr(
            "row", "chunk", "if(chunk = 0, rest, NULL) AS rest", "parts.*"
        ),
        "chunks",
    )

    transfer_udf = _make_chunk_udf(
        lambda boundaries: encoder().transfer(boundaries), "array<array<double>>", 0
    )
    matrices = chunks.repartition("row", "chunk").select(
        "row", "chunk", transfer_udf("rim").alias("matrix")
    )
    scan_udf = F.arrow_udf(
        _resolve_boundary_states, "array<struct<entering: int, leaving: int>>"
    )
    doc_matrices = matrices.groupBy("row").agg(
        _collect_in_chunk_order("matrix").alias("matrices")
    )
    states = doc_matrices.select(
        "row", F.posexplode_outer(scan_udf("matrices")).alias("chunk", "states")
    )

    backtrace_udf = _make_chunk_udf(
        lambda *columns: encoder().backtrace(*columns), "array<int>", chunk_bytes
    )
    encoded_chunks = chunks.join(states.hint("merge"), ["row", "chunk"]).withColumn(
        "ids", backtrace_udf("rim", "core", "states.entering", "states.leaving")
    )
    multi_chunk_encoded = encoded_chunks.groupBy("row").agg(
        F.first("rest", ignorenulls=True), F.flatten(_collect_in_chunk_order("ids"))
    )
    return (
        single_chunk_encoded.union(multi_chunk_encoded.drop("row"))
        .select("rest.*", "ids")
        .drop("text")
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into ``text`` without a shuffle, overwriting any existing ``text`` column.

    A null list decodes to an empty string, control ids are skipped, null or out-of-vocabulary ids map to the
    unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    model_proto = Path(model_file).read_bytes()
    vocab = cache_per_worker(
        encoded.sparkSession,
        lambda data: PieceVocabulary(SentencePieceProcessor(model_proto=data)),
        model_proto,
    )
    decode_udf = F.arrow_udf(lambda ids: _decode_ids(vocab(), ids), "binary")
    return encoded.withColumn(
        "text", F.make_valid_utf8(decode_udf("ids").cast("string"))
    )
