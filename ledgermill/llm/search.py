"""Exact top-k inner-product search using branch and bound over a vertical layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Each candidate block is stored
by dimension, and scores are accumulated one dimension block at a time. The contribution of the remaining dimensions
is bounded by the product of the two residual norms, so pairs that can no longer reach a query's k-th best score are
pruned.

Candidates are materialised once, sorted by descending norm, and scanned for each bounded-size block of queries. The
scan runs in rounds, each over a random sample 16 times the size of the last. A query's k-th best hit is its threshold
for the next round, and tasks emit only hits that beat it: about 15 * k hits per round, regardless of the number of
candidates and tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.llm.ragged import RaggedArray
from ledgermill.llm.vectors import select_valid_vectors
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.workspace import checkpointed, new_run_path, stored

DIMENSION_BLOCKS = 8

_QUERIES_AT_ONCE = 32
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 0.1
# Relative tolerance for floating-point rounding when comparing bounds.
_ROUNDING = 1e-12
_WAVE_BITS = 4
_NO_SCORE = np.iinfo(np.int64).min
_HITS = "query_id long, vec_id long, score long"
_RANKED = "query_id long, rank int, vec_id long, score long"


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each valid embedding.

    Raises an error if a scaled component overflows a 64-bit integer.
    """
    overflow_error = F.raise_error(
        F.format_string("A component of vector %d does not fit 64 bits", "vec_id")
    )

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(overflow_error)

    return select_valid_vectors(embeddings).select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )


def _to_vertical_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors reshaped to (dimension block, vector, dimension) and their residual norms after each block."""
    blocks = np.ascontiguousarray(
        vectors.reshape(len(vectors), DIMENSION_BLOCKS, -1).swapaxes(0, 1)
    )
    squared_norms = np.square(blocks, dtype=float).sum(axis=2)
    squared_residuals = np.zeros_like(squared_norms)
    squared_residuals[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return blocks, np.sqrt(squared_residuals)


class ColumnarIndex:
    """An index over one block of candidates, with dimensions sorted by descending sum of squares."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._blocks, self._remaining = _to_vertical_layout(vectors[:, self._order])

    def survivors(
        self, vectors: np.ndarray, k: int, thresholds: np.ndarray | float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate indices and scores of the pairs that survive pruning.

        These include each query's top ``k`` candidates that meet its threshold. If a threshold is missing, the
        leading candidates after each dimension block are scored in full to establish one.
        """
        queries, residual_norms = _to_vertical_layout(vectors[:, self._order])
        k = min(k, self._blocks.shape[1])
        max_norm = np.hypot(
            self._remaining[0], np.linalg.norm(self._blocks[0], axis=1)
        ).max()
        tolerance = _ROUNDING * max_norm * np.linalg.norm(vectors, axis=1)
        scores, thresholds, needs_threshold = (
            0,
            thresholds - tolerance,
            np.isinf(thresholds).any(),
        )
        for block_idx, block in enumerate(self._blocks):
            scores = scores + queries[block_idx] @ block.T
            if needs_threshold or block_idx == DIMENSION_BLOCKS - 1:
                top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
                full_scores = np.einsum(
                    "bqd,bqkd->qk", queries, self._blocks[:, top_idx]
                )
                thresholds = np.maximum(thresholds, full_scores.min(axis=1) - tolerance)
            active = (
                scores + np.outer(residual_norms[block_idx], self._remaining[block_idx])
                >= thresholds[:, None]
            )
            if active.mean() < _DENSE_SHARE:
                break
        (query_idx, candidate_idx), scores = np.nonzero(active), scores[active]
        for i in range(block_idx + 1, DIMENSION_BLOCKS):
            scores += np.einsum(
                "pd,pd->p", queries[i, query_idx], self._blocks[i, candidate_idx]
            )
            active = (
                scores
                + residual_norms[i, query_idx] * self._remaining[i, candidate_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
            scores = scores[active]
        return query_idx, candidate_idx, scores


def _compute_norms(vectors: RaggedArray) -> np.ndarray:
    return np.sqrt(
        np.bincount(
            vectors.owners, np.square(vectors.values, dtype=float), len(vectors)
        )
    )


@dataclass(frozen=True)
class _VectorBlock:
    """A block of vectors and their ids."""

    ids: np.ndarray
    vectors: RaggedArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _VectorBlock:
        return cls(batch["vec_id"].to_numpy(), RaggedArray.from_lists(batch["vector"]))

    def slices(self, block_values: int) -> Iterator[_VectorBlock]:
        offset = 0
        for chunk in self.vectors.slices(block_values):
            yield _VectorBlock(self.ids[offset : offset + len(chunk)], chunk)
            offset += len(chunk)


class _TopKHits:
    """The running top ``k`` hits per query. Every slot is initialised with the query's threshold hit."""

    def __init__(self, to_beat: np.ndarray, k: int) -> None:
        self._to_beat = to_beat[:, :, None]
        self._hits = np.repeat(self._to_beat, k, axis=2)

    def floors(self) -> np.ndarray:
        kth_scores = self._hits[1, :, -1]
        return np.where(kth_scores == _NO_SCORE, -np.inf, kth_scores)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        queries = np.unique(query_idx)
        k = self._hits.shape[2]
        hit_queries = np.append(queries.repeat(k), query_idx)
        hits = np.hstack([self._hits[:, queries].reshape(2, -1), [ids, scores]])
        order = np.lexsort((hits[0], ~hits[1], hit_queries))
        self._hits[:, queries] = hits[
            :,
            order[np.searchsorted(hit_queries[order], queries)[:, None] + np.arange(k)],
        ]

    def gains(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate ids and scores of the new hits in the top ``k``."""
        is_new = (self._hits != self._to_beat).any(axis=0)
        return np.nonzero(is_new)[0], *self._hits[:, is_new]


@dataclass(frozen=True)
class _InnerProductSearcher:
    """A searcher for a block of queries sorted by id. ``to_beat`` holds each query's threshold hit as id and score."""

    queries: _VectorBlock
    to_beat: np.ndarray
    k: int
    block_values: int

    def beyond(self, kth_hits: pa.Table) -> _InnerProductSearcher:
        """Return a copy of this searcher with its thresholds updated from ``kth_hits``."""
        to_beat = self.to_beat.copy()
        query_idx = np.searchsorted(self.queries.ids, kth_hits["query_id"].to_numpy())
        to_beat[:, query_idx] = (
            kth_hits["vec_id"].to_numpy(),
            kth_hits["score"].to_numpy(),
        )
        return replace(self, to_beat=to_beat)

    def _exact(self, query: int, candidates: _VectorBlock, candidate: int) -> int:
        score = sum(
            map(
                math.prod,
                zip(
                    self.queries.vectors[query].tolist(),
                    candidates.vectors[candidate].tolist(),
                ),
            )
        )
        if abs(score) >= 2**63:
            pair = f"{self.queries.ids[query]} and {candidates.ids[candidate]}"
            raise OverflowError(f"The score of {pair} does not fit 64 bits")
        return score

    def _meet(
        self, candidates: _VectorBlock, query_norms: np.ndarray, top_hits: _TopKHits
    ) -> None:
        """Update ``top_hits`` from a candidate block, skipping queries whose norm bound is below their threshold."""
        norms = _compute_norms(candidates.vectors)
        thresholds = top_hits.floors()
        active_queries = np.flatnonzero(
            query_norms * norms.max() * (1 + _ROUNDING) >= thresholds
        )
        if not len(active_queries):
            return
        max_dims = max(
            block.vectors.lengths.max(initial=1) for block in (self.queries, candidates)
        )
        width = -(-max_dims // DIMENSION_BLOCKS) * DIMENSION_BLOCKS
        index = ColumnarIndex(candidates.vectors.astype(float).padded(width))
        for chunk in np.split(
            active_queries,
            range(_QUERIES_AT_ONCE, len(active_queries), _QUERIES_AT_ONCE),
        ):
            query_vectors = self.queries.vectors.take(chunk).astype(float).padded(width)
            # Request k + 1 hits, since one may be a self-match.
            query_idx, candidate_idx, scores = index.survivors(
                query_vectors, self.k + 1, thresholds[chunk]
            )
            is_not_self = (
                self.queries.ids[chunk[query_idx]] != candidates.ids[candidate_idx]
            )
            query_idx = chunk[query_idx[is_not_self]]
            candidate_idx = candidate_idx[is_not_self]
            # Doubles are exact for sums below this bound. The rare larger ones are recomputed with Python integers.
            is_exact = query_norms[query_idx] * norms[candidate_idx] < 2**52
            scores = np.where(is_exact, scores[is_not_self], 0).astype(np.int64)
            for pair in np.flatnonzero(~is_exact):
                scores[pair] = self._exact(
                    query_idx[pair], candidates, candidate_idx[pair]
                )
            top_hits.offer(query_idx, candidates.ids[candidate_idx], scores)

    def hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield at most ``k`` hits per query from one partition of candidates."""
        top_hits = _TopKHits(self.to_beat, self.k)
        query_norms = _compute_norms(self.queries.vectors)
        for batch in filter(len, batches):
            for candidates in _VectorBlock.of(batch).slices(self.block_values):
                self._meet(candidates, query_norms, top_hits)
        query_idx, ids, scores = top_hits.gains()
        yield pa.record_batch(
            {"query_id": self.queries.ids[query_idx], "vec_id": ids, "score": scores}
        )


def _split_into_rounds(candidates: DataFrame, block_values: int) -> list[DataFrame]:
    """Split candidates by the trailing zeros of their id hash into random samples that grow from about one block."""
    id_hash = F.hash("vec_id").cast("long")
    sample_level = F.floor(
        F.bit_count(F.bitwise_not(id_hash).bitwiseAND(id_hash - 1)) / _WAVE_BITS
    ).alias("rarity")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    ).alias("mass")
    df = candidates.select(
        "vec_id",
        "vector",
        (F.size("vector") + 1).alias("size"),
        sample_level,
        squared_norm,
    )
    df = stored(
        df.sortWithinPartitions("rarity", F.desc("mass")).drop("mass"), "candidates"
    )
    num_blocks = (df.agg(F.sum("size")).first()[0] or 0) // block_values
    max_level = -(-num_blocks.bit_length() // _WAVE_BITS)
    filters = [
        F.col("rarity") >= max_level,
        *(F.col("rarity") == level for level in reversed(range(max_level))),
    ]
    first_round, *later_rounds = (
        df.where(condition).select("vec_id", "vector") for condition in filters
    )
    # Without a threshold every task emits hits for every query, so compact the first round's small partitions.
    return [checkpointed(first_round.hint("rebalance")), *later_rounds]


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_in_rounds(
    searcher: _InnerProductSearcher, rounds: list[DataFrame]
) -> DataFrame:
    top_hits = _ranked(rounds[0].mapInArrow(searcher.hits, _HITS), searcher.k)
    for candidates in rounds[1:]:
        top_hits = checkpointed(top_hits)
        searcher = searcher.beyond(
            top_hits.where(F.col("rank") == searcher.k).toArrow()
        )
        top_hits = _ranked(
            top_hits.drop("rank").union(candidates.mapInArrow(searcher.hits, _HITS)),
            searcher.k,
        )
    return top_hits


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`quantise_embeddings`. Candidates with the query's own id are excluded, ties go to the
    smaller id, and shorter vectors are zero-padded. If there are fewer than ``k`` candidates, all are returned; if
    there are none, the result is empty. A top score that overflows 64 bits raises an error. Query and candidate blocks
    hold at most ``block_values`` values plus one vector, and each query block requires one scan of the candidates.
    """
    if k < 1:
        raise ValueError("At least one candidate must be asked for")
    sized = queries.select(
        "vec_id", "vector", (F.size("vector").cast("long") + 2 * k).alias("size")
    )
    windowed = with_ordered_window(sized, [], ["vec_id"], cumulate=["size"])
    block_expr = f"(running_size - size) div {block_values}"
    query_blocks = stored(
        windowed.selectExpr("vec_id", "vector", f"{block_expr} AS block"), "queries"
    )
    rounds = _split_into_rounds(candidates, block_values)
    output_path = new_run_path(queries.sparkSession, "nearest")
    for block_id in range((query_blocks.agg(F.max("block")).first()[0] or 0) + 1):
        block = (
            query_blocks.where(F.col("block") == block_id).toArrow().sort_by("vec_id")
        )
        if len(block):
            query_vectors = _VectorBlock.of(block.combine_chunks().to_batches()[0])
            searcher = _InnerProductSearcher(
                query_vectors, np.full((2, len(block)), _NO_SCORE), k, block_values
            )
            _search_in_rounds(searcher, rounds).write.parquet(
                output_path, mode="append"
            )
    return storage.read_or_empty(queries.sparkSession, output_path, _RANKED)
