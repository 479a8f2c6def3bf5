"""Exact maximum inner-product search over the sparse vectors in a single task.

Based on Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012). No vector within ``radius`` of a
``centroid`` scores more than ``query . centroid + radius * |query|``. All vectors in a node are zero outside the
centroid's terms, so the query norm is computed over those terms only, which is what makes the bound useful for
sparse vectors. Bounds are floating point and rounded up; scores are exact integers.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from ledgermill.llm.ragged import lengths_to_offsets, expand_spans

LEAF_ROWS = 48

# Well above the relative error of summing millions of non-negative doubles.
_ROUNDING_TOLERANCE = 1e-8
_POWER_ITERATIONS = 2


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` has distinct ``terms`` and non-negative ``values`` at ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        totals = np.zeros((len(self), *entry_values.shape[1:]), entry_values.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        totals[nonempty_rows] = np.add.reduceat(
            entry_values, self.offsets[nonempty_rows]
        )
        return totals

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = expand_spans(self.offsets[row_indices], lengths)
        return SparseRows(
            self.terms[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def within(self, terms: np.ndarray) -> SparseRows:
        """Restrict every row to ``terms`` (sorted ascending), reindexing each term by its position in that array."""
        term_indices = np.searchsorted(terms, self.terms)
        entries = np.flatnonzero(np.append(terms, -1)[term_indices] == self.terms)
        return SparseRows(
            term_indices[entries],
            self.values[entries],
            np.searchsorted(entries, self.offsets),
        )


class TopKScores:
    """Running top ``k`` scores per query, ordered by descending score and then by id. Empty slots score 0."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores, self.ids = np.zeros((2, num_queries, k), np.int64)

    def floors(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum score that could enter each query's top ``k``."""
        return np.maximum(self.scores[query_idx, -1], 1)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix, with one row per query and one column per id, into the top ``k``."""
        has_candidate = scores.max(axis=1) >= self.floors(query_idx)
        query_idx, scores = query_idx[has_candidate], scores[has_candidate]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = (
            np.take_along_axis(arr, top_k, axis=1) for arr in (scores, ids)
        )


class BallTreeNode:
    """A node with a centroid and radius, split recursively along its principal direction down to ``leaf_rows``."""

    def __init__(
        self, vectors: SparseRows, ids: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        values = vectors.values.astype(float)

        def sum_weighted_rows(row_weights: np.ndarray) -> np.ndarray:
            return np.bincount(vectors.terms, values * vectors.spread(row_weights))

        def project(direction: np.ndarray) -> np.ndarray:
            return vectors.sums(values * direction[vectors.terms])

        centroid = np.bincount(vectors.terms, values) / len(ids)
        # Apply the tolerance to the squared norms, since the difference is subject to catastrophic cancellation.
        squared_distances = (vectors.sums(values**2) + centroid @ centroid) * (
            1 + _ROUNDING_TOLERANCE
        ) - 2 * project(centroid)
        self.terms = np.flatnonzero(centroid)
        self.centroid = centroid[self.terms]
        self.radius = np.sqrt(squared_distances.max())
        self.halves: list[BallTreeNode] = []
        if len(ids) <= leaf_rows:
            self.ids, self._vectors = ids, vectors.within(self.terms)
            return
        projections = np.arange(len(ids)) == squared_distances.argmax()
        for _ in range(_POWER_ITERATIONS):
            projections = project(sum_weighted_rows(projections - projections.mean()))
        for child_rows in np.array_split(np.argsort(projections), 2):
            self.halves.append(
                BallTreeNode(vectors.take(child_rows), ids[child_rows], leaf_rows)
            )

    def bounds(self, queries: SparseRows) -> np.ndarray:
        """Return each query's upper bound on the score of any vector in this node."""
        queries = queries.within(self.terms)
        weights = queries.values.astype(float)
        centroid_scores = queries.sums(weights * self.centroid[queries.terms])
        return (centroid_scores + self.radius * np.sqrt(queries.sums(weights**2))) * (
            1 + _ROUNDING_TOLERANCE
        )

    def _scores(self, queries: SparseRows) -> np.ndarray:
        queries = queries.within(self.terms)
        term_matrix = np.zeros((len(self.terms), len(self.ids)), np.int64)
        term_matrix[
            self._vectors.terms, self._vectors.spread(np.arange(len(self.ids)))
        ] = self._vectors.values
        return queries.sums(term_matrix[queries.terms] * queries.values[:, None])

    def search(self, queries: SparseRows, top_k: TopKScores) -> int:
        """Update ``top_k`` with each query's best matches and return the number of scores computed.

        All queries share one best-first traversal, which visits the node with the highest bound next. A subtree is
        pruned for a query as soon as that query's bound falls below its ``k``-th best score.
        """
        tiebreaker, num_scored = count(), 0
        heap = [
            (0.0, next(tiebreaker), self, np.arange(len(queries)), self.bounds(queries))
        ]
        while heap:
            _, _, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[bounds >= top_k.floors(query_idx)]
            if not len(query_idx):
                continue
            active_queries = queries.take(query_idx)
            for child in node.halves:
                bounds = child.bounds(active_queries)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_idx, bounds)
                )
            if not node.halves:
                top_k.offer(query_idx, node.ids, node._scores(active_queries))
                num_scored += len(query_idx) * len(node.ids)
        return num_scored
