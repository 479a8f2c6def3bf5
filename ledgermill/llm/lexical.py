"""Exact BM25 ranking of documents for text queries, using integer arithmetic.

A BM25 score is the inner product of a query vector of IDF weights and a document vector of saturated term frequencies.
One scan reduces every document to its length and its counts of the query terms, and corpus statistics are aggregated
from those vectors. Each task then builds ball trees over its own vectors and searches them. Only its top hits are
shuffled, never document text or postings.

Queries are sent to the tasks in size-bounded blocks, and each block requires one scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.ball_tree import LEAF_ROWS, BallTreeNode, TopKScores, SparseRows
from ledgermill.llm.ragged import (
    RaggedArray,
    lower_ascii,
    extract_marked_runs,
    mark_run_starts,
    translate,
)
from ledgermill.llm.tasks import make_struct_array, sum_over_partitions, make_text_udf
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.selection import top_n_per_group
from ledgermill.workspace import stored

_IS_TERM_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_READ_BYTES = 1 << 21
_ENTRIES_PER_TREE = 1 << 20
_ENTRIES_PER_WALK = 1 << 14
_MERGE_SALTS = 64
_COUNTS_SCHEMA = "struct<length: long, terms: binary, counts: binary>"
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as fixed-point integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def rarities(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], "i8")

    def saturated(
        self, counts: SparseRows, lengths: np.ndarray, num_docs: int, total_length: int
    ) -> SparseRows:
        """Return the saturated, length-normalised term frequencies, in millionths."""
        # Use Python integers because length * num_docs can overflow 64 bits.
        norms = [
            100 - self.b_percent + self.b_percent * n * num_docs // total_length
            for n in lengths.tolist()
        ]
        damping = self.k1_tenths * counts.spread(np.array(norms, "i8"))
        return SparseRows(
            counts.terms,
            10**9 * counts.values // (1000 * counts.values + damping),
            counts.offsets,
        )


def _extract_terms(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    return extract_marked_runs(
        lower_ascii(texts), translate(texts.values, _IS_TERM_BYTE).view(bool)
    )


def _count_terms(
    vocabulary: pa.Array, texts: RaggedArray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's vocabulary term frequencies and its total number of terms."""
    terms, offsets = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = RaggedArray(term_ids, offsets).where(term_ids >= 0)
    keys, counts = np.unique(
        in_vocab.owners << 32 | in_vocab.values, return_counts=True
    )
    return SparseRows(
        keys & 0xFFFFFFFF, counts, np.searchsorted(keys >> 32, np.arange(len(offsets)))
    ), np.diff(offsets)


def _pack_term_counts(vocabulary: pa.Array, texts: RaggedArray) -> pa.Array:
    freqs, lengths = _count_terms(vocabulary, texts)
    terms, counts = (
        RaggedArray(part.astype("u4"), freqs.offsets).to_binary()
        for part in (freqs.terms, freqs.values)
    )
    return make_struct_array(length=lengths, terms=terms, counts=counts)


def _compute_corpus_stats(terms: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return each term's document frequency, followed by the number of documents with terms and their total length."""
    stats = np.zeros(terms + 2)
    for batch in batches:
        lengths = batch["length"].to_numpy()
        stats[:terms] += np.bincount(
            RaggedArray.from_binary(batch["terms"], "u4").values, minlength=terms
        )
        stats[terms:] += np.count_nonzero(lengths), lengths.sum()
    return stats


def _chunk_row_indices(rows: SparseRows, entries_per_chunk: int) -> list[np.ndarray]:
    """Split the row indices into contiguous chunks of roughly ``entries_per_chunk`` entries."""
    return np.split(
        np.arange(len(rows)),
        np.flatnonzero(mark_run_starts(rows.offsets[:-1] // entries_per_chunk))[1:],
    )


@dataclass(frozen=True)
class _Bm25Searcher:
    """Ranks a task's documents against one block of queries."""

    numbers: np.ndarray
    queries: SparseRows
    documents: int
    total_length: int
    scoring: Bm25
    k: int
    leaf_rows: int

    def _trees(self, batch: pa.RecordBatch) -> Iterator[BallTreeNode]:
        terms, counts = (
            RaggedArray.from_binary(batch[name], "u4").astype("i8")
            for name in ("terms", "counts")
        )
        freqs = SparseRows(terms.values, counts.values, terms.offsets)
        doc_ids = batch["doc_id"].to_numpy()
        vectors = self.scoring.saturated(
            freqs, batch["length"].to_numpy(), self.documents, self.total_length
        )
        for rows in _chunk_row_indices(vectors, _ENTRIES_PER_TREE):
            yield BallTreeNode(vectors.take(rows), doc_ids[rows], self.leaf_rows)

    def best_hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top-k hits per query. Top scores carry over between trees, so earlier hits prune later searches."""
        chunks = _chunk_row_indices(self.queries, _ENTRIES_PER_WALK)
        searches = [
            (self.queries.take(rows), TopKScores(len(rows), self.k)) for rows in chunks
        ]
        for tree in (
            tree for batch in filter(len, batches) for tree in self._trees(batch)
        ):
            for queries, top_k in searches:
                tree.search(queries, top_k)
        for rows, (_, top_k) in zip(chunks, searches):
            nonzero = np.nonzero(top_k.scores)
            hits = {
                "query": self.numbers[rows][nonzero[0]],
                "doc_id": top_k.ids[nonzero],
                "score": top_k.scores[nonzero],
            }
            yield pa.record_batch(hits)


def _search_query_block(
    documents: DataFrame, block: pa.Table, scoring: Bm25, k: int, leaf_rows: int
) -> DataFrame:
    texts = RaggedArray.from_binary(block["text"].combine_chunks())
    vocabulary = _extract_terms(texts)[0].unique()
    counts_col = make_text_udf(
        partial(_pack_term_counts, vocabulary), _COUNTS_SCHEMA, _READ_BYTES
    )("text").alias("counted")
    vectors = documents.select(F.col("doc_id").cast("long"), counts_col).select(
        "doc_id", "counted.*"
    )
    vectors = stored(vectors, "term-counts")
    vocab_size = len(vocabulary)

    stats = sum_over_partitions(
        vectors.select("length", "terms"),
        partial(_compute_corpus_stats, vocab_size),
        vocab_size + 2,
    )
    doc_freqs, (num_docs, total_length) = stats[:-2].astype("i8"), map(int, stats[-2:])
    idf = scoring.rarities(doc_freqs, num_docs)
    query_freqs = _count_terms(vocabulary, texts)[0]
    queries = SparseRows(
        query_freqs.terms,
        query_freqs.values * idf[query_freqs.terms],
        query_freqs.offsets,
    )
    searcher = _Bm25Searcher(
        block["query"].to_numpy(),
        queries,
        num_docs,
        total_length,
        scoring,
        k,
        leaf_rows,
    )
    return vectors.where("doc_id IS NOT NULL AND octet_length(terms) > 0").mapInArrow(
        searcher.best_hits, _HITS_SCHEMA
    )


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 8 << 20,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` documents per query, as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``. The full text is tokenised into runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased; a repeated query term counts once per occurrence. Only positive scores
    are ranked, and ties are broken by ascending ``doc_id``. A null or empty text has no terms, so such a query matches
    nothing and such a document is excluded from the statistics. If either input is empty, so is the result.

    Every row is a separate query or document, even if it is a duplicate or shares its id. A document with a null id
    counts in the statistics but is not ranked. Other columns are ignored. A query block holds at most ``block_bytes``
    plus one query.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16 * k
    sized = queries.select("item_id", "text", size.alias("size"))
    ordered = with_ordered_window(sized, [], ["item_id", "text"], cumulate=["size"])
    block_expr = f"(running_size - size) div {block_bytes} AS block"
    indexed_queries = stored(
        ordered.selectExpr("position AS query", "item_id", "text", block_expr),
        "queries",
    )
    blocks = (
        indexed_queries.where(F.col("block") == block_id)
        .select("query", "text")
        .toArrow()
        for block_id in range((indexed_queries.agg(F.max("block")).first()[0] or 0) + 1)
    )
    block_hits = [
        _search_query_block(documents, block, scoring, k, leaf_rows)
        for block in blocks
        if len(block)
    ]
    hits = reduce(
        lambda acc, df: acc.union(df),
        block_hits or [documents.sparkSession.createDataFrame([], _HITS_SCHEMA)],
    )

    # Every task emits hits for every query, so take the top k in two stages: per salted key, then per query.
    order = [F.desc("score"), F.asc("doc_id")]
    salt = F.pmod(F.hash("doc_id"), F.lit(_MERGE_SALTS))
    candidates = top_n_per_group(
        hits.withColumn("salt", salt), ["query", "salt"], order, k
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))
    )
    top_hits = ranked.where(F.col("rank") <= k).join(
        indexed_queries.select("query", "item_id").hint("merge"), "query"
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")
