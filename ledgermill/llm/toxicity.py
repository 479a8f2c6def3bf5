"""A linear classifier on character n-grams, each scaled by its naive Bayes log-count ratio.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Term frequency is sublinear: an n-gram that occurs c times
in a document counts as log2(1 + c). The ratios are computed from these counts over all distinct labelled texts. All
discriminative n-grams become the features of a logistic regression, where the scaling regularizes weak features more
than strong ones. Scoring is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.learning import Adam, balanced_sample
from ledgermill.llm.minhash import MinHash
from ledgermill.llm.ragged import RaggedArray, lengths_to_offsets
from ledgermill.llm.tasks import sum_over_partitions, make_text_udf
from ledgermill.operators.joins import lookup_join, prefilter_by_bitmap, salted_join
from ledgermill.workspace import stored

ORDERS = range(3, 7)

_SLOT_BITS = 22
_SLOTS = 1 << _SLOT_BITS
_SLOTS_AT_ONCE = 1 << 16
_SLICE_BYTES = 1 << 16
_BLOCK_CHARS = 1 << 20
_ENTRIES_AT_ONCE = 1 << 15
# Critical value of the G-test at p = 0.001.
_LEAST_EVIDENCE = 10.83
# Texts that share 90% of their shingles almost always collide in a band; those that share 50% rarely do.
_NEAR_COPIES = MinHash(bands=16, rows=8)
_ENTRY = np.dtype([("feature", "<u4"), ("value", "<f4")])
_ASCII_SIGNS_TO_SPACE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
)


def _to_normalized_code_points(texts: RaggedArray) -> RaggedArray:
    """Return lowercased, space-padded code points. Non-alphanumeric ASCII becomes spaces to expose word boundaries."""
    decoded = (
        text.tobytes().translate(_ASCII_SIGNS_TO_SPACE).decode(errors="replace")
        for text in texts
    )
    cleaned = [f" {text.lower()} " for text in decoded]
    return RaggedArray(
        np.frombuffer("".join(cleaned).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(list(map(len, cleaned))),
    )


def _count_block_ngrams(
    characters: RaggedArray, start: int, slot_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (text index, hash slot) keys and counts of the n-grams that start in one block."""
    codes = characters.values[start : start + _BLOCK_CHARS + ORDERS[-1]]
    text_indices = RaggedArray(
        codes, np.clip(characters.offsets - start, 0, len(codes))
    ).owners
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for order in range(1, ORDERS.stop):
        hashes = hashes[:-1]
        hashes = (hashes ^ (hashes >> 15) ^ codes[order - 1 :]) * np.uint32(0x9E3779B1)
        if order in ORDERS:
            slots = hashes[:_BLOCK_CHARS] >> (32 - _SLOT_BITS)
            keep = text_indices[: len(slots)] == text_indices[order - 1 :][: len(slots)]
            if slot_mask is not None:
                keep &= slot_mask.take(slots)
            keys.append(text_indices[: len(slots)][keep] << _SLOT_BITS | slots[keep])
    return np.unique(np.concatenate(keys), return_counts=True)


def _hash_ngrams(
    texts: RaggedArray, slot_mask: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct n-gram hash slots and log-scaled counts, optionally filtered by ``slot_mask``."""
    characters = _to_normalized_code_points(texts)
    keys, counts = _count_block_ngrams(characters, 0, slot_mask)
    for start in range(_BLOCK_CHARS, len(characters.values), _BLOCK_CHARS):
        block_keys, block_counts = _count_block_ngrams(characters, start, slot_mask)
        keys, inverse = np.unique(
            np.concatenate([keys, block_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, block_counts]))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _SLOT_BITS)
    return RaggedArray(keys & (_SLOTS - 1), offsets), np.log2(1 + counts.astype("f4"))


@dataclass(frozen=True)
class NgramFeatures:
    """The hash ``slots`` selected as features, in ascending order, and their log-count ratios."""

    slots: np.ndarray
    ratios: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> NgramFeatures:
        """Select features with a G-test on each slot's counts in clean and toxic texts."""
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        selected = np.empty(0, np.int64)
        g_scores = np.empty(0)
        for start in range(0, _SLOTS, _SLOTS_AT_ONCE):
            slots = start + np.flatnonzero(
                counts[:, start : start + _SLOTS_AT_ONCE].sum(axis=0) > 1
            )
            observed = counts[:, slots]
            chunk_scores = 2 * (
                observed
                * np.log(
                    np.maximum(observed, 1e-9) / (class_priors * observed.sum(axis=0))
                )
            ).sum(axis=0)
            selected = np.concatenate([selected, slots])
            g_scores = np.concatenate([g_scores, chunk_scores])
        selected = np.sort(
            selected[g_scores >= min(_LEAST_EVIDENCE, g_scores.max(initial=0) / 2)]
        )
        # Smooth in proportion to the class priors, so rare n-grams are not biased towards the minority class.
        log_clean, log_toxic = np.log(counts[:, selected] / class_priors + 2)
        return cls(selected, log_toxic - log_clean)

    @cached_property
    def _wanted(self) -> np.ndarray:
        slot_mask = np.zeros(_SLOTS, bool)
        slot_mask[self.slots] = True
        return slot_mask

    def vectors(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's sparse vector of counts times ratios, as (``feature``, ``value``) entries."""
        slots, counts = _hash_ngrams(texts, self._wanted)
        entries = np.empty(len(counts), _ENTRY)
        entries["feature"] = np.searchsorted(self.slots, slots.values)
        entries["value"] = counts * self.ratios[entries["feature"]]
        return RaggedArray(entries, slots.offsets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on the vectors produced by ``features``."""

    features: NgramFeatures
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, vectors: RaggedArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        contributions = (
            self.weights[vectors.values["feature"]] * vectors.values["value"]
        )
        return _sigmoid(
            np.bincount(vectors.owners, contributions, len(vectors)) + self.bias
        )


def _compute_signatures(texts: RaggedArray) -> pa.Array:
    return pa.array(
        map(_NEAR_COPIES.signature, _NEAR_COPIES.shingle_sets(texts)), pa.binary()
    )


def _with_sample_weights(labelled: DataFrame) -> DataFrame:
    """Deduplicate on ``text`` and ``label``, then add a ``key``, a cluster id (``family``) and a weight (``vote``).

    A text's near-duplicate cluster is the largest MinHash bucket it shares with texts of the same label. Without
    downweighting, a large cluster would bias all its n-grams towards its label, and all other n-grams against it.
    """
    signature = make_text_udf(_compute_signatures, "binary")("text").alias("signature")
    distinct = labelled.select("text", "label").distinct()
    texts = stored(
        distinct.select("*", F.xxhash64("text", "label").alias("key"), signature),
        "labelled",
    )
    band_width = _NEAR_COPIES.rows
    bands = [
        F.substring("signature", start + 1, band_width)
        for start in range(0, _NEAR_COPIES.bins, band_width)
    ]
    members = texts.select("key", "label", F.posexplode(F.array(*bands)))
    members = members.selectExpr("key", "xxhash64(label, pos, col) AS bucket")
    collisions = salted_join(
        members, members.groupBy("bucket").count().where("count > 1"), ["bucket"], "key"
    )
    largest_buckets = stored(
        collisions.groupBy("key").agg(
            F.max(F.struct("count", "bucket")).alias("crowd")
        ),
        "families",
    )
    return lookup_join(
        texts.drop("signature"), largest_buckets, ["key"], "key"
    ).selectExpr(
        "text",
        "label",
        "key",
        "coalesce(crowd.bucket, key) AS family",
        "1 / coalesce(crowd.count, 1) AS vote",
    )


def _chunk_rows(
    batches: Iterable[pa.RecordBatch], column: str, dtype: np.dtype | str, size: int
) -> Iterator[tuple[RaggedArray, pa.RecordBatch]]:
    """Yield the rows of a binary column in chunks of about ``size`` values, each with its slice of the batch."""
    for batch in filter(len, batches):
        for rows in RaggedArray.from_binary(batch[column], dtype).slices(size):
            yield rows, batch[: len(rows)]
            batch = batch[len(rows) :]


def _count_slots(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(2 * _SLOTS)
    for texts, rows in _chunk_rows(batches, "text", "u1", _SLICE_BYTES):
        slots, ngram_counts = _hash_ngrams(texts)
        indices = slots.values + (rows["label"].to_numpy() * _SLOTS).repeat(
            slots.lengths
        )
        np.add.at(
            counts,
            indices,
            ngram_counts * rows["vote"].to_numpy().repeat(slots.lengths),
        )
    return counts


def _compute_gradient(
    weights: np.ndarray, blocks: Iterable[tuple[RaggedArray, np.ndarray]]
) -> np.ndarray:
    """Return the gradient of the log-loss summed over (vectors, labels) blocks. The last weight is the bias."""
    gradient = np.zeros(len(weights))
    for vectors, labels in blocks:
        features = vectors.values["feature"].astype(np.intp)
        values = vectors.values["value"].astype(float)
        lengths = vectors.lengths
        margins = np.zeros(len(labels))
        margins[lengths > 0] = np.add.reduceat(
            weights.take(features) * values, vectors.offsets[:-1][lengths > 0]
        )
        errors = _sigmoid(margins + weights[-1]) - labels
        values *= errors.repeat(lengths)
        np.add.at(gradient, features, values)
        gradient[-1] += errors.sum()
    return gradient


def _fit_shard(
    start: np.ndarray,
    examples: int,
    penalty: float,
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Fit one shard and return its weight delta from ``start``, scaled by its fraction of all ``examples``."""
    chunks = _chunk_rows(batches, "vector", _ENTRY, _ENTRIES_AT_ONCE)
    blocks = [(vectors, rows["label"].to_numpy()) for vectors, rows in chunks]
    shard_fraction = sum(len(labels) for _, labels in blocks) / max(examples, 1)
    weights = start.copy()
    optimiser = Adam([weights])
    for step in range(steps):
        gradient = _compute_gradient(weights, blocks)
        gradient[:-1] += shard_fraction * penalty * weights[:-1]
        optimiser.step([gradient], 0.1 * (1 - step / steps))
    return shard_fraction * (weights - start)


def _train(
    features: NgramFeatures,
    examples: DataFrame,
    penalty: float,
    steps: int,
    shard_bytes: int,
) -> ToxicityModel:
    """Train by parameter mixing (Mann et al., 2009): fit each hash partition in a task, then average the weights."""
    count, toxic_count, total_bytes = examples.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(length(vector))"
    ).first()
    prior = (toxic_count + 1) / (count + 3)
    num_shards = 1 + (total_bytes or 0) // shard_bytes
    initial = np.append(np.zeros(len(features.slots)), np.log(prior / (1 - prior)))
    partitioned = examples.repartitionById(
        num_shards, F.pmod("key", F.lit(num_shards)).cast("int")
    ).sortWithinPartitions("key")
    weights = initial + sum_over_partitions(
        partitioned, partial(_fit_shard, initial, count, penalty, steps), len(initial)
    )
    return ToxicityModel(features, weights[:-1], weights[-1:])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    penalty: float = 3.0,
    steps: int = 200,
    shard_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``documents``, joined on ``doc_id`` to ``labels`` with ``toxic`` 0 or 1.

    N-grams are counted over all labelled documents. Duplicates with the same label count once, and near-duplicates
    share a weight of one. The regression uses every discriminative n-gram, with an L2 ``penalty``, and is fitted on at
    most ``sample_size`` full texts, one per near-duplicate cluster. Their vectors stay on the executors, in shards of
    about ``shard_bytes``. Null labels are skipped, and a document with conflicting labels counts as toxic. Without
    labels, the model predicts every text as non-toxic.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(int(toxic)) > 0) AS label"))
    )
    candidates = prefilter_by_bitmap(
        documents.select("doc_id", "text"), doc_labels, ["doc_id"]
    )
    labelled = _with_sample_weights(candidates.join(doc_labels.hint("merge"), "doc_id"))
    features = NgramFeatures.from_counts(
        sum_over_partitions(labelled, _count_slots, 2 * _SLOTS).reshape(2, -1)
    )
    vectorize_udf = make_text_udf(
        lambda texts: features.vectors(texts).to_binary(), "binary", _SLICE_BYTES
    )
    sample = balanced_sample(
        labelled.groupBy("label", "family").agg(F.min("key").alias("key")), sample_size
    )
    texts = labelled.join(F.broadcast(sample), ["label", "key"], "left_semi")
    examples = stored(
        texts.select("label", "key", vectorize_udf("text").alias("vector")),
        "ngram-vectors",
    )
    return _train(features, examples, penalty, steps, shard_bytes)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``), using only the full ``text``.

    A null or empty text has no features and is scored from the bias alone. Duplicate rows are preserved, and existing
    columns with either name are overwritten.
    """

    def predict(texts: RaggedArray) -> pa.Array:
        return pa.array(model.probabilities(model.features.vectors(texts)))

    scored = documents.withColumn(
        "score", make_text_udf(predict, "double", _SLICE_BYTES)("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
