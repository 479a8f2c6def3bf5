"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

A window network predicts every token from the two tokens on either side of it, and a document's score is the sum
of those conditional log-probabilities. Tokens are lowercased words and runs of ASCII symbols.

Spark counts every token in the corpus. The vocabulary is split into 32 x 32 classes, and each frequent token belongs
to one of them. The network predicts the class with a two-level hierarchical softmax, and unigram counts give the
token's probability within that class. All rare tokens share the last class, and their counts stay in a table that is
joined at scoring time. Only singleton and unseen tokens fall back to a byte bigram spelling model, so that every
token has a probability.

Training runs for one epoch, split into a few rounds. Documents are hash-partitioned into rounds, and within a round
into shards of a fixed size and order. Each shard trains a copy of the network, and Spark averages the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.learning import Adam
from ledgermill.llm.ragged import (
    NOT_SPACE,
    RaggedArray,
    hash_spans,
    lower_ascii,
    lengths_to_offsets,
    mark_run_starts,
    expand_spans,
    find_word_bounds,
)
from ledgermill.llm.tasks import (
    SLICE_BYTES,
    make_struct_array,
    sum_over_partitions,
    make_text_udf,
)
from ledgermill.workspace import stored

CONTEXT_RADIUS = 2
NUM_BRANCHES = 32
MIN_TOKEN_COUNT = 2

_CONTEXT_OFFSETS = (*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1))
_NUM_CLASSES = NUM_BRANCHES * NUM_BRANCHES
_EMBEDDING, _HIDDEN = 16, 32
# The most frequent tokens get their own embeddings. The rest share them by two-byte suffix; index 0 is padding.
_OWN_INPUTS, _SUFFIX_INPUTS = 1026, 1021
_NUM_BYTE_PAIRS = 1 << 16
_BATCH_TOKENS = 2048
_SCORING_BATCH_SIZE = 8192
_READ_BYTES = 1 << 20
# Softmax denominators within these bounds are safe from float32 underflow and overflow.
_LEAST_TOTAL, _GREATEST_TOTAL = 1e-7, 1e30
_SCORES_SCHEMA = "struct<n_tokens: long, spelt: double, rare: array<struct<token: long, times: long, spelt: double>>>"
_TOKEN_KINDS = bytes(
    NOT_SPACE[code] * (1 if code > 0x7F or chr(code).isalnum() else 2)
    for code in range(256)
)


@dataclass(frozen=True)
class TokenBatch:
    """A batch of tokenized texts. ``contexts`` holds the input ids around each token, excluding the token itself."""

    offsets: np.ndarray
    ranks: np.ndarray
    contexts: np.ndarray
    rare: np.ndarray
    rare_hashes: np.ndarray
    spellings: RaggedArray


class Vocabulary:
    """Hashes of the frequent tokens, in descending order of frequency. All rare tokens map to rank ``len(hashes)``.

    ``tail`` holds the ``token`` and ``uses`` of the repeated rare tokens, which account for ``tail_count`` of the
    ``rare_count`` occurrences. The remaining probability mass of the rare class goes to the byte bigram fallback.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        rare_count: int,
        tail: DataFrame | None = None,
        tail_count: int = 0,
    ) -> None:
        self.hashes = hashes
        self.classes = np.full(len(hashes) + 1, _NUM_CLASSES - 1, np.uint16)
        cum_counts, start = lengths_to_offsets(counts), 0
        for class_id in range(_NUM_CLASSES - 1):
            target = cum_counts[start] + (cum_counts[-1] - cum_counts[start]) / (
                _NUM_CLASSES - 1 - class_id
            )
            end = np.searchsorted(cum_counts, target)
            self.classes[start:end], start = class_id, end
        counts = np.append(counts, rare_count + 1)
        self.class_counts = np.bincount(self.classes, counts, _NUM_CLASSES)
        counts[-1] -= tail_count
        self.log_within_class = np.log(counts / self.class_counts[self.classes])
        self.tail = (
            tail.selectExpr("token", f"ln(uses / {rare_count + 1}) AS counted")
            if tail_count
            else None
        )

    def __getstate__(self) -> dict:
        """Exclude the ``tail`` DataFrame when pickling for tasks, as it can only be read through a join."""
        return {name: value for name, value in vars(self).items() if name != "tail"}

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Hash table of (ranks, hashes, bucket offsets, shift), bucketed by leading bits with frequent tokens first."""
        bits = len(self.hashes).bit_length() + 1
        buckets = (self.hashes >> (64 - bits)).view("i8")
        ranks = np.argsort(buckets, kind="stable").astype("i4")
        return (
            ranks,
            self.hashes[ranks],
            lengths_to_offsets(np.bincount(buckets, minlength=1 << bits)).astype("i4"),
            64 - bits,
        )

    def ranks_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the rank of each token hash. Probing is vectorized, and most tokens match on the first probe."""
        ranks, keys, starts, shift = self._index
        buckets = (hashes >> shift).view("i8")
        result = np.full(len(hashes), len(keys))
        rows = np.arange(len(hashes))
        slots = starts.take(buckets).astype(np.intp)
        ends = starts[1:].take(buckets)
        while len(rows) and len(keys):
            is_match = keys.take(slots, mode="clip") == hashes
            result[rows] = np.where(is_match, ranks.take(slots, mode="clip"), len(keys))
            slots += 1
            pending = np.flatnonzero(~is_match & (slots < ends))
            rows = rows[pending]
            hashes = hashes[pending]
            slots = slots[pending]
            ends = ends[pending]
        return result

    def read(self, texts: RaggedArray) -> TokenBatch:
        """Tokenize texts and look up the tokens in the vocabulary."""
        data, (starts, ends) = lower_ascii(texts).values, find_word_bounds(
            texts, _TOKEN_KINDS
        )
        hashes = hash_spans(data, starts, ends)
        ranks = self.ranks_of(hashes)
        offsets = np.searchsorted(starts, texts.offsets)
        suffixes = data[np.maximum(ends - 2, starts)].astype("i4") << 8 | data[ends - 1]
        has_own_embedding = ranks < min(_OWN_INPUTS, len(self.hashes))
        # Pad between texts so that context windows never cross a document boundary.
        positions = (
            np.arange(len(ranks)) + CONTEXT_RADIUS * RaggedArray(ranks, offsets).owners
        )
        inputs = np.zeros(len(ranks) + CONTEXT_RADIUS * (len(texts) + 1), np.int16)
        inputs[CONTEXT_RADIUS:][positions] = 1 + np.where(
            has_own_embedding, ranks, _OWN_INPUTS + suffixes % _SUFFIX_INPUTS
        )
        contexts = np.stack(
            [
                inputs[CONTEXT_RADIUS + offset :].take(positions)
                for offset in _CONTEXT_OFFSETS
            ],
            axis=1,
        )
        rare = np.flatnonzero(ranks == len(self.hashes))
        bigrams = _extract_byte_pairs(data, starts[rare], ends[rare])
        return TokenBatch(
            offsets, ranks, contexts, rare, hashes[rare].view("i8"), bigrams
        )


def _extract_byte_pairs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Return the byte bigrams of each token, padded with a leading and a trailing space."""
    offsets = lengths_to_offsets(ends - starts + 1)
    token_bytes = data.take(
        expand_spans(starts, ends - starts + 1), mode="clip"
    ).astype("u2")
    token_bytes[offsets[1:] - 1] = 0x20
    return RaggedArray(np.roll(token_bytes, 1) << 8 | token_bytes, offsets)


def _get_branch_slices(classes: np.ndarray) -> dict[int, slice]:
    """Map each non-empty branch to its slice of ``classes``, which must be sorted in ascending order."""
    bounds = classes.searchsorted(
        np.arange(0, _NUM_CLASSES + 1, NUM_BRANCHES, dtype=classes.dtype)
    ).tolist()
    return {
        branch: slice(start, end)
        for branch, (start, end) in enumerate(pairwise(bounds))
        if start < end
    }


def _get_target_indices(classes: np.ndarray) -> np.ndarray:
    """Return flat indices into the softmax numerators for each token's branch and its class within that branch."""
    indices = np.arange(0, 2 * NUM_BRANCHES * len(classes), NUM_BRANCHES)
    branches = classes // NUM_BRANCHES
    indices[::2] += branches
    indices[1::2] += classes - NUM_BRANCHES * branches
    return indices


def _compute_softmax_terms(
    hidden: np.ndarray,
    heads: np.ndarray,
    branch_slices: dict[int, slice],
    shift: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return softmax numerators and row sums. Each token has one row over branches and one over its branch's classes.

    Logits rarely overflow or underflow, so the row maximum is subtracted for numerical stability only on a retry.
    """
    logits = np.empty((len(hidden), 2 * NUM_BRANCHES), hidden.dtype)
    for branch, rows in branch_slices.items():
        hidden[rows].dot(heads[branch].T, out=logits[rows])
    numerators = logits.reshape(-1, NUM_BRANCHES)
    if shift:
        numerators -= numerators.max(axis=1, keepdims=True)
    with np.errstate(over="ignore", invalid="ignore"):
        row_sums = np.exp(numerators, out=numerators).dot(
            np.ones(NUM_BRANCHES, numerators.dtype)
        )
    if shift or _LEAST_TOTAL < row_sums.min() and row_sums.max() < _GREATEST_TOTAL:
        return numerators, row_sums
    return _compute_softmax_terms(hidden, heads, branch_slices, shift=True)


def _apply_activation(hidden: np.ndarray) -> np.ndarray:
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    return hidden


class WindowNetwork:
    """Context embeddings, a tanh layer, and a hierarchical softmax over branches and each branch's classes.

    All weights are views into one flat vector. The last hidden unit is fixed at 1 to provide the bias terms.
    """

    SHAPES = (
        (1 + _OWN_INPUTS + _SUFFIX_INPUTS, _EMBEDDING),
        (_HIDDEN, 2 * CONTEXT_RADIUS * _EMBEDDING),
        (NUM_BRANCHES, _HIDDEN),
        (NUM_BRANCHES, NUM_BRANCHES, _HIDDEN),
    )
    _SPANS = tuple(pairwise(accumulate(map(math.prod, SHAPES), initial=0)))

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        views = (
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(self._SPANS, self.SHAPES)
        )
        self.embeddings, self.mixer, self.to_branch, self.to_class = views

    @classmethod
    def untrained(cls, class_counts: np.ndarray) -> WindowNetwork:
        """Initialize a network that predicts the class priors regardless of context."""
        network = cls(np.zeros(sum(map(math.prod, cls.SHAPES)), "f4"))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mixer[:] = rng.normal(0, 0.1, network.mixer.shape)
        counts = class_counts.reshape(NUM_BRANCHES, NUM_BRANCHES) + 1e-6
        network.to_branch[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.to_class[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def _heads(self) -> np.ndarray:
        """Stack the weights of both softmax levels per branch, so one matmul yields all logits for its tokens."""
        heads = np.empty((NUM_BRANCHES, 2 * NUM_BRANCHES, _HIDDEN), self.weights.dtype)
        heads[:, :NUM_BRANCHES], heads[:, NUM_BRANCHES:] = self.to_branch, self.to_class
        return heads

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each class given its context.

        Weights are fixed at inference, so the embeddings are projected once and the first layer is a sum of lookups.
        """
        tables = [
            self.embeddings @ projection.T
            for projection in np.hsplit(self.mixer, len(_CONTEXT_OFFSETS))
        ]
        heads = self._heads()
        order = np.argsort(classes, kind="stable")
        scores = np.empty(len(classes))
        inputs = contexts.take(order, axis=0).T.astype(np.intp, order="C")
        classes = classes.take(order)
        probs = np.empty((len(order), 2), heads.dtype)
        for start in range(0, len(order), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            hidden = tables[0].take(inputs[0, rows], axis=0)
            for table, input_ids in zip(tables[1:], inputs[1:]):
                hidden += table.take(input_ids[rows], axis=0)
            numerators, row_sums = _compute_softmax_terms(
                _apply_activation(hidden), heads, _get_branch_slices(classes[rows])
            )
            np.divide(
                numerators.take(_get_target_indices(classes[rows])),
                row_sums,
                out=probs[rows].ravel(),
            )
        scores[order] = np.log(probs[:, 0] * probs[:, 1] + 1e-30)
        return scores

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the summed negative log-likelihood gradient, laid out like the weights. ``classes`` must be sorted."""
        grad = WindowNetwork(np.zeros(len(self.weights), self.weights.dtype))
        heads = self._heads()
        inputs = contexts.astype(np.intp).ravel()
        branch_slices = _get_branch_slices(classes)
        embedded = self.embeddings.take(inputs, axis=0).reshape(len(contexts), -1)
        hidden = _apply_activation(embedded @ self.mixer.T)
        probs, row_sums = _compute_softmax_terms(hidden, heads, branch_slices)
        probs *= (1 / row_sums)[:, None]
        probs.ravel()[_get_target_indices(classes)] -= 1
        d_logits = probs.reshape(len(hidden), -1)
        d_heads = np.zeros_like(heads)
        d_hidden = np.empty_like(hidden)
        for branch, rows in branch_slices.items():
            d_logits[rows].T.dot(hidden[rows], out=d_heads[branch])
            d_logits[rows].dot(heads[branch], out=d_hidden[rows])
        grad.to_branch[:], grad.to_class[:] = (
            d_heads[:, :NUM_BRANCHES].sum(axis=0),
            d_heads[:, NUM_BRANCHES:],
        )
        hidden *= hidden
        d_hidden *= np.subtract(1, hidden, out=hidden)
        grad.mixer[:] = d_hidden.T @ embedded
        d_embedded = np.matmul(d_hidden, self.mixer, out=embedded).reshape(
            -1, _EMBEDDING
        )
        # View the floats as complex numbers to scatter-add two dimensions at a time.
        complex_dtype = np.result_type(embedded, 1j)
        for grad_column, updates in zip(
            grad.embeddings.view(complex_dtype).T, d_embedded.view(complex_dtype).T
        ):
            np.add.at(grad_column, inputs, updates)
        return grad.weights


def _make_stratified_batches(classes: np.ndarray) -> list[np.ndarray]:
    """Sort tokens by class and batch them round-robin, so each batch gets a proportional mix of classes and texts."""
    order = np.argsort(classes, kind="stable")
    num_batches = math.ceil(len(classes) / _BATCH_TOKENS)
    return [order[i::num_batches].copy() for i in range(num_batches)]


@dataclass(frozen=True)
class MaskedModel:
    """Trained network weights, their vocabulary, and byte bigram log-probabilities estimated from rare tokens."""

    vocabulary: Vocabulary
    weights: np.ndarray
    log_spelling: np.ndarray

    def spelt_scores(self, tokens: TokenBatch) -> tuple[RaggedArray, np.ndarray]:
        """Return the log-probability of every token and the within-class log-probability of each rare token.

        All rare tokens are scored with the byte bigram fallback.
        """
        scores = self.vocabulary.log_within_class[tokens.ranks]
        classes = self.vocabulary.classes[tokens.ranks]
        scores[tokens.rare] += np.bincount(
            tokens.spellings.owners, self.log_spelling[tokens.spellings.values]
        )
        class_scores = WindowNetwork(self.weights).log_probabilities(
            tokens.contexts, classes
        )
        return RaggedArray(scores + class_scores, tokens.offsets), scores[tokens.rare]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in RaggedArray.from_binary(batch["text"]).slices(1 << 24)
    ):
        parts = map(lower_ascii, chunk.slices(SLICE_BYTES))
        hashes = np.concatenate(
            [
                hash_spans(part.values, *find_word_bounds(part, _TOKEN_KINDS))
                for part in parts
            ]
        )
        hashes.sort()
        run_starts = np.flatnonzero(mark_run_starts(hashes))
        yield pa.record_batch(
            {
                "token": hashes[run_starts].view("i8"),
                "uses": np.diff(run_starts, append=len(hashes)),
            }
        )


def _build_vocabulary(texts: DataFrame, max_size: int) -> Vocabulary:
    partial_counts = texts.mapInArrow(_count_tokens, "token long, uses long")
    counts = stored(
        partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")), "token-counts"
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct frequencies.
    histogram = (
        counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    freqs = histogram["uses"].to_numpy()
    num_tokens = histogram["count"].to_numpy()
    is_rare = (np.cumsum(num_tokens) > max_size) | (freqs < MIN_TOKEN_COUNT)
    max_rare_freq = int(freqs[is_rare].max(initial=0))
    frequent = counts.where(F.col("uses") > max_rare_freq).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("token", "ascending")])
    tail = counts.where(F.col("uses").between(MIN_TOKEN_COUNT, max_rare_freq))
    rare_count, tail_count = (
        int((freqs * num_tokens)[mask].sum())
        for mask in (is_rare, is_rare & (freqs >= MIN_TOKEN_COUNT))
    )
    return Vocabulary(
        frequent["token"].to_numpy().view("u8"),
        frequent["uses"].to_numpy(),
        rare_count,
        tail,
        tail_count,
    )


def _shard_texts(
    texts: DataFrame, round_index: int, turns: int, num_shards: int
) -> DataFrame:
    """Select one training round's texts, one partition per shard. The id is hashed too, to spread duplicate texts."""
    hashed = texts.where("octet_length(text) > 0").select(
        F.xxhash64("doc_id", "text").alias("draw"), "text"
    )
    round_texts = hashed.where(
        F.pmod(F.shiftright("draw", 32), F.lit(turns)) == round_index
    )
    sharded = round_texts.repartitionById(
        num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    return sharded.sortWithinPartitions("draw").select("text")


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[RaggedArray]:
    """Yield chunks of whole texts, with boundaries that do not depend on how the input was batched."""
    buffer, num_bytes = [], 0
    for text in (
        text for batch in batches for text in RaggedArray.from_binary(batch["text"])
    ):
        buffer.append(text)
        num_bytes += len(text)
        if num_bytes >= _READ_BYTES:
            yield RaggedArray.from_rows(buffer, "u1")
            buffer, num_bytes = [], 0
    if buffer:
        yield RaggedArray.from_rows(buffer, "u1")


def _train_shard(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one shard and return a flat vector of [token count, byte bigram counts, new weights * token count]."""
    network = WindowNetwork(weights.copy())
    optimiser = Adam([network.weights])
    num_tokens = 0
    bigram_counts = np.zeros(_NUM_BYTE_PAIRS)
    for texts in _chunk_texts(batches):
        tokens = vocabulary.read(texts)
        classes = vocabulary.classes[tokens.ranks]
        for rows in _make_stratified_batches(classes):
            optimiser.step(
                [
                    network.gradient(
                        tokens.contexts.take(rows, axis=0), classes.take(rows)
                    )
                ],
                rate,
            )
        num_tokens += len(classes)
        bigram_counts += np.bincount(tokens.spellings.values, minlength=_NUM_BYTE_PAIRS)
    return np.concatenate(
        [[num_tokens], bigram_counts, network.weights.astype(float) * num_tokens]
    )


def fit_masked_model(
    documents: DataFrame,
    vocabulary_size: int = 100_000,
    turns: int = 5,
    rate: float = 0.01,
    shard_tokens: int = 1 << 20,
) -> MaskedModel:
    """Train a model on every token in ``text``. An empty corpus yields a model with uniform byte probabilities.

    Training takes ``turns`` rounds. Each scans the corpus once and trains on its own subset, in shards of about
    ``shard_tokens`` tokens. Sharding depends only on ``doc_id`` and ``text``, so row order and partitioning affect
    scores only through floating-point rounding. Tasks hold counts for at most ``vocabulary_size`` tokens. Counts for
    all other repeated tokens are written to the shared directory and must still be there at scoring time.
    """
    vocabulary = _build_vocabulary(documents.select("text"), vocabulary_size)
    num_shards = math.ceil(vocabulary.class_counts.sum() / (turns * shard_tokens))
    weights = WindowNetwork.untrained(vocabulary.class_counts).weights
    bigram_counts = np.full(_NUM_BYTE_PAIRS, 0.1)
    for round_index in range(turns):
        train = partial(
            _train_shard, vocabulary, weights, rate * (1 - round_index / turns)
        )
        sums = sum_over_partitions(
            _shard_texts(documents, round_index, turns, num_shards),
            train,
            1 + _NUM_BYTE_PAIRS + len(weights),
        )
        (num_tokens,), new_counts, weighted_sum = np.split(
            sums, [1, 1 + _NUM_BYTE_PAIRS]
        )
        weights = (weighted_sum / num_tokens).astype("f4") if num_tokens else weights
        bigram_counts = bigram_counts + new_counts
    bigram_counts = bigram_counts.reshape(256, 256)
    return MaskedModel(
        vocabulary,
        weights,
        np.log(bigram_counts / bigram_counts.sum(axis=1, keepdims=True)).ravel(),
    )


def _score_texts(model: MaskedModel, texts: RaggedArray) -> pa.Array:
    """Score each text using the fallback for all rare tokens, and list its distinct rare tokens' counts and scores."""
    tokens = model.vocabulary.read(texts)
    scores, fallback_scores = model.spelt_scores(tokens)
    text_indices = scores.owners
    text_scores = np.bincount(text_indices, scores.values, len(scores)).astype(float)
    unique_hashes, codes = np.unique(tokens.rare_hashes, return_inverse=True)
    keys = text_indices[tokens.rare] * len(unique_hashes) + codes
    order = np.argsort(keys)
    run_starts = np.flatnonzero(mark_run_starts(keys[order]))
    rows = order[run_starts]
    rare = make_struct_array(
        token=tokens.rare_hashes[rows],
        times=np.diff(run_starts, append=len(keys)),
        spelt=fallback_scores[rows],
    )
    offsets = lengths_to_offsets(
        np.bincount(text_indices[tokens.rare[rows]], minlength=len(texts))
    ).astype("i4")
    return make_struct_array(
        n_tokens=scores.lengths,
        spelt=text_scores,
        rare=pa.ListArray.from_arrays(offsets, rare),
    )


def score_pseudo_likelihood(
    documents: DataFrame, model: MaskedModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed, natural log) and ``pseudo_perplexity`` for each full ``text``.

    A null or blank text gets zero tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows are preserved,
    and existing columns with these names are overwritten. If the vocabulary has a tail, the rows are materialized and
    shuffled to join its counts, so ``keep`` only the columns you need. All columns are kept by default.
    """
    scores = make_text_udf(partial(_score_texts, model), _SCORES_SCHEMA, _READ_BYTES)(
        "text"
    )
    tail = model.vocabulary.tail
    df = documents.select(
        F.struct(*(keep or ["*"])).alias("document"), scores.alias("sums")
    )
    total = F.col("sums.spelt")
    if tail is not None:
        # Materialize to keep the generated row ids stable. They distinguish rows with duplicate or null document ids.
        df = stored(
            df.withColumn("row", F.monotonically_increasing_id()), "spelt-scores"
        )
        # The join key is not skewed: in the training corpus, a rare token occurs less often than any frequent token.
        matched = df.select("row", F.inline("sums.rare")).join(
            tail.hint("merge"), "token"
        )
        corrections = matched.groupBy("row").agg(
            F.expr("sum(times * (counted - spelt)) AS gain")
        )
        df = df.selectExpr(
            "row", "document", "struct(sums.n_tokens, sums.spelt) AS sums"
        )
        df = df.join(corrections.hint("merge"), "row", "left")
        total = total + F.coalesce("gain", F.lit(0.0))
    document = (
        F.col("document")
        .withField("n_tokens", F.col("sums.n_tokens"))
        .withField("log_likelihood", total)
    )
    scored = df.select(document.alias("document")).select("document.*")
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )
