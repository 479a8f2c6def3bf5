"""Test that the masked language model learns from bidirectional context without seeing the target token."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import masked_lm, queries
from ledgermill.llm.masked_lm import (
    MaskedModel,
    Vocabulary,
    WindowNetwork,
    fit_masked_model,
    score_pseudo_likelihood,
)
from ledgermill.llm.ragged import RaggedArray
from ledgermill.sources import tables
from ledgermill.workers import batches_of
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def generate_word_pairs(seed: int, num_pairs: int) -> str:
    """Generate mutually predictive word pairs such as ``left3 right3``, each followed by an independent random word."""
    rng = random.Random(seed)
    return " ".join(
        f"left{pair} right{pair} free{rng.randrange(10)}"
        for pair in rng.choices(range(10), k=num_pairs)
    )


def score_tokens(model: MaskedModel, *texts: str) -> RaggedArray:
    """Return the log-probability of every token in each text, given its context."""
    tokens = model.vocabulary.read(RaggedArray.from_binary(pa.array(texts)))
    tail_df = model.vocabulary.tail
    scores, spelling_scores = model.spelt_scores(tokens)
    tail_scores = {} if tail_df is None else dict(tail_df.collect())
    for position, token_hash, spelling_score in zip(
        tokens.rare, tokens.rare_hashes.tolist(), spelling_scores
    ):
        scores.values[position] += (
            tail_scores.get(token_hash, spelling_score) - spelling_score
        )
    return scores


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
    )


def reference_score(
    model: MaskedModel,
    word_counts: Counter,
    ranks: dict[bytes, int],
    words: list[bytes],
) -> float:
    """Compute the pseudo-log-likelihood token by token from the model weights and the given word counts."""
    network = WindowNetwork(model.weights.astype(float))
    classes = model.vocabulary.classes.tolist()
    class_counts = Counter({classes[-1]: 1})
    for word, count in word_counts.items():
        class_counts[classes[ranks.get(word, -1)]] += count
    input_ids = [0, 0]
    for word in words:
        suffix_hash = (256 * word[-2:][0] + word[-1]) % 1021
        input_ids.append(
            1 + (ranks[word] if ranks.get(word, 1026) < 1026 else 1026 + suffix_hash)
        )
    input_ids, total = [*input_ids, 0, 0], 0.0
    for i, word in enumerate(words):
        hidden = np.tanh(
            network.mixer
            @ network.embeddings[
                input_ids[i : i + 2] + input_ids[i + 3 : i + 5]
            ].ravel()
        )
        hidden[-1], word_class = 1, classes[ranks.get(word, -1)]
        for layer, target in zip(
            (network.to_branch, network.to_class[word_class // 32]),
            divmod(word_class, 32),
        ):
            total += (layer @ hidden)[target] - np.logaddexp.reduce(layer @ hidden)
        if word in ranks:
            total += math.log(word_counts[word] / class_counts[word_class])
        else:
            total += sum(
                model.log_spelling[256 * prev_byte + next_byte]
                for prev_byte, next_byte in pairwise(b" " + word + b" ")
            )
    return total


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_word_pairs(seed, 200)) for seed in range(1200)]
    return fit_masked_model(
        documents(spark, [*rows, (None, None), (1, "")], "token uses")
    )


def test_uses_bidirectional_context_and_masks_target_token(model):
    left, right, free = np.exp(
        score_tokens(model, generate_word_pairs(-1, 500))
        .values.reshape(-1, 3)
        .mean(axis=0)
    )
    assert left > 0.8 and right > 0.8
    assert free == pytest.approx(0.1, abs=0.02)


def test_token_probabilities_at_one_position_sum_to_one(model):
    texts = [
        f"free1 left2 {prefix}{i} free3 left4"
        for prefix in ("left", "right", "free")
        for i in range(10)
    ]
    assert sum(
        math.exp(scores[2]) for scores in score_tokens(model, *texts)
    ) == pytest.approx(1, abs=0.01)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, sum(map(np.prod, WindowNetwork.SHAPES)))
    contexts = rng.integers(40, size=(50, 4))
    classes = np.sort(rng.integers(1024, size=50))
    step = rng.normal(0, 1e-7, len(weights))
    before, after = (
        WindowNetwork(params).log_probabilities(contexts, classes).sum()
        for params in (weights, weights + step)
    )
    assert before - after == pytest.approx(
        WindowNetwork(weights).gradient(contexts, classes) @ step, rel=1e-3
    )


@pytest.mark.parametrize(
    ("spread", "bias"), [(0.3, 0), (0.3, 200), (0.3, -200), (2, 0)]
)
def test_log_probabilities_match_reference_with_extreme_logits(spread, bias):
    rng = np.random.default_rng(1)
    network = WindowNetwork(
        rng.normal(0, spread, sum(map(np.prod, WindowNetwork.SHAPES))).astype("f4")
    )
    network.to_branch[:, -1] += bias
    contexts = rng.integers(2048, size=(9000, 4))
    classes = rng.integers(1024, size=9000)
    hidden = np.tanh(
        network.embeddings[contexts].reshape(9000, -1).astype(float) @ network.mixer.T
    )
    hidden[:, -1] = 1
    layer_logits = hidden @ network.to_branch.T, np.einsum(
        "tch,th->tc", network.to_class[classes // 32], hidden
    )
    expected = sum(
        logits[np.arange(9000), targets] - np.logaddexp.reduce(logits, axis=1)
        for logits, targets in zip(layer_logits, np.divmod(classes, 32))
    )
    assert network.log_probabilities(contexts, classes) == pytest.approx(
        np.log(np.exp(expected) + 1e-30), abs=1e-3
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_rank_lookup_handles_known_and_out_of_vocabulary_tokens(size):
    hashes = np.random.default_rng(size).integers(2**64, size=size + 3000, dtype="u8")
    # Force collisions in the leading bits.
    hashes[::50] >>= 20
    vocabulary = Vocabulary(hashes[:size], np.full(size, 2), 0)
    assert vocabulary.ranks_of(hashes).tolist() == [*range(size), *[size] * 3000]


@pytest.mark.parametrize("size", [0, 1, 2048, 10_000])
def test_each_token_is_in_exactly_one_training_batch(size):
    classes = np.random.default_rng(size).integers(1024, size=size)
    batches = masked_lm._make_stratified_batches(classes)
    assert sorted(i for batch in batches for i in batch) == list(range(size))
    assert all(
        0 < len(batch) <= 2048 and (np.diff(classes[batch]) >= 0).all()
        for batch in batches
    )


def test_edge_case_scores_match_single_document_scoring(spark, model):
    rows = score_pseudo_likelihood(
        documents(spark, make_edge_case_rows(), "n_tokens log_likelihood"), model
    ).collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and max(row.n_tokens for row in rows) == 60_000
    )
    for row in rows:
        if (row.text or "").strip():
            assert row.log_likelihood == pytest.approx(
                score_tokens(model, row.text).values.sum(), rel=1e-5
            )
            assert row.pseudo_perplexity == pytest.approx(
                math.exp(-row.log_likelihood / row.n_tokens)
            )
        else:
            assert (row.n_tokens, row.log_likelihood, row.pseudo_perplexity) == (
                0,
                0,
                None,
            )


@pytest.fixture(scope="module")
def model_with_tail(spark):
    """Model whose only frequent token is ``the``. The others share byte bigrams, so their spelling scores are equal."""
    words = ["abacada"] * 12 + ["acabada"] * 2 + ["adabaca"]
    return fit_masked_model(
        documents(spark, [(1, f"the the {word} the the") for word in words]),
        vocabulary_size=1,
    )


def test_repeated_tail_tokens_are_scored_by_frequency(spark, model_with_tail):
    texts = [
        f"the the {word} the the"
        for word in ("abacada", "acabada", "adabaca", "abadaca")
    ]
    rows = score_pseudo_likelihood(
        documents(spark, enumerate(texts)), model_with_tail
    ).collect()
    seen_often, seen_twice, seen_once, unseen = (
        row.log_likelihood for row in sorted(rows)
    )
    assert seen_often - seen_twice == pytest.approx(math.log(12 / 2), abs=1e-4)
    assert seen_twice > seen_once == pytest.approx(unseen, abs=1e-4)


def test_edge_case_scores_with_tail_tokens_match_local_scoring(spark, model_with_tail):
    input_rows = (
        make_edge_case_rows()
        + [(None, "abacada ABACADA new acabada abacada")] * 2
        + [(None, "acabada")]
    )
    scored_df = score_pseudo_likelihood(
        documents(spark, input_rows, "n_tokens row sums gain"), model_with_tail
    )
    assert (
        scored_df.columns
        == "doc_id text n_tokens row sums gain log_likelihood pseudo_perplexity".split()
    )
    rows = scored_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(input_rows)
    for row, scores in zip(
        rows, score_tokens(model_with_tail, *(row.text for row in rows)), strict=True
    ):
        assert (row.n_tokens, row.log_likelihood) == (
            len(scores),
            pytest.approx(scores.sum(), rel=1e-5),
        )
    assert (
        score_pseudo_likelihood(documents(spark, []), model_with_tail).collect() == []
    )


def test_query_scores_match_reference(spark, tmp_path):
    rows = [
        (seed, f"{generate_word_pairs(seed, 20)} {generate_text(seed, 40, 'bb')}!")
        for seed in range(60)
    ] + make_edge_case_rows()
    documents(spark, rows).write.parquet(tables.path(str(tmp_path), "documents"))
    trained_model = fit_masked_model(documents(spark, rows))
    word_counts = Counter(w for _, text in rows for w in tokenize(text))
    repeated_words = [word for word, count in word_counts.items() if count > 1]
    ranks = dict(
        zip(
            repeated_words,
            trained_model.vocabulary.read(
                RaggedArray.from_binary(pa.array(repeated_words))
            ).ranks.tolist(),
        )
    )
    scored_rows = queries.pseudo_likelihoods(spark, str(tmp_path)).collect()
    texts = dict(rows)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        words = tokenize(texts[row.doc_id])
        assert row.n_tokens == len(words)
        assert row.log_likelihood == pytest.approx(
            reference_score(trained_model, word_counts, ranks, words), rel=1e-5
        )


def test_training_is_independent_of_partitioning_row_order_and_batch_size(spark):
    rows = [(seed, generate_word_pairs(seed % 400, 200)) for seed in range(1200)]
    single_partition_model = fit_masked_model(
        documents(spark, rows).coalesce(1), turns=2, shard_tokens=200_000
    )
    with batches_of(spark, 50_000):
        repartitioned_model = fit_masked_model(
            documents(spark, rows[::-1]).repartition(32), turns=2, shard_tokens=200_000
        )
    assert repartitioned_model.weights == pytest.approx(
        single_partition_model.weights, abs=1e-6
    )
    assert repartitioned_model.log_spelling == pytest.approx(
        single_partition_model.log_spelling
    )


def test_duplicate_texts_are_distributed_evenly_across_rounds_and_shards(spark):
    duplicates_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'the same text' AS text"
    )
    round_dfs = (
        masked_lm._shard_texts(duplicates_df, round_index, 2, 3).selectExpr(
            "spark_partition_id()"
        )
        for round_index in range(2)
    )
    shard_sizes = [
        size for round_df in round_dfs for size in Counter(round_df.collect()).values()
    ]
    assert sum(shard_sizes) == 6000 and shard_sizes == pytest.approx(
        [1000] * 6, rel=0.15
    )


def test_model_fit_on_empty_corpus_can_score(spark):
    empty_df = documents(spark, [])
    model = fit_masked_model(empty_df)
    assert score_pseudo_likelihood(empty_df, model).collect() == []
    assert score_tokens(model, "abc").values == pytest.approx(
        [4 * math.log(1 / 256)], abs=0.01
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    corpus_df = tables.read(spark, str(data_root / "sf0.1"), "documents")
    trained_model = fit_masked_model(corpus_df.where("doc_id >= 500"))
    unigram_weights = WindowNetwork.untrained(
        trained_model.vocabulary.class_counts
    ).weights
    held_out = [row.text for row in corpus_df.where("doc_id < 500").collect()]
    baseline = score_tokens(
        MaskedModel(
            trained_model.vocabulary, unigram_weights, trained_model.log_spelling
        ),
        *held_out,
    )
    assert (
        score_tokens(trained_model, *held_out).values.mean()
        > baseline.values.mean() + 0.3
    )
