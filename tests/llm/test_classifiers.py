"""Tests for the language and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from functools import partial
from operator import getitem

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import language, queries, toxicity
from ledgermill.llm.learning import is_held_out
from ledgermill.llm.ragged import RaggedArray
from ledgermill.sources import tables
from tests.comparing import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"
# A made-up insult.
TOXIC_WORD = "grobnik"


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    rows += [
        (1, None, "aa"),
        (2, "words without a label", None),
        (None, "42", "digits"),
    ]
    return language.fit_language_model(
        table(spark, rows, LABELLED_DOCUMENTS_SCHEMA, "label place draw"), steps=150
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 20)} {TOXIC_WORD * (seed % 5 == 0)} {generate_text(-seed, 9)}",
        )
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    corpus_df = documents(spark, rows + make_edge_case_rows(), "label toxic")
    return toxicity.fit_toxicity_model(
        corpus_df, table(spark, labels, LABELS_SCHEMA, "text label")
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_language_prediction_uses_full_text(spark, language_model):
    rows = [
        (1, f"{generate_text(5, 2000, 'aa')} {generate_text(6, 9000, 'bb')}"),
        (2, generate_text(77, 3, "cc")),
    ]
    predictions = language.identify_language(
        documents(spark, rows), language_model
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {1: "bb", 2: "cc"}


def test_training_covers_every_segment_of_long_text(spark):
    # Each language has one document, in which each segment repeats a different letter.
    alphabets = {"aa": "abcdefghij", "bb": "klmnopqrst"}
    rows = [
        (0, " ".join(letter * 5000 for letter in alphabet), lang)
        for lang, alphabet in alphabets.items()
    ]
    model = language.fit_language_model(
        table(spark, rows, LABELLED_DOCUMENTS_SCHEMA), steps=100
    )
    eval_texts = RaggedArray.from_binary(
        pa.array([letter * 30 for letter in "".join(alphabets.values())])
    )
    assert (
        model.probabilities(eval_texts)[range(20), [0] * 10 + [1] * 10] > 0.95
    ).all()


def test_predictions_match_reference_and_ties_resolve_to_first_language(
    spark, language_model, tmp_path, monkeypatch
):
    def compute_logits(window: bytes) -> np.ndarray:
        max_pooled = [
            np.max(
                [
                    sum(map(getitem, kernel, window[start:]))
                    for start in range(65 - len(kernel))
                ],
                axis=0,
            )
            for kernel in language_model.kernels
        ]
        return (
            np.maximum(np.hstack(max_pooled) + language_model.thresholds, 0)
            @ language_model.output
            + language_model.bias
        )

    docs_df = documents(
        spark,
        enumerate(
            [
                "x",
                "KA sch",
                generate_text(1, 9, "aa")
                + generate_text(2, 6, "bb")
                + generate_text(3, 5, "cc"),
            ]
        ),
    )
    docs_df.write.parquet(tables.path(str(tmp_path), "documents"))
    monkeypatch.setattr(language, "fit_language_model", lambda _: language_model)
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(predictions) == 3
    for row in predictions:
        data = row.text.encode().lower()
        weighted_logits = (
            len(data[i : i + 60]) * compute_logits(data[i : i + 64].ljust(64))
            for i in range(0, len(data), 60)
        )
        exp_logits = np.exp(sum(weighted_logits) / len(data))
        assert row.lang_pred == language_model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)
    uniform_model = replace(
        language_model, output=0 * language_model.output, bias=0 * language_model.bias
    )
    assert {
        row.lang_pred
        for row in language.identify_language(docs_df, uniform_model).collect()
    } == {"aa"}


def test_edge_case_rows_get_known_or_undetermined_language(spark, language_model):
    assert language_model.languages == tuple(SYLLABLES)
    rows = language.identify_language(
        documents(spark, make_edge_case_rows(), "score lang_pred"), language_model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_gradients_match_finite_differences(language_model):
    rng = np.random.default_rng(0)
    params = [
        *language_model.kernels,
        language_model.thresholds,
        language_model.output,
        language_model.bias,
    ]
    params = [rng.normal(0, 0.2, param.shape) for param in params]
    model = language.LanguageModel(
        language_model.languages, tuple(params[:-3]), *params[-3:]
    )
    text = np.frombuffer(b"kalo mitu ungein", "u1")
    window = np.pad(text, (0, language.WINDOW - len(text)), constant_values=0x20)[
        :, None
    ]

    def compute_loss() -> float:
        return -np.log(model.probabilities(RaggedArray.from_rows([text], "u1"))[0, 1])

    for param, gradient in zip(
        params, model.gradients(window, np.array([1])), strict=True
    ):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_held_out_toxic_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01


def test_selects_all_discriminative_ngrams_as_features(spark):
    rows = [
        (seed, generate_text(seed, 300, "bb" if seed % 2 else "cc"))
        for seed in range(40)
    ]
    rows += [
        (seed, " ".join(map(str, np.random.default_rng(seed).permutation(3000))))
        for seed in range(40, 60)
    ]
    rows += [(seed, generate_text(seed, 3000)) for seed in range(60, 400)]
    labels_df = table(
        spark, [(seed, int(seed < 60)) for seed, _ in rows], LABELS_SCHEMA
    )
    assert (
        len(
            toxicity.fit_toxicity_model(
                documents(spark, rows), labels_df, steps=1
            ).features.slots
        )
        > 10_000
    )


@pytest.mark.parametrize("edited", [False, True])
def test_training_is_robust_to_heavily_duplicated_toxic_document(
    spark, data_root, edited
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(data_root / "sf0.1", "documents")
    }
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        (doc_id, texts[doc_id], labels[doc_id]) for doc_id in labels.keys() - held_out
    ]
    words = texts[262].split(" ")
    # Fill a third of the training set with synthetic duplicates, optionally replacing one word in each with a dummy.
    for i in range(len(rows) // 2):
        duplicate = [
            f"w{i}" if edited and position == i % len(words) else word
            for position, word in enumerate(words)
        ]
        rows.append((-1 - i, " ".join(duplicate), 1))
    corpus_df = table(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(corpus_df, corpus_df)
    predictions = toxicity.score_toxicity(
        documents(spark, [(doc_id, texts[doc_id]) for doc_id in held_out]), model
    ).collect()
    clean_preds, toxic_preds = (
        [row.predicted for row in predictions if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01


def test_sharded_training_is_independent_of_partitioning(spark, data_root):
    corpus_df, labels_df = (
        tables.read(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    fit = partial(
        toxicity.fit_toxicity_model,
        labels=labels_df.where(~is_held_out()),
        shard_bytes=1 << 18,
    )
    model = fit(corpus_df)
    repartitioned_model = fit(corpus_df.repartition(7))
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-6)
    predictions = toxicity.score_toxicity(
        corpus_df.join(labels_df.where(is_held_out()), "doc_id"), model
    ).collect()
    clean_preds, toxic_preds = (
        [row.predicted for row in predictions if row.toxic == label] for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01


def test_sample_size_caps_training_rows_despite_near_duplicates(spark, monkeypatch):
    rows = [
        (seed, f"{generate_text(seed % 20, 200)} w{seed}", seed % 2)
        for seed in range(400)
    ]
    corpus_df = table(spark, rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(
        toxicity, "_train", lambda features, examples, *_: examples.count()
    )
    assert 0 < toxicity.fit_toxicity_model(corpus_df, corpus_df, sample_size=12) <= 12


def reference_hashed_features(text: str | None) -> Counter:
    cleaned = "".join(
        " " if char.isascii() and not char.isalnum() else char for char in text or ""
    )
    code_points = list(map(ord, f" {cleaned.lower()} "))
    counts = Counter()
    for start in range(len(code_points)):
        state = 0
        for ngram_size, code_point in enumerate(code_points[start : start + 6], 1):
            state = (state ^ state >> 15 ^ code_point) * 0x9E3779B1 % 2**32
            counts.update([state >> 10] * (ngram_size >= 3))
    return counts


def test_toxicity_log_count_ratios_and_scores_match_reference(
    spark, tmp_path, monkeypatch
):
    rows = [
        (
            seed,
            f"{generate_text(seed, 9)} {TOXIC_WORD * (seed % 4 == 0)}!",
            int(seed % 4 == 0),
        )
        for seed in range(60)
    ]
    corpus_df = table(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(corpus_df, corpus_df)
    counts = [Counter(), Counter()]
    for _, text, label in rows:
        counts[label].update(
            {
                slot: math.log2(1 + count)
                for slot, count in reference_hashed_features(text).items()
            }
        )
    class_shares = [
        (class_counts.total() + 1) / (counts[0].total() + counts[1].total() + 2)
        for class_counts in counts
    ]
    slots = model.features.slots.tolist()
    ratios = [
        math.log(counts[1][slot] / class_shares[1] + 2)
        - math.log(counts[0][slot] / class_shares[0] + 2)
        for slot in slots
    ]
    assert len(slots) > 10 and model.features.ratios == pytest.approx(ratios, rel=1e-5)
    docs_df = documents(spark, enumerate([rows[0][1], rows[1][1], *EDGE_CASE_TEXTS]))
    docs_df.write.parquet(tables.path(str(tmp_path), "documents"))
    corpus_df.write.parquet(tables.path(str(tmp_path), "labels"))
    monkeypatch.setattr(toxicity, "fit_toxicity_model", lambda *_: model)
    predictions = (
        queries.toxicity_scores(spark, str(tmp_path)).join(docs_df, "doc_id").collect()
    )
    assert len(predictions) == 2 + len(EDGE_CASE_TEXTS)
    for row in predictions:
        feature_counts = reference_hashed_features(row.text)
        contributions = (
            math.log2(1 + feature_counts[slot]) * ratios[i] * model.weights[i]
            for i, slot in enumerate(slots)
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-sum(contributions) - model.bias[0])), rel=1e-4
        )


def test_detects_toxic_word_regardless_of_position_or_case(spark, toxicity_model):
    long_text = generate_text(900, 30_000)
    rows = [
        (1, long_text),
        (2, f"{long_text}\n{TOXIC_WORD}"),
        (3, f"({TOXIC_WORD.upper()}!)"),
    ]
    predictions = toxicity.score_toxicity(
        documents(spark, rows), toxicity_model
    ).collect()
    assert {row.doc_id: row.predicted for row in predictions} == {1: 0, 2: 1, 3: 1}


def test_ngrams_are_counted_once_across_chunk_boundaries(toxicity_model):
    texts = [
        f"{' ' * padding}{TOXIC_WORD} {TOXIC_WORD}"
        for padding in (9, *range(2**20 - 12, 2**20 + 2, 3))
    ]
    vectors = [
        toxicity_model.features.vectors(
            RaggedArray.from_binary(pa.array([text]))
        ).values.tolist()
        for text in texts
    ]
    assert vectors[0] and all(vector == vectors[0] for vector in vectors)


def test_edge_case_rows_are_not_toxic(spark, toxicity_model):
    rows = toxicity.score_toxicity(
        documents(spark, make_edge_case_rows(), "score predicted"), toxicity_model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)


def test_models_fit_on_empty_tables_predict_defaults(spark):
    empty_df = table(spark, [], LABELLED_DOCUMENTS_SCHEMA)
    edge_case_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    empty_language_model = language.fit_language_model(empty_df)
    empty_toxicity_model = toxicity.fit_toxicity_model(
        empty_df, table(spark, [], LABELS_SCHEMA)
    )
    assert language.identify_language(empty_df, empty_language_model).collect() == []
    assert toxicity.score_toxicity(empty_df, empty_toxicity_model).collect() == []
    assert {
        row.lang_pred
        for row in language.identify_language(
            edge_case_df, empty_language_model
        ).collect()
    } == {"und"}
    assert {
        row.predicted
        for row in toxicity.score_toxicity(edge_case_df, empty_toxicity_model).collect()
    } == {0}
