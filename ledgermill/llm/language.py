"""Language identification with a byte-level convolutional network.

Filters of several widths slide over a fixed-length window of one-hot bytes. The max-pooled filter outputs feed a
softmax over the languages. Each text is split into windows that cover all of it, and their logits are averaged.
Prediction is a projection and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.learning import Adam, balanced_sample, softmax
from ledgermill.llm.ragged import RaggedArray, lower_ascii, expand_spans
from ledgermill.llm.tasks import make_struct_array, make_text_udf, with_struct_fields

UNDETERMINED = "und"
WINDOW = 64
WIDTHS = (2, 3, 5)

_STRIDE = WINDOW - max(WIDTHS) + 1
_LETTER = r"\p{L}"
_BATCH_WINDOWS = 128


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one column of bytes per window, padded with spaces."""
    offsets = np.arange(WINDOW)[:, None]
    return np.where(
        offsets < lengths, data.take(starts + offsets, mode="clip"), 0x20
    ).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier weights, with one (offset, byte, filter) kernel per width. Untrained if ``languages`` is empty."""

    languages: tuple[str, ...]
    kernels: tuple[np.ndarray, ...]
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute a (position, window, filter) feature map per width. One-hot input makes it a sum of lookups."""
        feature_maps = []
        for kernel in self.kernels:
            num_positions = WINDOW - len(kernel) + 1
            feature_map = kernel[0].take(windows[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _pooled(self, feature_maps: Sequence[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + self.thresholds,
            0,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the kernels, thresholds, output weights and bias, in that order."""
        feature_maps = self._responses(windows)
        pooled = self._pooled(feature_maps)
        rows = np.arange(len(labels))
        logit_grads = softmax(pooled @ self.output + self.bias)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(labels)
        pool_grads = (logit_grads @ self.output.T) * (pooled > 0)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pool_grad in zip(
            kernel_grads, feature_maps, np.hsplit(pool_grads, len(feature_maps))
        ):
            max_positions = feature_map.argmax(axis=0)
            filter_indices = np.arange(pool_grad.shape[1])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (windows[max_positions + offset, rows[:, None]], filter_indices),
                    pool_grad,
                )
        return [
            *kernel_grads,
            pool_grads.sum(axis=0),
            pooled.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, language) probability matrix.

        Windows overlap so that every filter sees every position, and their logits are weighted by length.
        """
        data = lower_ascii(texts).values
        window_counts = -(-texts.lengths // _STRIDE)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_indices] + _STRIDE * expand_spans(
            np.zeros_like(window_counts), window_counts
        )
        remaining_bytes = texts.offsets[text_indices + 1] - starts
        weights = np.minimum(remaining_bytes, _STRIDE) / texts.lengths[text_indices]
        logits = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            pooled = self._pooled(
                self._responses(
                    _extract_byte_windows(data, starts[batch], remaining_bytes[batch])
                )
            )
            np.add.at(
                logits,
                text_indices[batch],
                (pooled @ self.output + self.bias) * weights[batch, None],
            )
        return softmax(logits)


def _train(
    samples: RaggedArray, names: Sequence[str], num_filters: int, steps: int
) -> LanguageModel:
    rng = np.random.default_rng(0)
    languages, labels = np.unique(np.array(names, object), return_inverse=True)
    num_features = num_filters * len(WIDTHS)
    model = LanguageModel(
        tuple(languages),
        tuple(
            rng.normal(0, 0.1, (width, 256, num_filters)).astype("f4")
            for width in WIDTHS
        ),
        np.zeros(num_features, "f4"),
        rng.normal(0, 0.1, (num_features, len(languages))).astype("f4"),
        np.zeros(len(languages), "f4"),
    )
    data = lower_ascii(samples).values
    sample_lengths = samples.lengths
    optimizer = Adam([*model.kernels, model.thresholds, model.output, model.bias])
    for step in range(steps if len(languages) > 1 else 0):
        rows = rng.integers(len(samples), size=_BATCH_WINDOWS)
        # Truncate about half of the windows to mimic short texts at inference time.
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW, len(rows)), sample_lengths[rows]
        )
        starts = samples.offsets[rows] + rng.integers(
            sample_lengths[rows] - lengths + 1
        )
        optimizer.step(
            model.gradients(_extract_byte_windows(data, starts, lengths), labels[rows]),
            0.02 * (1 - step / steps),
        )
    return model


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 20_000,
    num_filters: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, with ``num_filters`` filters per width.

    Rows with a null language or no letters are skipped, and at most ``sample_size`` texts are used. Each of the
    ``steps`` trains on a batch of 128 windows. The executors sample windows from anywhere in each text, so only
    windows, not full texts, are collected to the driver.
    """
    valid_df = documents.where(F.col("text").rlike(_LETTER))
    labelled_df = valid_df.selectExpr(
        "binary(text) AS text", "lang AS label", "xxhash64(text) AS key"
    ).dropna()
    sample_df = balanced_sample(labelled_df, sample_size)
    text_length = F.length("text")
    num_windows = F.least(
        F.lit(math.ceil(steps * _BATCH_WINDOWS / max(sample_df.count(), 1))),
        text_length,
    )
    num_starts = F.greatest(text_length - WINDOW + 1, F.lit(1))

    def sample_window(index: Column) -> Column:
        return F.substring(
            "text",
            (F.pmod(F.xxhash64("key", index), num_starts) + 1).cast("int"),
            WINDOW,
        )

    # Deduplicate in two stages, salted first, so no task receives every copy of a text found in all partitions.
    salt = F.spark_partition_id() % math.isqrt(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    windows_df = labelled_df.join(F.broadcast(sample_df), ["label", "key"]).select(
        "label",
        "key",
        salt.alias("salt"),
        F.transform(F.sequence(F.lit(1), num_windows), sample_window).alias("windows"),
    )
    deduplicated_df = windows_df.dropDuplicates(
        ["label", "key", "salt"]
    ).dropDuplicates(["label", "key"])
    texts = deduplicated_df.toArrow().sort_by(
        [("key", "ascending"), ("label", "ascending")]
    )
    windows = texts["windows"].combine_chunks()
    names = texts["label"].take(windows.value_parent_indices()).to_pylist()
    return _train(RaggedArray.from_binary(windows.flatten()), names, num_filters, steps)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all rows if the model has no languages. Ties are
    broken alphabetically. Duplicate rows are preserved, and existing columns with these two names are overwritten.
    """

    def predict(texts: RaggedArray) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts) * (texts.lengths > 0)[:, None]
        names = pa.array([UNDETERMINED, *model.languages])
        return make_struct_array(
            lang_pred=names.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )

    valid_text = F.when(F.col("text").rlike(_LETTER), F.col("text"))
    prediction = make_text_udf(predict, "struct<lang_pred: string, score: double>")(
        valid_text
    )
    return with_struct_fields(documents, prediction, "lang_pred", "score")
