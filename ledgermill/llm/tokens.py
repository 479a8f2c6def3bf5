"""Tokenize full texts, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgermill.llm.ragged import RaggedArray, lengths_to_offsets, translate
from ledgermill.llm.tasks import cache_per_worker

ENCODE_BYTES = 4 << 20

_WORDS_PER_BATCH = 1 << 16
_LETTER, _SIGN, _SPACE, _CONTROL, _WIDE, _UNSURE = range(6)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's a Test, isn't it?  Naïve café:\n\n12 000 x² \t привет мир. A<|endoftext|>b é ΟΔΟΣ "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, caching up to ``capacity`` bytes of words. Eviction does not affect results."""

    def __init__(
        self,
        encode_words: Callable[[RaggedArray], RaggedArray],
        dtype: np.dtype,
        capacity: int = 16 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray.from_rows([], dtype)

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        cache_rows = np.full(len(words), -1)
        cache_rows[positions[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        new_ids = map(
            self._encode_words, RaggedArray.from_binary(uncached_words).slices(1 << 16)
        )
        self._ids = RaggedArray.stack(
            [self._ids, *(ids.astype(self._ids.values.dtype) for ids in new_ids)]
        )
        ids = self._ids.take(cache_rows)
        if self._words.nbytes > self._capacity:
            self._words, self._ids = words, ids
        return ids

    def encode(self, texts: RaggedArray, is_boundary: np.ndarray) -> RaggedArray:
        """Return the token ids of each text. ``is_boundary`` flags the word boundaries between adjacent bytes."""
        offset_mask = np.zeros(len(texts.values) + 1, bool)
        offset_mask[1:-1] = is_boundary
        offset_mask[texts.offsets] = True
        word_offsets = np.flatnonzero(offset_mask)
        dict_encoded = pc.dictionary_encode(
            RaggedArray(texts.values, word_offsets).to_binary()
        )
        ids = self._ids_of(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy().astype(np.intp)
        words = RaggedArray.stack(
            [
                ids.take(chunk)
                for chunk in np.array_split(codes, 1 + len(codes) // _WORDS_PER_BATCH)
            ]
        )
        return RaggedArray(
            words.values, words.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )


def _classify_byte(code: int) -> int:
    if code > 0x7F:
        return _WIDE if code >= 0xC0 and code not in _SPACE_LEAD_BYTES else _UNSURE
    if chr(code) in string.ascii_letters:
        return _LETTER
    return _SPACE if code == 0x20 else _SIGN if chr(code).isprintable() else _CONTROL


def _is_word_boundary(prev_kind: int, next_kind: int) -> bool:
    return (
        prev_kind == _LETTER
        and next_kind in (_SIGN, _SPACE, _CONTROL)
        or prev_kind == _SIGN
        and next_kind == _SPACE
    )


_BYTE_KINDS = bytes(map(_classify_byte, range(256)))
_WORD_BOUNDARY_TABLE = bytes(
    _is_word_boundary(*divmod(pair, 16)) for pair in range(256)
)


def _find_word_boundaries(
    data: np.ndarray, added_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return a mask of the positions where common BPE split patterns end a word regardless of context.

    Boundaries fall between an ASCII letter and an ASCII non-letter, and before a space with a non-whitespace
    neighbour. ``added_tokens`` are never split and stay attached to the preceding space, because the tokenizer
    splits the text before an added token as if the input ended there.
    """
    kinds = translate(data, _BYTE_KINDS)
    is_boundary = (
        translate(kinds[:-1] * np.uint8(16) + kinds[1:], _WORD_BOUNDARY_TABLE) > 0
    )
    is_boundary[:-1] |= (kinds[1:-1] == _SPACE) & (
        (kinds[2:] <= _SIGN) | (kinds[2:] == _WIDE)
    )
    text = data.tobytes()
    for token in added_tokens:
        start = text.find(token)
        while start >= 0:
            is_boundary[max(start - 2, 0) : start + len(token)] = False
            start = text.find(token, start + 1)
    return is_boundary


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer. Special tokens are not added, but any present in the text map to their ids.

    Falls back to encoding full texts if a probe text shows that the tokenizer merges across word boundaries, or if
    its added tokens match more than their literal content.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._memo = CachedWordEncoder(self._encode_each, self.dtype)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_normalizer = self._tokenizer.normalizer is not None
        self._names = [token.content.encode() for token in added_tokens]
        matches_inexactly = any(
            token.lstrip or token.rstrip or token.normalized and has_normalizer
            for token in added_tokens
        )
        probe = RaggedArray.from_binary(pa.array([_PROBE_TEXT]))
        per_word_ids = self._memo.encode(
            probe, _find_word_boundaries(probe.values, self._names)
        )
        self.by_words = not matches_inexactly and np.array_equal(
            per_word_ids.values, self._encode_each(probe).values
        )

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        strings = [
            text.decode(errors="replace")
            for text in texts.to_binary().to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            lengths_to_offsets(list(map(len, ids))),
        )

    def encode(self, texts: RaggedArray, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self.by_words:
            ids = self._memo.encode(
                texts, _find_word_boundaries(texts.values, self._names)
            )
        else:
            ids = self._encode_each(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def encode_documents(
        self,
        batches: Iterable[pa.RecordBatch],
        end_id: int,
        slice_bytes: int = ENCODE_BYTES,
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield the ``doc_id`` and tokenized ``text`` of documents, in chunks of about ``slice_bytes`` of text."""
        for batch in filter(len, batches):
            row_offset = 0
            for texts in RaggedArray.from_binary(batch["text"]).slices(slice_bytes):
                # Copy the ids, because a slice would keep the batch's texts in memory.
                yield batch["doc_id"].take(
                    row_offset + np.arange(len(texts))
                ), self.encode(texts, end_id)
                row_offset += len(texts)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return an encoder getter for tasks. The driver broadcasts the tokenizer file, so executors need no local copy."""
    return cache_per_worker(spark, TextEncoder, Path(path).read_bytes())
