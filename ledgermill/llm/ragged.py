"""Variable-length rows stored as NumPy value and offset arrays, for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))

_LIMB_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """An array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> RaggedArray:
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_rows(
        cls, rows: Sequence[np.ndarray], dtype: np.dtype | str
    ) -> RaggedArray:
        """Build from a sequence of NumPy arrays, one per row."""
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of the given ragged arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def astype(self, dtype: np.dtype | str) -> RaggedArray:
        """Return the same rows with values cast to ``dtype``."""
        return RaggedArray(self.values.astype(dtype), self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[expand_spans(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def slices(self, size: int) -> Iterator[RaggedArray]:
        """Yield consecutive batches of whole rows with about ``size`` values each, or more if the last row is long."""
        start_rows = np.flatnonzero(mark_run_starts(self.offsets[:-1] // size)).tolist()
        for start, end in pairwise([*(start_rows or [0]), len(self)]):
            offsets = self.offsets[start : end + 1]
            yield RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def padded(self, width: int) -> np.ndarray:
        """Return the rows as a matrix, zero-padded to ``width``. No row may be longer than ``width``."""
        matrix = np.zeros((len(self), width), self.values.dtype)
        matrix[np.arange(width) < self.lengths[:, None]] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in UTF-8 texts."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def find_word_bounds(
    texts: RaggedArray, byte_class_table: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in UTF-8 texts. A word is a run of bytes with the same non-zero class."""
    byte_classes = translate(texts.values, byte_class_table)
    in_word = byte_classes > 0
    continues_run = np.zeros(len(byte_classes) + 1, bool)
    continues_run[1:-1] = byte_classes[1:] == byte_classes[:-1]
    continues_run[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_run[:-1]),
        np.flatnonzero(in_word & ~continues_run[1:]) + 1,
    )


def extract_marked_runs(
    texts: RaggedArray, mask: np.ndarray, min_bytes: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal byte runs selected by ``mask`` as an Arrow binary array, and each text's offset into it."""
    is_boundary = np.append(mark_run_starts(mask), True)
    is_boundary[texts.offsets] = True
    runs = RaggedArray(texts.values, np.flatnonzero(is_boundary))
    run_indices = np.flatnonzero(mask[runs.offsets[:-1]] & (runs.lengths >= min_bytes))
    return runs.to_binary().take(run_indices), np.searchsorted(
        runs.offsets[run_indices], texts.offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    limbs = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix64(limbs[starts] & _LIMB_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, counts)
    offsets = expand_spans(np.ones_like(counts), counts) << 3
    tail_limbs = (
        limbs[starts[span_indices] + offsets]
        & _LIMB_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(tail_limbs) + offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes
