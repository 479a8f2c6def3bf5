"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 32


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned integers.

    The layout is a header, the select directory, the unary-coded high bits and the low bits. The directory stores
    a 32-bit count of the set bits preceding each 256-bit block of the high bits.
    """
    values = values.astype(np.uint64)
    low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    lows = np.unpackbits(
        values.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    bit_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    num_blocks = int(bit_positions[-1]) // (8 * _BLOCK_BYTES) + 1
    highs = np.zeros(num_blocks * 8 * _BLOCK_BYTES, bool)
    highs[bit_positions] = True
    directory = np.searchsorted(
        bit_positions, np.arange(num_blocks) * 8 * _BLOCK_BYTES
    ).astype("<u4")
    sections = (
        directory,
        np.packbits(highs, bitorder="little"),
        np.packbits(lows, bitorder="little"),
    )
    return struct.pack(_HEADER_FORMAT, len(values), num_blocks, low_bits) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Random-access reader for the output of :func:`encode` that decodes only the requested values."""

    def __init__(self, data: bytes) -> None:
        self._count, num_blocks, self._low_bits = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        self._directory = np.frombuffer(data, "<u4", num_blocks, _HEADER_BYTES)
        payload = np.frombuffer(
            data, "u1", offset=_HEADER_BYTES + self._directory.nbytes
        )
        self._highs = payload[: num_blocks * _BLOCK_BYTES].reshape(num_blocks, -1)
        self._lows = payload[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks in the high bit vector."""
        blocks = np.searchsorted(self._directory, ranks, "right") - 1
        counts = np.unpackbits(self._highs[blocks], axis=1, bitorder="little").cumsum(
            axis=1, dtype="u2"
        )
        return blocks * 8 * _BLOCK_BYTES + (
            counts > (ranks - self._directory[blocks])[:, None]
        ).argmax(axis=1)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"There are only {self._count} numbers")
        shifts = np.arange(self._low_bits)
        bit_positions = indices[:, None] * self._low_bits + shifts
        lows = (
            (self._lows[bit_positions >> 3] >> (bit_positions & 7) & 1) << shifts
        ).sum(axis=1)
        return (self._select(indices) - indices).astype("u8") << np.uint64(
            self._low_bits
        ) | lows.astype("u8")
