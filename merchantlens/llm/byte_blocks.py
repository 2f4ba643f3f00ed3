"""Documents as flat byte arrays, so that numpy handles many texts in one call."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LETTERS = np.array([97 <= b <= 122 or 65 <= b <= 90 or b >= 128 for b in range(256)])
NOT_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_ODD_A = np.uint64(0x9E3779B97F4A7C15)
_ODD_B = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values, ends.astype(np.int64)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes each; a longer row stands alone."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def pieces(offsets: np.ndarray, overlap: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """``(first row, end row, first byte, end byte)`` of blocks to work on.

    A row much longer than a block comes in several pieces, each of which repeats the
    last ``overlap`` bytes of the one before, so memory does not grow with the row.
    """
    for first, end in blocks(offsets):
        low, high = int(offsets[first]), int(offsets[end])
        while high - low > 4 * BLOCK_BYTES:
            yield first, end, low, low + 2 * BLOCK_BYTES
            low += 2 * BLOCK_BYTES - overlap
        yield first, end, low, high


def row_bounds(offsets: np.ndarray, piece: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows of a piece begin and end, counted from the piece's first byte."""
    first, end, low, high = piece
    return np.maximum(offsets[first:end], low) - low, np.minimum(offsets[first + 1 : end + 1], high) - low


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _SHIFT)) * _ODD_A
    return values ^ (values >> np.uint64(32))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from every position; ``length`` is a power of two from 8 up.

    Hashes of twice the length come from two neighbours, so the cost is a few
    vector operations per doubling, whatever the length.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64)
    raw = np.ascontiguousarray(data)
    hashes = np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,)) * _ODD_A
    size = 8
    while size < length:
        hashes ^= hashes >> _SHIFT
        hashes = (hashes[:-size] * _ODD_B + hashes[size:]) * _ODD_A
        size *= 2
    hashes ^= hashes >> _SHIFT
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals up to U+00DE in lower case."""
    lowered = LOWER[data]
    capital = (lowered[1:] >= 0x80) & (lowered[1:] <= 0x9E) & (lowered[:-1] == 0xC3)
    lowered[1:][capital] += 0x20
    return lowered


class Tokens:
    """Runs of the bytes in ``members`` within the rows of a piece, with hashes of any part of them."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, members: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = members[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[begins] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | fresh[1:]
        self.begin = np.flatnonzero(first)
        last = inside[:-1] & (~inside[1:] | fresh[1:])
        self.end = np.flatnonzero(last) + 1
        self.row = np.searchsorted(ends, self.begin, side="right")
        power, self._inverse = _powers(len(data))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power)))

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of every token, or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.begin + length, self.end)
        return mix((self._sums[end] - self._sums[self.begin]) * self._inverse[self.begin])


@cache
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD_A)
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for factor in (base, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_table(1 << max(size, 1 << 12).bit_length())
    return power[:size], inverse
