"""Vectorised helpers over Arrow text columns: UTF-8 buffers and 64-bit fingerprints.

Texts of an Arrow batch are read as one byte buffer with offsets, so that hashing words and
shingles takes a few NumPy passes over the bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, its inverse modulo 2**64, and the constants of a 64-bit finaliser (xor-shift, multiply, xor-shift).
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def utf8_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end and their ``n + 1`` offsets; a null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier (or its inverse), kept for the life of the worker."""
    if len(_POWERS[base]) < n:
        step = np.full(max(n, 2 * len(_POWERS[base])), base, np.uint64)
        step[0] = 1
        _POWERS[base] = np.cumprod(step, dtype=np.uint64)
    return _POWERS[base][:n]


class Fingerprints:
    """Fingerprints of any stretches of one byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * powers(len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit value per stretch; equal bytes give equal values."""
        return mix((self.sums[end] - self.sums[start]) * powers(len(self.sums), _INVERSE)[start])

    def every(self, length: int) -> np.ndarray:
        """The values of all stretches of ``length`` bytes."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * powers(len(self.sums), _INVERSE)[:count])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every white-space separated word of ``data`` (A-Z lower-cased) and its fingerprint."""
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = ends - starts
    at = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = _BYTE_CODE[_LOWER[data[inside]]] * powers(int(lengths.max()))[at]
    return starts, mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_sets(column: pa.Array, width: int, chunk_bytes: int = 2 << 20) -> Iterator[np.ndarray]:
    """Sorted distinct fingerprints of each text's ``width``-word shingles, text by text.

    A text with fewer words has its whole word sequence as its one shingle; a text without words
    has none. Short texts are hashed together, about ``chunk_bytes`` at a time.
    """
    data, offsets = utf8_parts(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        # a separator between texts keeps the last word of one apart from the first of the next
        lengths = np.diff(offsets[first : last + 1])
        part = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
        bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
        keep = np.ones(len(part), bool)
        keep[bounds[1:] - 1] = False
        part[keep] = data[offsets[first] : offsets[last]]
        starts, codes = word_codes(part)
        words = np.searchsorted(starts, bounds)
        rolled = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
        for k in range(width):
            rolled += codes[k : k + len(rolled)] * powers(width + 1)[k + 1]
        rolled = mix(rolled)
        for a, b in zip(words[:-1].tolist(), words[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:  # the whole sequence, told apart from longer shingles by its length
                yield mix(np.sum(codes[a:b] * powers(width + 1)[1 : b - a + 1], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
        first = last


def rows_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of a partition sorted by ``key``, one list per value."""
    held, at = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if held and row[key] != at:
                yield at, held
                held = []
            at = row[key]
            held.append(row)
    if held:
        yield at, held
