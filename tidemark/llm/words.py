"""Words of Arrow text columns as integer codes, found in a few passes over the bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import utf8_parts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the byte values in any of the inclusive ``ranges``."""
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first : last + 1] = True
    return chosen


#: Digits, letters and every byte of a non-ASCII character.
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``chunk_bytes`` of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + chunk_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class CodedWords:
    """All words of some texts in order: ``codes`` into ``vocabulary`` (distinct words as bytes)."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray  # first byte of each word in ``data``
    bounds: np.ndarray  # number of words before each text, and of all
    data: np.ndarray  # bytes of all texts, A-Z lower-cased, a line feed after each text


def coded_words(texts: pa.Array, word_bytes: np.ndarray) -> CodedWords:
    """Runs of ``word_bytes`` in the lower-cased (A-Z only) texts; a null reads as empty.

    ``word_bytes`` flags the byte values that words consist of, line feeds not among them.
    """
    blank, line_feed = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), blank, line_feed)
    data, offsets = utf8_parts(ended)
    data = _LOWER[data]
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offset = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offset), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return CodedWords(coded.indices.to_numpy(), coded.dictionary, starts, np.searchsorted(starts, offsets), data)
