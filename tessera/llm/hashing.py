"""Vectorised 64-bit hashes of words, k-word windows and byte strings.

A batch of texts is hashed as one byte buffer.  Prefix sums of
``value * base**position`` give the hash of any stretch by one subtraction
and one multiplication with the inverse power, so every word or window costs
a few array operations whatever its length.  Equal content has equal hashes
wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds memory.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept and grown by doubling."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, np.uint64)
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    v = values ^ (values >> np.uint64(31))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


class Stretches:
    """Hashes of stretches of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for arrays of starts and ends."""
        inverse = _powers_of(_INVERSE, len(self.sums))
        raw = (self.sums[end] - self.sums[start]) * inverse[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` values, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        inverse = _powers_of(_INVERSE, len(self.sums))
        return mix((self.sums[length:] - self.sums[:n]) * inverse[:n])


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text.

    Yields (rows, bytes, offsets): the texts of the rows as one UTF-8 byte
    array and the ``len(rows) + 1`` offsets of the texts in it.  A null text
    counts as empty.  One text longer than the limit is a chunk of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
               offsets[row:end + 1] - offsets[row])
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text: start bytes, end bytes, and first word of each text.

    A word is a maximal run of bytes other than space and 0x09-0x0D inside
    one text.  The third array has one more entry than there are texts.
    """
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    # A word ends where the next byte is white space or belongs to another text.
    after = inside.copy()
    after[offsets] = False
    ends = np.flatnonzero(np.concatenate([[False], inside[:-1]])[: len(data) + 1] & ~after)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    return Stretches(_BYTE_VALUES[data]).hash(starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for every byte, for hashing byte strings."""
    return _BYTE_VALUES[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:len(low) - span], low[span:])
        span *= 2
    return np.minimum(low[:n], low[width - span: width - span + n])
