"""Vectorised access to the texts of Arrow batches: bytes, words and their hashes.

Operators that look at every word of a corpus read the UTF-8 buffer of a
batch as one numpy array, so that the cost of a word is a few array passes
and not a Python call. Words are runs of bytes other than space, tab, newline,
vertical tab, form feed and carriage return; A-Z is lower-cased on request and
no other letter. A null text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once. A longer text is handled alone, so memory
#: follows the longest text and not the size of the batch.
SLICE_BYTES = 250_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the usual slice size."""
    if n <= SLICE_BYTES + 1:
        return _powers(base, SLICE_BYTES + 1)[:n]
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and the offsets of its texts in them."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, at - at[0]


def give_back_memory() -> None:
    """Return this worker's freed memory to the system.

    Spark keeps Python workers for later tasks. Call this at the end of a task
    with large arrays, or what it has freed still counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes, or of one longer text.

    After the last one, what the task has freed goes back to the system.
    """
    for batch in batches:
        _, at = text_buffers(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    give_back_memory()


class Pieces:
    """Byte ranges (words or lines) of the texts of one slice, with hashes on demand."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        #: Text i owns the pieces first[i]:first[i + 1].
        self.first = np.searchsorted(starts, texts) if len(texts) > 1 else np.zeros(1, np.int64)
        if len(texts) > 1:
            self.first[-1] = len(starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each piece's bytes: a polynomial over random byte values, then mixed."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, max(n, 1))[:n], out=total[1:])
        value = (total[self.ends] - total[self.starts]) * powers(_INVERSE, n + 1)[self.starts]
        return mix(value + (self.ends - self.starts).astype(np.uint64))

    def owners(self) -> np.ndarray:
        """The number of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array, lower: bool = True, word_bytes: np.ndarray = ~SPACE) -> Pieces:
    """The words of each text: runs of the bytes that ``word_bytes`` marks."""
    data, at = text_buffers(column)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return Pieces(data, np.flatnonzero(begins), np.flatnonzero(ends) + 1, at)


def shingles(words_hashed: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by the run's first word."""
    n = len(words_hashed) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = mix(out + words_hashed[j:j + n])
    return out
