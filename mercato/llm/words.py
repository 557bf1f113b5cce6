"""Vectorised access to the words of Arrow string columns.

Tasks read texts as Arrow arrays and work on their UTF-8 bytes with numpy, so no Python
object is made per text or word. A word is a run of bytes that a 256-entry table marks as
word bytes; its 64-bit hash comes from prefix sums of a polynomial over the bytes, which
also give the hash of any other byte range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Words are what white space (blank and 0x09 to 0x0D) separates.
NOT_WHITE_SPACE = ~_WHITE_SPACE
#: Words are runs of ASCII letters and of bytes of other characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_STEP = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of a number modulo 2**64, each the product of one of two short tables' entries.

    Workers keep the tables between tasks, so these stay small however long a text is.
    """

    def __init__(self, base: int):
        self.low = _powers(base, _STEP)
        self.step = pow(base, _STEP, 1 << 64)
        self.high = _powers(self.step, 1)

    def _grow(self, n: int) -> None:
        if len(self.high) * _STEP < n:
            self.high = _powers(self.step, 2 * (n // _STEP + 1))

    def first(self, n: int) -> np.ndarray:
        self._grow(n)
        return np.multiply.outer(self.high[:-(-n // _STEP)], self.low).ravel()[:n]

    def at(self, exponents: np.ndarray) -> np.ndarray:
        self._grow(int(exponents.max(initial=0)) + 1)
        return self.low[exponents & (_STEP - 1)] * self.high[exponents // _STEP]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


@dataclass
class TextSlice:
    """Some consecutive texts: their lower-cased (A-Z) bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _UP.first(len(self.data)), out=sums[1:])
        return sums

    def hash_ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes hash alike wherever they stand."""
        return mix((sums[end] - sums[start]) * _DOWN.at(start) + (end - start).astype(np.uint64))

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and for each text the number of words before it."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # a word never spans two texts
        begin = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        starts[begin] = inside[1:-1][begin]
        ends[begin[1:] - 1] = inside[1:-1][begin[1:] - 1]
        start = np.flatnonzero(starts)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow string array, in slices of bounded size; NULL is empty.

    Workers stay between stages, so memory that Arrow keeps from earlier batches is given back.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        lo, hi = offsets[first], offsets[last]
        yield TextSlice(first, _LOWER[data[lo:hi]], offsets[first:last + 1] - lo)
        first = last


def word_hashes(texts: TextSlice, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and for each text the number of words before it."""
    start, end, counts = texts.words(word_bytes)
    return texts.hash_ranges(texts.prefix_hashes(), start, end), counts
