"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than the space and the control
characters 0x09 to 0x0D; A to Z count as a to z.  Everything works on the
column's own byte buffer, so a batch of documents costs a few passes over its
bytes and no Python object per document or word.

The hash of a word is a polynomial over random byte values modulo 2**64,
taken as a difference of prefix sums and then mixed.  Equal words have equal
hashes on every machine; unequal words collide with a chance near 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_VALUES = _byte_values()
_UP = _powers(_BASE, 2 * _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * _BLOCK)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # word index where each text begins; one entry more than texts

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_words(column: pa.Array) -> Words:
    """Hash every word of every text of a string column."""
    data, offsets = text_buffer(column)
    starts, ends = word_bounds(data, offsets)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignored: np.ndarray | None = None) -> np.ndarray:
    """Hash ascending spans of bytes; the byte values marked in ``ignored`` count as not there."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):  # blocks of words that fit the power tables and the CPU cache
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        low, high = starts[at], ends[to - 1]
        up, down = _UP, _DOWN
        if high - low > len(_UP):  # one very long word
            up, down = _powers(_BASE, high - low), _DOWN
        begin, end = starts[at:to] - low, ends[at:to] - low
        values = _VALUES[data[low:high]]
        place = begin
        if ignored is None:
            values = values * up[:high - low]
        else:
            there = ~ignored[data[low:high]]
            before = np.cumsum(there) - there
            values = values * up[before] * there
            place = before[begin]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        out[at:to] = (sums[end] - sums[begin]) * down[place]
        at = to
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k:len(words) - size + 1 + k])
    return out
