"""Words of whole texts as numpy arrays, for the operators that work on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so splitting bytes
equals splitting characters. Each word gets a 64-bit hash; equal words have
equal hashes in every process, whatever batch they come in.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
NO_SHINGLES = np.zeros(0, np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of some texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` reproducible 64-bit numbers that look random."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 32)) * np.uint64(_BASE))


_BYTE_CODES = stream(1, 256)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept and grown per process."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(1 << max(12, (n - 1).bit_length()), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def byte_slices(texts: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``limit`` bytes: first row, offsets, bytes.

    Nulls count as empty texts. A text longer than the limit makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, ends[row:stop + 1] - ends[row], data[ends[row]:ends[stop]]
        row = stop


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word, and each text's bounds among the words."""
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    after = np.empty(len(data), bool)
    if len(data):
        before[0], before[1:] = True, ~inside[:-1]
        after[-1], after[:-1] = True, ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Hash every word of a slice; ``lower`` folds A to Z only."""
    starts, ends, bounds = word_edges(data, offsets)
    return Words(bounds, hash_ranges(data, starts, ends, lower))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of the byte strings between ``starts`` and ``ends``."""
    codes = _BYTE_CODES[_LOWER if lower else _SAME]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=total[1:])
    shift = _power_table(_INVERSE, len(data) + 1)
    return mix((total[ends] - total[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_runs(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word, across the whole slice.

    Runs that cross into the next text are meaningless; callers leave out the
    last ``size - 1`` words of every text.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = _run_weights(size)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words.hashes[i:n + i] * weights[i]
    return mix(total)


@functools.cache
def _run_weights(size: int) -> np.ndarray:
    return stream(2, size) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct runs of ``size`` words of each text, sorted.

    A text with fewer words is one run of all its words; one without words has none.
    """
    runs = word_runs(words, size)
    bounds = words.bounds.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        if stop - start >= size:
            own = np.sort(runs[start:stop - size + 1])
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            yield own[fresh]
        elif stop > start:
            few = words.hashes[start:stop]
            yield mix((few * _run_weights(stop - start)).sum(keepdims=True) + np.uint64(stop - start))
        else:
            yield NO_SHINGLES



def runs_at(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
