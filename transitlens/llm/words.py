"""Words of whole texts as 64-bit hashes, computed for a block of texts at a time.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D.
The operators that compare passages, count words or look words up work on hashes of
words; this module makes them from Arrow string columns without a Python object per
word.

The hash of a byte run is a polynomial in 2^64 arithmetic over random byte values,
read off prefix sums, so that the hash of any run of bytes (or of any run of words)
costs the same whatever its length. A final mixing step spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; the arrays for a block take about 40 times as much.
BLOCK_BYTES = 1 << 20
#: Texts handled at a time, since some results take a few kilobytes a text, however short it is.
BLOCK_ROWS = 2048

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words, by byte value.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits, for words without their punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


class _Powers:
    """Powers of the base and of its inverse, kept as long as the longest use so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.cumprod(s, dtype=np.uint64) for s in steps)
        return cls.up[:n], cls.down[:n]


class RunHashes:
    """Hashes of runs of ``values``, each from two prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _Powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[s:e]`` for every pair of ``starts`` and ``ends``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for every pair of ``starts`` and ``ends``."""
    return RunHashes(values).of(starts, ends)


def distinct(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of row and term, sorted."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    return rows[new], terms[new]


class Words:
    """The words of a block of texts.

    ``rows`` is the range of the block's rows in its column, ``first`` has the index of
    each row's first word plus the total at the end, ``hashes`` a hash per word,
    ``starts`` and ``ends`` the bytes of each word in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: range, lower: bool, separators: np.ndarray):
        self.data, self.rows = data, rows
        self.offsets = offsets
        word = ~separators[data]
        before = np.ones(len(data) + 1, bool)
        before[1:] = ~word
        before[offsets] = True  # a text starts anew, whatever ends the one before
        self.starts = np.flatnonzero(word & before[:-1])
        self.ends = np.flatnonzero(word & before[1:] | word & np.append(~word[1:], True)) + 1
        self.values = _byte_values(lower)[data]
        self.hashes = run_hashes(self.values, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        """Row of each word, counted from the block's first row."""
        return np.repeat(np.arange(len(self.rows)), self.counts())

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words within a row, and the run's first word."""
        first_word = np.arange(len(self.hashes))
        room = np.repeat(self.first[1:], self.counts()) - first_word
        at = first_word[room >= size]
        return run_hashes(self.hashes, at, at + size), at


def word_blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False, separators: np.ndarray = SPACES) -> Iterator[Words]:
    """The words of a string column, in blocks of about ``BLOCK_BYTES`` and at most ``BLOCK_ROWS`` texts.

    A null counts as an empty text. With ``lower``, A to Z hash as a to z. ``separators``
    says of each byte value whether it ends a word.
    """
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, where, what = chunk.buffers()
        ends = np.frombuffer(where, np.int64)[chunk.offset: chunk.offset + len(chunk) + 1]
        data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
            stop = min(stop, row + BLOCK_ROWS)
            yield Words(data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row], range(at + row, at + stop), lower, separators)
            row = stop
        at += len(chunk)
