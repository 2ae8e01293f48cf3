"""Stretches of words that repeat with a short period, found exactly and collapsed.

Broken pages and stuck generators say the same words over and over. A *run* is a stretch of
words in which words ``period`` apart are the same, for the smallest such period, that no word
next to it would extend. Only runs that say their period at least four times count.

Runs are sought at scales 1, 2, 4 and so on. A run with a period from ``size`` to
``2 * size - 1`` holds a whole block of ``size`` words that occurs again one period later.
Where it does is found for all distances at once: the sum of squared differences between a
block and each place in the words that follow is a convolution, computed exactly in integers
modulo a prime by number-theoretic transforms, and it is zero where the block recurs. Each
distance found seeds a run, which is then extended in both directions by comparing hashes of
ever shorter stretches.

Two facts keep the work small and lose nothing. Every word of such a block occurs again within
``2 * size - 1`` words, so other blocks aren't transformed. And what lies within a run of a
smaller period can't have a larger one as its smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.words import RunHashes, Words, word_blocks

#: A run says its period at least so many times, and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

_PRIME, _GENERATOR = 998_244_353, 3  # 2^23 divides the prime less one
_TRANSFORMED = 1 << 19  # numbers that are transformed together

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _residue(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(_PRIME) * np.uint64(_PRIME)


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, whose length is a power of two.

    Forwards the results come in bit-reversed order; backwards takes them in that order.
    """
    count, size = rows.shape
    widths = [size >> i for i in range(1, size.bit_length())]
    for half in reversed(widths) if inverse else widths:
        root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
        powers = np.ones(1, np.uint64)
        while len(powers) < half:
            step = pow(root, len(powers), _PRIME)
            powers = np.concatenate([powers, _residue(powers * np.uint64(step))])
        if inverse:
            powers[1:] = _PRIME - powers[1:][::-1]  # the power of -k is that of size - k
        parts = rows.reshape(count, -1, 2, half)
        one, other = parts[:, :, 0], parts[:, :, 1]
        if inverse:
            other = _residue(other * powers)
            rows = np.stack([_residue(one + other), _residue(one + np.uint64(_PRIME) - other)], 2)
        else:
            rows = np.stack([_residue(one + other), _residue((one + np.uint64(_PRIME) - other) * powers)], 2)
        rows = rows.reshape(count, size)
    return _residue(rows * np.uint64(pow(size, -1, _PRIME))) if inverse else rows


def recurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again ``size`` to ``2 * size - 1`` codes later.

    ``codes`` are below the prime and ``starts`` the first code of each block. Returns the
    index of a block and a distance for each place without a mismatch.
    """
    padded = np.concatenate([codes, np.zeros(3 * size, np.uint64)])
    squares = np.concatenate([[np.uint64(0)], np.cumsum(_residue(padded * padded), dtype=np.uint64)])
    blocks, distances = [], []
    for at in range(0, len(starts), max(1, _TRANSFORMED // (4 * size))):
        first = starts[at: at + max(1, _TRANSFORMED // (4 * size))]
        block, after = np.zeros((2, len(first), 4 * size), np.uint64)
        block[:, :size] = padded[first[:, None] + np.arange(size - 1, -1, -1)]
        after[:, : 2 * size - 1] = padded[first[:, None] + np.arange(size, 3 * size - 1)]
        products = _transform(_residue(_transform(block) * _transform(after)), inverse=True)[:, size - 1: 2 * size - 1]
        place = first[:, None] + np.arange(size, 2 * size)
        alike = (squares[first + size] - squares[first])[:, None] + squares[place + size] - squares[place]
        which, shift = np.nonzero(_residue(alike) == _residue(2 * products))
        blocks.append(which + at)
        distances.append(shift + size)
    return np.concatenate([[], *blocks]).astype(np.int64), np.concatenate([[], *distances]).astype(np.int64)


def _in_common(hashes: RunHashes, one: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``one`` and ``other`` on (``step`` 1) or backwards (-1)."""
    same, bit = np.zeros_like(one), 1 << int(room.max(initial=0)).bit_length()
    while bit:
        far = np.flatnonzero(same + bit <= room)
        a, b = one[far] + step * same[far], other[far] + step * same[far]
        if step < 0:
            a, b = a - bit + 1, b - bit + 1
        same[far] += bit * (hashes.of(a, a + bit) == hashes.of(b, b + bit))
        bit >>= 1
    return same


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs in a block of texts, by start and then period."""
    total = len(words.hashes)
    row_start = np.repeat(words.first[:-1], words.counts())
    row_end = np.repeat(words.first[1:], words.counts())
    if not total:
        return (np.zeros(0, np.int64),) * 3
    _, codes = np.unique(words.hashes, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    gap = np.full(total, total, np.int64)  # words until the same one comes again in its text
    again = (codes[order[1:]] == codes[order[:-1]]) & (row_start[order[1:]] == row_start[order[:-1]])
    gap[order[:-1][again]] = np.diff(order)[again]
    codes = codes.astype(np.uint64) + np.uint64(1)

    hashes = RunHashes(words.hashes)
    found: list[np.ndarray] = []
    covered = np.zeros(total, np.int64)  # the furthest end of a run that starts here or before
    size, widest, longest = 1, gap, int(words.counts().max())
    while LEAST_REPEATS * size <= longest:
        starts = np.arange(len(widest)) * size
        reach = starts + 3 * size - 1
        starts = starts[(widest < 2 * size) & (covered[starts] < reach)]
        which, period = recurrences(codes, starts, size)
        at = starts[which]
        new = (at + period + size <= row_end[at]) & (covered[at] < at + period + size)
        at, period = at[new], period[new]
        before = _in_common(hashes, at - 1, at + period - 1, at - row_start[at], -1)
        after = _in_common(hashes, at, at + period, row_end[at] - at - period, 1)
        run = np.unique(np.stack([at - before, at + after + period, period]), axis=1)
        length = run[1] - run[0]
        run = run[:, (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * run[2])) & (covered[run[0]] < run[1])]
        found.append(run)
        np.maximum.at(covered, run[0], run[1])
        covered = np.maximum.accumulate(covered)
        size *= 2
        whole = len(widest) // 2 * 2
        widest = np.maximum(widest[:whole:2], widest[1:whole:2])
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch["text"]):
            start, end, period = find_runs(words)
            cut = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cut, start + period, 1)
            np.add.at(cut, end, -1)
            kept = np.cumsum(cut[:-1]) == 0
            # Copy the bytes of the words that stay, each with one byte behind it for a space.
            sizes = (words.ends - words.starts)[kept] + 1
            ends = np.cumsum(sizes)
            source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - ends + sizes, sizes)
            text = words.data[np.minimum(source, len(words.data) - 1)]
            text[ends - 1] = 0x20
            text = text.tobytes()
            left = np.searchsorted(np.flatnonzero(kept), words.first)
            edge = np.concatenate([[0], ends])[left].tolist()
            texts = [text[a: max(a, b - 1)].decode() for a, b in zip(edge, edge[1:])]
            of_row = np.searchsorted(start, words.first).astype(np.int32)
            first = np.repeat(words.first[:-1], np.diff(of_row))
            runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            ids = batch["doc_id"].slice(words.rows.start, len(words.rows))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(pa.array(of_row), runs), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of every text, and the text that says each once.

    A run has the number of its first word from 0, its length in words and its period. Words
    are separated by spaces and the control characters 0x09 to 0x0D. A word is left out of
    ``collapsed`` if any run contains it after that run's first period; the others are joined
    by one space.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows are treated
    row by row, an empty table gives an empty result, and further columns are left out. A text
    is handled as a whole, in memory of about 60 times its bytes.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {RUNS}, collapsed string"
    )


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often; of equals the first, then the one with the smaller period."""

    def stronger(one: Column, other: Column) -> Column:
        return one["length"] * other["period"] > other["length"] * one["period"]

    return F.aggregate(runs, runs[0], lambda best, run: F.when(stronger(run, best), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every text, its strongest run, and digests of runs and collapsed text.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.
    ``exponent_milli`` says how often the run repeats its period, in thousandths rounded down;
    it and the run are null for a text without runs. See :func:`collapse_runs` for odd rows.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("best")
    return collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, strongest_run(F.col("runs")))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
