"""Fingerprints of texts that show how much two versions of a document have in common.

A text is cut into short passages, and the digests of its distinct passages go into an
invertible Bloom lookup table: every digest is added to three cells, each of which keeps
a count, a sum of digests and a sum of their checksums. Subtracting the table of one text
from that of another cancels all passages they share. What is left can be peeled: a cell
that holds a single digest gives it away, and removing it from its other cells uncovers
more. If the cells are too few for the differences, peeling stops early, and both texts
are sketched again with four times as many.

The digests read this way are the passages that only one of the texts has. A stored
fingerprint holds a small table of this kind and a sample of the digests: the least hash in
each of a fixed number of bins. Two fingerprints give the likeness of their texts on their
own: exactly where few passages differ, since those can be peeled from the tables, and
otherwise as the share of bins that agree. Tables of many documents are laid end to end, so
that each step of peeling serves all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.words import mix

#: A passage ends behind a line feed or the punctuation of a clause, or after 48 characters.
_PASSAGE = re.compile(r"[^\n.,;:!?]{1,48}[\n.,;:!?]*|[\n.,;:!?]+")
#: Cells of the table that a fingerprint holds; a multiple of three.
CELLS = 12
#: Bins of the sample that a fingerprint holds.
BINS = 256
#: Characters of the documents that are compared together.
_TOGETHER_CHARS = 1 << 20
_SEEDS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)
_CHECK = np.uint64(0x27D4EB2F165667C5)
_SAMPLE = np.uint64(0x85EBCA77C2B2AE63)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def passage_digests(text: str) -> np.ndarray:
    """64-bit digests of the distinct passages of ``text``."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(p) for p in set(_PASSAGE.findall(text))], np.uint64)


class LookupTables:
    """One invertible Bloom lookup table of ``cells`` cells for each of ``tables`` owners.

    Sums wrap around at 2^64, so that subtracting a digest undoes adding it.
    """

    def __init__(self, tables: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(tables * cells, np.int64)
        self.sums = np.zeros(tables * cells, np.uint64)
        self.checks = np.zeros(tables * cells, np.uint64)

    def add(self, owners: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        """Add each digest ``times`` (1 or -1) to three cells of its owner's table."""
        third = self.cells // 3
        places = (mix(digests ^ _SEEDS) % np.uint64(third)).astype(np.int64)
        places += np.arange(3)[:, None] * third + owners * self.cells
        factor = times.astype(np.uint64)
        for cells, values in (
            (self.counts, times), (self.sums, digests * factor), (self.checks, mix(digests ^ _CHECK) * factor)
        ):
            for at in places:
                np.add.at(cells, at, values)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be read: the owner of each, the digest, and how often
        it was added (1 or -1); and for each owner whether nothing is left in its table."""
        owners = len(self.counts) // self.cells
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        single = np.flatnonzero(np.abs(self.counts) == 1)
        while len(single):
            times = self.counts[single]
            factor = times.astype(np.uint64)
            digests = self.sums[single] * factor
            pure = self.checks[single] * factor == mix(digests ^ _CHECK)
            owner, digests, times = single[pure] // self.cells, digests[pure], times[pure]
            order = np.lexsort((digests, owner))  # a digest can be alone in several cells
            owner, digests, times = owner[order], digests[order], times[order]
            new = np.ones(len(owner), bool)
            new[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
            owner, digests, times = owner[new], digests[new], times[new]
            if not len(owner):
                break
            found.append((owner, digests, times))
            self.add(owner, digests, -times)
            touched = np.zeros(owners, bool)
            touched[owner] = True
            single = np.flatnonzero((np.abs(self.counts) == 1) & np.repeat(touched, self.cells))
        left = (self.counts != 0) | (self.sums != 0) | (self.checks != 0)
        return *(np.concatenate(part) for part in zip(*found)), ~left.reshape(owners, self.cells).any(1)


def _flat(digests: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate([*digests, np.zeros(0, np.uint64)])


def _samples(owners: np.ndarray, digests: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` owners, the least hash in each bin as a byte from 1; 0 if the bin is empty."""
    hashes = mix(digests ^ _SAMPLE)
    least = np.full(count * BINS, _EMPTY)
    np.minimum.at(least, owners * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    return np.where(least == _EMPTY, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(count, BINS)


def fingerprints(digests: Sequence[np.ndarray]) -> list[str]:
    """The lookup table and the sample of each set of digests, as hexadecimal digits."""
    tables = LookupTables(len(digests), CELLS)
    owners, values = _flat(digests)
    tables.add(owners, values, np.ones(len(values), np.int64))
    parts = np.stack([tables.counts.astype(np.uint64), tables.sums, tables.checks]).reshape(3, -1, CELLS).swapaxes(0, 1)
    samples = _samples(owners, values, len(digests))
    return [part.astype(">u8").tobytes().hex() + sample.tobytes().hex() for part, sample in zip(parts, samples)]


def _read(prints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tables (counts, sums and checks of all cells) and samples of fingerprints."""
    data = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), 24 * CELLS + BINS)
    tables = np.ascontiguousarray(data[:, : 24 * CELLS]).view(">u8").astype(np.uint64)
    return tables.reshape(-1, 3, CELLS).swapaxes(0, 1).reshape(3, -1), data[:, 24 * CELLS:]


def _subtract(left: np.ndarray, right: np.ndarray) -> LookupTables:
    tables = LookupTables(left.shape[1] // CELLS, CELLS)
    counts, tables.sums, tables.checks = left - right
    tables.counts = counts.view(np.int64)
    return tables


def compare_fingerprints(one: str, other: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests that only the text of ``one`` has, and those that only the other has.

    None if more passages differ than can be read from the cells of a fingerprint.
    """
    _, digests, times, whole = _subtract(_read([one])[0], _read([other])[0]).peel()
    return (np.sort(digests[times == 1]), np.sort(digests[times == -1])) if whole[0] else None


def likenesses(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Share of their passages that the texts of the fingerprints ``left[i]`` and ``right[i]`` have in common.

    Exact if the tables can be peeled, and 1 for two texts without passages. Otherwise it is
    estimated from the samples, with a standard error of at most about 0.03.
    """
    if not len(left):
        return np.zeros(0)
    (tables, samples), (other_tables, other_samples) = _read(left), _read(right)
    owner, _, _, whole = _subtract(tables, other_tables).peel()
    apart = np.bincount(owner, minlength=len(left))
    total = (tables[0] + other_tables[0]).reshape(-1, CELLS).sum(1).astype(np.int64) // 3
    exact = np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)
    either, both = ((samples > 0) | (other_samples > 0)).sum(1), ((samples > 0) & (other_samples > 0)).sum(1)
    same = ((samples == other_samples) & (samples > 0)).sum(1)
    # Two different digests have the same byte once in 255 times.
    estimate = (same - both / 255) / (np.maximum(either, 1) * 254 / 255)
    return np.where(whole, exact, np.clip(estimate, 0, 1))


def differences(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each ``i``, the digests that only ``left[i]`` has, and those that only ``right[i]`` has."""
    only_left, only_right = ([np.zeros(0, np.uint64)] * len(left) for _ in range(2))
    open_pairs, cells = np.arange(len(left)), CELLS
    while len(open_pairs):
        # As many cells as one side has more digests than the other are needed in any case.
        tried = np.array([abs(len(left[i]) - len(right[i])) <= cells for i in open_pairs])
        pairs = open_pairs[tried]
        tables = LookupTables(len(pairs), cells)
        for side, times in ((left, 1), (right, -1)):
            owners, values = _flat([side[i] for i in pairs])
            tables.add(owners, values, np.full(len(values), times))
        owner, digests, times, whole = tables.peel()
        order = np.lexsort((digests, owner))
        owner, digests, times = owner[order], digests[order], times[order]
        for only, sign in ((only_left, 1), (only_right, -1)):
            ends = np.searchsorted(owner[times == sign], np.arange(len(pairs) + 1))
            values = digests[times == sign]
            for i, start, end in zip(pairs, ends, ends[1:]):
                only[i] = values[start:end]
        open_pairs = np.concatenate([open_pairs[~tried], pairs[~whole]])
        cells *= 4
    return only_left, only_right


class _Document(NamedTuple):
    doc_id: int | None
    text: str
    digests: np.ndarray


def _compare(documents: list[_Document], following: list[_Document], id_type: pa.DataType) -> pa.RecordBatch:
    """One row for each document and the one that follows it."""
    edited = []
    for here, after in zip(documents, following):
        cut = len(here.text) // 4
        edited.append(here.text[: len(here.text) - cut] + after.text[:cut])
    own, changed = [d.digests for d in documents], [passage_digests(text) for text in edited]
    removed, added = differences(own, changed)
    prints, edited_prints = fingerprints(own), fingerprints(changed)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([d.doc_id for d in documents], id_type),
            pa.array([len(d.text) for d in documents], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            pa.array(prints),
            pa.array(edited_prints),
            *(pa.array([d.view(np.int64) for d in side], pa.list_(pa.int64())) for side in (removed, added)),
            pa.array(likenesses(prints, edited_prints)),
            pa.array(likenesses(prints, fingerprints([d.digests for d in following]))),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "removed", "added", "near_edited", "near_next"],
    )


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next row of its block; closing rows only follow others."""
    documents, following, size, last = [], [], 0, None
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, closing, text in zip(batch["doc_id"].to_pylist(), batch["closing"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            here = _Document(doc_id, text, passage_digests(text))
            if last:
                documents.append(last)
                following.append(here)
                size += len(last.text)
            last = None if closing else here
            if size >= _TOGETHER_CHARS:
                yield _compare(documents, following, id_type)
                documents, following, size = [], [], 0
    if documents:
        yield _compare(documents, following, id_type)


def _block_of(bounds: list[int]):
    """Column function: how many of ``bounds`` an id is at or above; 0 for a null id."""

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        places = np.zeros(len(ids), np.int32)
        places[known] = np.searchsorted(np.array(bounds, np.int64), ids[known].astype("int64"), "right")
        return pd.Series(places)

    return block


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, removed, added, near_edited, near_next``.

    The edited text of a document has its last quarter (rounded down to whole characters)
    replaced by as many characters from the start of the next document, or all it has.
    Next is by ascending ``doc_id`` (an integer), null ids first, rows with the same id in
    the order of a hash of their texts, and after the last comes the first. ``removed`` and
    ``added`` are the digests of the passages that only the document or only its edited text
    has, as signed integers. ``near_edited``
    and ``near_next`` say which share of its passages a document has in common with its
    edited text and with the next document, as :func:`likenesses` finds it from the fingerprints.

    Every row of ``docs`` gives one row; a null text counts as empty, and a single document
    is its own next. An empty table gives an empty result; further columns are left out.

    Documents are cut into blocks of neighbouring ids, one for each shuffle partition. The
    first document of a block also closes the block before it, so that texts move once and
    no task needs the rows of another.
    """
    spark = docs.sparkSession
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / wanted for i in range(1, wanted)]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 100 * wanted)).first()[0] if steps else None
    block_of = _block_of(sorted(set(bounds or [])))
    rows = docs.select(
        "doc_id", "text", block_of("doc_id").alias("block"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")
    )
    first = rows.groupBy("block").agg(F.min(F.struct("doc_id", "tie")).alias("first")).orderBy("block").collect()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    closes = spark.createDataFrame(
        [(r.block, r.first, first[i - 1].block) for i, r in enumerate(first)],
        f"block int, first struct<doc_id:{id_type},tie:long>, before int",
    )

    def place(block: str, closing: bool) -> Column:
        return F.struct(F.col(block).alias("block"), F.lit(closing).alias("closing"))

    is_first = F.struct("doc_id", "tie").eqNullSafe(F.col("first"))
    placed = rows.join(F.broadcast(closes), "block").select(
        "doc_id", "text", "tie",
        F.explode(F.when(is_first, F.array(place("block", False), place("before", True))).otherwise(F.array(place("block", False)))).alias("place"),
    ).select("doc_id", "text", "tie", "place.*")
    in_order = placed.repartitionById(wanted, F.col("block")).sortWithinPartitions("block", "closing", "doc_id", "tie")
    schema = (
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "removed array<long>, added array<long>, near_edited double, near_next double"
    )
    return in_order.select("doc_id", "closing", "text").mapInArrow(_compare_in_order, schema)
