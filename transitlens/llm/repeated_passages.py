"""Remove passages that an earlier document already has.

A passage is a window of consecutive words. A word goes if some window over it also starts
in a document with a smaller id, so the first occurrence of every passage stays.

All windows of a corpus are as many as its words, far too many to group. Each window is
therefore assigned the least hash among its shorter runs of words, its anchor. Equal windows
have equal anchors, and neighbouring windows mostly share one, so there are about 16 times
fewer anchors than windows. Only windows whose anchor occurs in several documents can repeat;
their hashes are grouped to find the first document of each. Where very many documents share
an anchor, its windows are first reduced to one row per task, and the first documents are
looked up for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.words import Words, run_hashes, word_blocks
from transitlens.plans.workspace import ensure_checkpoint_dir

#: Words of a window, and of the runs in it that can be its anchor.
WINDOW = 50
ANCHOR = 20
#: An anchor in more than one of so many documents has its windows spread over all tasks.
COMMON = 1000


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` behind it, as far as there are any."""
    least, reach, width = values.copy(), 1, min(width, len(values))
    while reach < width:
        step = min(reach, width - reach)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return least


def anchored_windows(block: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, hash and anchor of every window of a block's texts."""
    hashes, at = block.window_hashes(window)
    runs = np.arange(max(len(block.hashes) - anchor + 1, 0))
    least = _least_of_next(run_hashes(block.hashes, runs, runs + anchor), window - anchor + 1)
    return at, hashes, least[at]


def _anchors(window: int, anchor: int):
    """Task that gives the distinct anchors of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in word_blocks(batch["text"]):
                at, _, anchors = anchored_windows(block, window, anchor)
                row = block.row_of_word()[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                found = [pa.array(anchors[new].view(np.int64)), pa.array(ids[block.rows.start + row[new]])]
                yield pa.RecordBatch.from_arrays(found, ["anchor", "doc_id"])

    return find


def _runs(window: int, anchor: int):
    """Task that gives, for each run of windows with one anchor, its first word and the hash
    of each window. Hashes stay whole: among windows of one anchor, it tells nothing apart."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in word_blocks(batch["text"]):
                at, hashes, anchors = anchored_windows(block, window, anchor)
                row = block.row_of_word()[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                starts = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[starts].view(np.int64)),
                        pa.array(ids[block.rows.start + row[starts]]),
                        pa.array((at[starts] - block.first[row[starts]]).astype(np.int32)),
                        pa.ListArray.from_arrays(np.append(starts, len(at)).astype(np.int32), hashes.view(np.int64)),
                    ],
                    ["anchor", "doc_id", "start", "windows"],
                )

    return find


def _cut(window: int):
    """Column function of a text and the first words of windows to remove from it."""

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, starts in zip(texts, windows):
            words = (text.as_py() or "").encode().split()  # at space and 0x09 to 0x0D
            counts.append(len(words))
            if starts.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                stays = np.cumsum(change[:-1]) == 0
                words = [w for w, stay in zip(words, stays.tolist()) if stay]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    return cut


def _windows(runs: DataFrame) -> DataFrame:
    """One row for each window of each run."""
    return runs.select("anchor", "doc_id", "start", F.posexplode("windows").alias("offset", "window")).select(
        "anchor", "window", "doc_id", (F.col("start") + F.col("offset")).alias("start")
    )


def _repeated_in_place(runs: DataFrame) -> DataFrame:
    """``doc_id, start`` of the windows that an earlier document has.

    All runs of an anchor are in one task after the join that selects them, so finding the
    first document of each window moves no rows.
    """
    first = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    return _windows(runs).withColumn("first", first).where("doc_id > first").select("doc_id", "start")


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that reduces runs to their distinct windows, a batch at a time."""
    for batch in batches:
        run = pc.list_parent_indices(batch["windows"])
        windows = pa.table(
            [batch["anchor"].take(run), batch["windows"].flatten(), batch["doc_id"].take(run)], ["anchor", "window", "doc_id"]
        )
        found = windows.group_by(["anchor", "window"]).aggregate([("doc_id", "min"), ("doc_id", "max"), ("doc_id", "count")])
        yield from found.rename_columns(["anchor", "window", "first", "last", "texts"]).to_batches()


def _repeated_by_run(runs: DataFrame, many: Column) -> DataFrame:
    """``doc_id, starts`` of the same windows for anchors that are too common for one task.

    Their windows are counted where they are and only then grouped. Those in more than
    ``many`` documents are looked up a run at a time, so that a passage in very many texts
    costs each of them a few rows; only the others are joined one by one.
    """
    runs = runs.checkpoint()
    found = (
        runs.mapInArrow(_count_windows, "anchor long, window long, first long, last long, texts long")
        .groupBy("anchor", "window").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("texts").alias("texts"))
        .where("first < last").withColumn("frequent", F.col("texts") > many).checkpoint()
    )
    # Bounded like the common anchors: a text has room for only so many frequent windows.
    frequent = found.where("frequent").groupBy("anchor").agg(
        F.map_from_entries(F.collect_list(F.struct("window", "first"))).alias("first_of")
    )
    places = F.transform("windows", lambda w, i: F.struct(
        w.alias("window"), (F.col("start") + i).alias("start"), F.col("first_of")[w].alias("first")
    ))
    placed = runs.join(F.broadcast(frequent), "anchor", "left").select("anchor", "doc_id", places.alias("places"))
    by_run = placed.select("doc_id", F.filter("places", lambda p: p["first"] < F.col("doc_id"))["start"].alias("starts"))
    others = placed.select("anchor", "doc_id", F.explode(F.filter("places", lambda p: p["first"].isNull())).alias("place"))
    one_by_one = (
        others.select("anchor", "doc_id", "place.window", "place.start")
        .join(found.where("not frequent"), ["anchor", "window"]).where("doc_id > first")
    )
    return by_run.where(F.size("starts") > 0).union(one_by_one.select("doc_id", F.array("start")))


def _with_cuts(docs: DataFrame, window: int) -> DataFrame:
    """Every row as a struct ``doc``, and ``cut``, a struct of ``n_words, n_removed, kept``."""
    ensure_checkpoint_dir(docs.sparkSession)
    anchor = max(1, window * ANCHOR // WINDOW)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    shared = (
        texts.mapInArrow(_anchors(window, anchor), "anchor long, doc_id long")
        .groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("texts"))
        .where("first < last").select("anchor", "texts").checkpoint()
    )
    runs = texts.mapInArrow(_runs(window, anchor), "anchor long, doc_id long, start int, windows array<long>")
    many = F.lit(docs.count() / COMMON)
    # One in COMMON documents has a few dozen anchors, so there are a few dozen times COMMON at most.
    common = F.broadcast(shared.where(F.col("texts") > many).select("anchor"))
    in_place = _repeated_in_place(runs.join(common, "anchor", "left_anti").join(shared, "anchor"))
    repeated = in_place.select("doc_id", F.array("start").alias("starts")).union(_repeated_by_run(runs.join(common, "anchor"), many))
    covered = repeated.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    joined = docs.select(F.struct("*").alias("doc")).join(covered, F.col("doc.doc_id") == F.col("doc_id"), "left")
    return joined.select("doc", _cut(window)("doc.text", "starts").alias("cut"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages that earlier documents have, with all columns.

    Words are runs of characters other than space and 0x09 to 0x0D. A word goes if a run of
    ``window`` words over it also starts in a document with a smaller ``doc_id`` (a bigint).
    Runs are compared in the original texts, not in what is left of them. In a text that
    loses words, single spaces join the others; all other texts stay as they are.

    Repeats within one text stay, as do texts shorter than a window, null texts, and texts
    without an id. Rows with the same id count as one document, and passages are removed from
    each of them. An empty table gives an empty result.
    """
    cut, doc = F.col("cut"), F.col("doc")
    text = F.when(cut["n_removed"] > 0, cut["kept"]).otherwise(doc["text"])
    return _with_cuts(docs, window).select(*[(text if c == "text" else doc[c]).alias(c) for c in docs.columns])


def kept_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs``.

    Counts the words of each text and those that :func:`remove_repeated_passages` removes, and
    gives the digest of the kept ones, joined by single spaces. A null text has no words.
    """
    return _with_cuts(docs.select("doc_id", "text"), window).select(
        "doc.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
