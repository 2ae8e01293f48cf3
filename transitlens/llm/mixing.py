"""Mix sources to target shares of all words by repeating or leaving out documents.

Entropy balancing looks for document rates that meet a word target per source and
otherwise stay as close as possible to taking every document once. With the words of a
document as its weight, the rates that do so are exponentials of one multiplier per
source, and the multipliers minimise a convex dual function. Newton's method finds them:
each step needs the words taken per source at the present rates, which Spark adds up.

Rates are fractions of a copy. They become whole copies from the largest document to the
smallest, each rounded up or down so as to pay back what the ones before took too much or
too little. What is left over at the end is about one small document per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.plans.workspace import ensure_checkpoint_dir

#: A word: a run of characters other than space and the controls 0x09 to 0x0D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: Most copies of a document, and most words of a source as a multiple of its own.
MOST_COPIES = 3
#: Documents whose copies are rounded one after the other.
BLOCK_ROWS = 50_000
_NEWTON_STEPS = 100
_TOLERANCE = 1e-12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Divide the sum of ``sizes`` by ``weights``, no part above ``most`` times its size.

    What a part can't take is shared out among the others by their weights, until none is
    above its limit.
    """
    left, targets, free = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def balance_sources(sizes: DataFrame, targets: dict[str | None, float]) -> dict[str | None, float]:
    """How often each source's documents are taken, so that it gives ``targets[source]`` words.

    ``sizes`` has ``source`` and ``words`` in any number of rows per source. Minimises the dual function
    ``sum(words * exp(m[source])) - sum(target * m[source])`` over the multipliers ``m`` by
    Newton's method, in which a source's slope is its taken words less the target, and its
    curvature the taken words. A source without words has rate 0.
    """
    multiplier, taken = dict.fromkeys(targets, 0.0), {}
    for _ in range(_NEWTON_STEPS):
        now = _by_source(sizes, [(s, math.exp(m)) for s, m in multiplier.items()], "rate double")
        sums = now.groupBy("source").agg(F.sum(F.col("words") * F.col("rate")).alias("taken"))
        taken = {r.source: r.taken for r in sums.collect()}
        steps = {s: (targets[s] - t) / t for s, t in taken.items() if t > 0}
        if all(abs(x) <= _TOLERANCE for x in steps.values()):
            break
        for s, step in steps.items():
            # From above, Newton's steps approach the solution without passing it. From
            # below they overshoot, so they are held to a factor of e.
            multiplier[s] += min(step, 1.0)
    return {s: math.exp(m) if taken.get(s) else 0.0 for s, m in multiplier.items()}


def _by_source(rows: DataFrame, values: list[tuple], columns: str) -> DataFrame:
    """Add ``columns`` from the tuple of ``values`` that starts with the row's source."""
    table = rows.sparkSession.createDataFrame(values, f"_source string, {columns}")
    return rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _whole_copies(block: pd.DataFrame) -> pd.DataFrame:
    """Round the rates of a block to copies, the largest documents first."""
    block = block.sort_values(["words", "doc_id"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for words, rate in zip(block["words"].tolist(), block["rate"].tolist()):
        owed += rate * words
        few = min(math.floor(rate + 1e-9), MOST_COPIES)
        more = min(math.ceil(rate - 1e-9), MOST_COPIES)
        copies.append(more if abs(owed - more * words) < abs(owed - few * words) else few)
        owed -= copies[-1] * words
    return block.assign(copies=copies).drop(columns="rate")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    Sources in the order of their names' code points, null last, weigh 5, 2, 1 and so on
    again; by these weights they share as many words as all documents have, none above
    three times its own. ``copies`` is how often the mix holds the document, ``taken`` its
    words times that. The same documents always give the same mix. A null text has no
    words, null is a source like others, and of repeated rows each counts. An empty table
    gives an empty result; further columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).checkpoint()
    # One row per source, not per document.
    known = sorted(sources.collect(), key=lambda r: (r.source is None, r.source or ""))
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(known))]
    shares = share_out([r.words for r in known], weights)
    rates = balance_sources(sources, {r.source: t for r, t in zip(known, shares)})

    rows = _by_source(
        sized,
        [(r.source, r.words, target, rates[r.source], r.rows // BLOCK_ROWS + 1) for r, target in zip(known, shares)],
        "source_size long, target double, rate double, blocks long",
    ).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    columns = ["doc_id", "source", "words", "source_size", "target", "rate"]
    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, words long, source_size long, target double"
    mixed = rows.groupBy("source", "block").applyInPandas(lambda block: _whole_copies(block[columns]), f"{kept}, copies int")
    return mixed.select(
        "doc_id", "source", F.col("words").alias("size"), "source_size", "target", "copies",
        (F.col("words") * F.col("copies")).alias("taken"),
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as :func:`mix_sources` mixes them: each row as often as it says, with all columns.

    Rows without an id stay once.
    """
    copies = mix_sources(docs).where("doc_id is not null").select("doc_id", "copies").dropDuplicates(["doc_id"])
    joined = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id") == F.col("doc_id"), "left")
    times = F.when(F.col("doc.doc_id").isNull(), 1).otherwise(F.col("copies"))
    return joined.where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times)).alias("copy")).select("doc.*")
