"""Quality scores from the shape of a text: a regularised quadratic discriminant.

Every text is described by a few statistics -- how long its words are, how many of them
repeat, how much of it is punctuation, capitals or digits -- brought to a roughly normal
scale. Good and poor documents each get a mean and a covariance, drawn towards a diagonal
one so that it can be inverted however few examples there are. A document's score is the
chance of the good class, from the difference of both log densities, for which the Cholesky
factors of the covariances are computed once. Labelled examples then set the scale.

The statistics of all documents are computed in one pass over the texts; means and
covariances are sums over all labelled documents, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.folds import held_out
from transitlens.llm.words import Words, word_blocks
from transitlens.plans.workspace import ensure_checkpoint_dir

#: Score from which a document counts as good.
THRESHOLD = 0.5
#: Share of the diagonal target in each covariance, besides a part that falls with the examples.
SHRINKAGE = 0.02

_UPPER, _LOWER, _DIGIT, _MARK, _WIDE = (
    np.array([test(b) for b in range(256)], np.float32)
    for test in (
        lambda b: 65 <= b <= 90,
        lambda b: 97 <= b <= 122,
        lambda b: 48 <= b <= 57,
        lambda b: 33 <= b <= 126 and not chr(b).isalnum(),
        lambda b: b >= 128,
    )
)
FEATURES = ("words", "word_length", "upper", "digits", "marks", "wide", "repeated", "neighbours", "distinct", "bare", "marked", "lines")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of ``part`` in ``whole``, with half a case added to either side."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(block: Words) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a block."""
    sums = np.zeros(len(block.data) + 1)

    def count(of_byte: np.ndarray) -> np.ndarray:
        np.cumsum(of_byte[block.data], out=sums[1:])
        return np.diff(sums[block.offsets])

    def words_that(test: np.ndarray) -> np.ndarray:
        return np.bincount(row, test, len(block.rows))

    row, words = block.row_of_word(), block.counts().astype(float)
    upper, letters_and_more = count(_UPPER), None
    lower, digits, marks, wide = count(_LOWER), count(_DIGIT), count(_MARK), count(_WIDE)
    letters_and_more = upper + lower + digits + marks + wide
    order = np.lexsort((block.hashes, row))
    hashes, of_row = block.hashes[order], row[order]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_row[1:] == of_row[:-1])
    beside = np.zeros(len(hashes), bool)
    beside[1:] = (block.hashes[1:] == block.hashes[:-1]) & (row[1:] == row[:-1])
    last = _MARK[block.data[block.ends - 1]] if len(block.ends) else np.zeros(0)
    first = _MARK[block.data[block.starts]] if len(block.starts) else np.zeros(0)
    line_feeds = count((np.arange(256) == 10).astype(np.float32))
    repeats = words_that(again)
    return np.stack(
        [
            np.log1p(words),
            np.log((letters_and_more + 1) / (words + 1)),
            _share(upper, upper + lower),
            _share(digits, letters_and_more),
            _share(marks, letters_and_more),
            _share(wide, letters_and_more),
            _share(repeats, words),
            _share(words_that(beside), words),
            np.log1p(words - repeats),
            _share(words_that(first), words),
            _share(words_that(last), words),
            np.log1p(line_feeds) - np.log1p(words),
        ],
        axis=1,
    )


class QuadraticDiscriminant:
    """Two normal densities over the statistics, with their factors at hand."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]]):
        """``moments``: by class, the number of examples, the sums, and the sums of products."""
        self._classes = {}
        total = sum(n for n, _, _ in moments.values())
        for label, (n, sums, products) in moments.items():
            mean = sums / n
            covariance = products / n - np.outer(mean, mean)
            size = len(mean)
            part = min(1.0, SHRINKAGE + size / (n + size))
            target = np.diag(np.diag(covariance) + 1e-3)
            factor = np.linalg.cholesky((1 - part) * covariance + part * target)
            constant = np.log(n / total) - np.log(np.diag(factor)).sum()
            self._classes[label] = mean, np.linalg.inv(factor), constant

    def _log_density(self, label: int, statistics: np.ndarray) -> np.ndarray:
        mean, inverse_factor, constant = self._classes[label]
        return constant - 0.5 * ((statistics - mean) @ inverse_factor.T).__pow__(2).sum(1)

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0; without both classes, the same for all."""
        if len(self._classes) < 2:
            return np.full(len(statistics), {0: -1.0, 1: 1.0}.get(next(iter(self._classes), None), 0.0))
        return self._log_density(1, statistics) - self._log_density(0, statistics)


def _moments(examples: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of the statistics, by label, over all rows."""
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = [F.col("statistics")[i] for i in range(size)]
    rows = examples.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in value]).alias("sums"),
        F.array(*[F.sum(value[i] * value[j]) for i, j in pairs]).alias("products"),
    ).collect()
    moments = {}
    for r in rows:
        products = np.zeros((size, size))
        for (i, j), p in zip(pairs, r["products"]):
            products[i, j] = products[j, i] = p
        moments[r["quality"]] = r["n"], np.array(r["sums"]), products
    return moments


def _calibration(examples: DataFrame) -> tuple[float, float]:
    """The margin that stands for even chances, and the one that changes the odds by a factor of e.

    Real texts stray further from the mean than normal ones, so the densities alone would
    call unusual good documents poor. The middle between the lowest margins of good and the
    highest of poor examples, each without one in 200, sets the two apart best.
    """
    edges = examples.groupBy("quality").agg(F.percentile_approx("margin", [0.005, 0.995], 10_000).alias("edges")).collect()
    edge = {r["quality"]: r["edges"] for r in edges}
    if len(edge) < 2:
        return 0.0, 1.0
    low, high = edge[1][0], edge[0][1]
    return (low + high) / 2, max(abs(low - high) / 4, 1.0)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, null unknown); the labels of
    held-out documents aren't used. ``score`` is the chance that the document is good, and
    ``predicted`` is 1 from ``THRESHOLD`` on. Null and empty texts score by their lack of
    words. With labels of one class all documents score that class, without any 0.5. An
    empty table gives an empty result; further columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(block) for block in word_blocks(batch["text"])]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(flat), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "statistics"])

    described = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, statistics array<double>").checkpoint()
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = QuadraticDiscriminant(_moments(described.join(known, "doc_id")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.margin(statistics))], ["doc_id", "margin"])

    weighed = described.mapInArrow(weigh, f"doc_id {id_type}, margin double").checkpoint()
    middle, width = _calibration(weighed.join(known, "doc_id"))
    scored = weighed.withColumn("score", 1 / (1 + F.exp((middle - F.col("margin")) / width)))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
