"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Reviewers confirm what is toxic, but text that nobody has flagged isn't therefore clean.
The classifier learns from positive examples and unlabelled text alone: the risk on clean
text is the risk on unlabelled text less the share that toxic text has in it, which the
class prior gives. Where that difference falls below zero, the classifier has begun to
learn the unlabelled examples by heart, and the step is turned around (the non-negative
estimator of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator").

The model is a logistic regression over the presence of words and of word beginnings,
which also catch inflected and compound forms. It is fitted in one task on a sample of
fixed size; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.folds import held_out
from transitlens.llm.words import NOT_ALPHANUMERIC, Words, distinct, run_hashes, word_blocks

#: Most toxic and most unlabelled documents that the model is fitted on.
TOXIC_EXAMPLES = 4_000
UNLABELLED_EXAMPLES = 8_000
#: Words and word beginnings that the model weighs.
TERMS = 4_096
#: Score from which a document counts as toxic.
THRESHOLD = 0.7

_BEGINNINGS = (3, 4, 5, 6, 8)  # bytes
_LEAST_DOCUMENTS = 3
_LEAST_CLARITY = 3.0  # standard errors
_STEPS = 400
_RATE = 0.1
_PENALTY = 1e-4


def _terms(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every word and word beginning of a block."""
    row, length = block.row_of_word(), block.ends - block.starts
    rows, terms = [row], [block.hashes]
    for size in _BEGINNINGS:
        longer = length > size
        start = block.starts[longer]
        rows.append(row[longer])
        terms.append(run_hashes(block.values, start, start + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(terms)


def fit_non_negative(
    rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, prior: float, terms: int
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative risk.

    ``rows`` and ``columns`` list the terms that are present, ``toxic`` says of each row
    whether it is a confirmed example or unlabelled, and ``prior`` is the share of toxic
    text. Adam with a fixed number of full steps, so that the same data give the same model.
    """
    weights = np.zeros(terms + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    positives, unlabelled = toxic.sum(), (~toxic).sum()
    for step in range(1, _STEPS + 1):
        score = np.bincount(rows, weights[columns], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-score))
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope_toxic = np.where(toxic, -prior / positives * (1 - chance), 0)
        slope_clean = np.where(toxic, -prior / positives * chance, chance / unlabelled)
        slope = slope_toxic + slope_clean if clean_risk >= 0 else -slope_clean
        gradient = np.append(np.bincount(columns, slope[rows], terms), slope.sum())
        gradient[:-1] += _PENALTY * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        weights -= _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _choose_terms(rows: list[np.ndarray], terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose shares of toxic and of unlabelled documents differ most clearly.

    Counts a sixteenth of all terms at a time, by the first bits of their hashes.
    """
    positives, unlabelled = toxic.sum(), (~toxic).sum()
    best, clearest = [], []
    for part in range(16):
        here = [term >> np.uint64(60) == part for term in terms]
        known, place = np.unique(np.concatenate([t[h] for t, h in zip(terms, here)]), return_inverse=True)
        of_toxic = np.concatenate([toxic[r[h]] for r, h in zip(rows, here)])
        in_toxic = np.bincount(place, of_toxic, len(known))
        in_other = np.bincount(place, ~of_toxic, len(known))
        share, other = in_toxic / positives, in_other / unlabelled
        spread = np.sqrt((in_toxic + 1) / positives**2 + (in_other + 1) / unlabelled**2)
        clarity = np.where(in_toxic + in_other >= _LEAST_DOCUMENTS, np.abs(share - other) / spread, 0)
        clear = clarity >= _LEAST_CLARITY
        best.append(known[clear])
        clearest.append(clarity[clear])
    return np.sort(np.concatenate(best)[np.argsort(-np.concatenate(clearest), kind="stable")[:TERMS]])


def _places(chosen: np.ndarray, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have chosen terms, and the places of those among the chosen ones."""
    if not len(chosen):
        return row[:0], np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(chosen, term), len(chosen) - 1)
    known = chosen[place] == term
    return row[known], place[known]


def _fit(prior: float):
    """Task that turns the sample (``toxic, text``) into rows of ``term, weight``; term 0 is the intercept."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, terms, labels, size = [], [], [], 0
        for batch in batches:
            labels.append(batch["toxic"].to_numpy(zero_copy_only=False))
            for block in word_blocks(batch["text"], lower=True, separators=NOT_ALPHANUMERIC):
                row, term = distinct(*_terms(block))
                rows.append((row + block.rows.start + size).astype(np.int32))
                terms.append(term)
            size += len(batch)
        toxic = np.concatenate([*labels, np.zeros(0, bool)]).astype(bool)
        if toxic.all() or not toxic.any():
            return
        chosen = _choose_terms(rows, terms, toxic)
        found = [_places(chosen, row, term) for row, term in zip(rows, terms)]
        row, place = (np.concatenate(parts) for parts in zip(*found))
        weights, intercept = fit_non_negative(row, place, toxic, prior, len(chosen))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(chosen, np.uint64(0)).view(np.int64)), pa.array(np.append(weights, intercept))],
            ["term", "weight"],
        )

    return fit


class ToxicityModel:
    """Weights of terms, looked up by their hashes."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, intercept: float):
        order = np.argsort(terms)
        self.terms, self.weights, self.intercept = terms[order], weights[order], intercept
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.terms & np.uint64(len(self._maybe) - 1)] = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic; that of a text without known terms for null and empty."""
        total = np.full(len(texts), self.intercept)
        for block in word_blocks(texts, lower=True, separators=NOT_ALPHANUMERIC):
            row, term = _terms(block)
            maybe = self._maybe[term & np.uint64(len(self._maybe) - 1)]
            row, term = distinct(row[maybe], term[maybe])
            if len(term):
                place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
                known = self.terms[place] == term
                total[block.rows.start: block.rows.stop] += np.bincount(
                    row[known], self.weights[place[known]], len(block.rows)
                )
        return 1 / (1 + np.exp(-total))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (1 for confirmed toxic, 0 for reviewed and found
    clean, null for unknown). The class prior is the share of 1 among known labels; beyond
    that, only the examples with 1 are used. Samples are drawn by a hash of the id. Without
    toxic or without other examples, every text scores the prior, or 0 if there is none.
    """
    spark = docs.sparkSession
    open_labels = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    share = open_labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(share, 1e-3), 0.5)

    def draw(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        drawn = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        return drawn.select(F.col("doc_id").alias("_id"), F.lit(toxic).alias("toxic"))

    others = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    # At most as many rows as the two limits say.
    sample = draw(open_labels.where("toxic = 1"), TOXIC_EXAMPLES, True).union(draw(others, UNLABELLED_EXAMPLES, False))
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    together = examples.select("doc_id", "toxic", "text").repartition(1).sortWithinPartitions("doc_id", "toxic")
    rows = together.select("toxic", "text").mapInArrow(_fit(prior), "term long, weight double").collect()
    terms = np.array([r.term for r in rows if r.term], np.int64).view(np.uint64)
    weights = np.array([r.weight for r in rows if r.term], float)
    intercept = next((r.weight for r in rows if not r.term), np.log(share / (1 - share)) if 0 < share < 1 else -30.0)
    return ToxicityModel(terms, weights, float(intercept))


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Chance of each text to be toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the chance that a reviewer would mark the text toxic, ``predicted`` is 1
    from ``THRESHOLD`` on, and ``held_out`` says that the model hasn't seen the document's
    label. Null and empty texts score as a text without any known word. An empty table
    gives an empty result; further columns are left out.
    """
    score = toxicity_column(fit_toxicity(docs, labels), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` doesn't predict toxic, with all columns.

    Null and empty texts are scored like others, by a model that finds no term in them.
    """
    return docs.where(toxicity_column(fit_toxicity(docs, labels), F.col("text")) < THRESHOLD)
