"""Attaching the values of a one-row result to another frame.

Headline numbers are one-row aggregates, and some results (the main hub, the most
active bus) have at most one row. Their columns are added to every row of a target
frame with a left equi-join on a constant key against the broadcast one-row
frame: its size is bounded by construction, every target row meets at most that
one row, and an empty frame gives NULL values. Keeping everything in one plan
lets Spark reuse shared exchanges (for example the connectivity table that feeds
both the degree statistics and the main hub), which separately executed scalar
subqueries would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_single_row_key"


def attach(target: DataFrame, *singles: DataFrame) -> DataFrame:
    """``target`` with the columns of each of ``singles`` (frames of at most one
    row, for example global aggregates or a top-1) added to every row."""
    out = target.withColumn(_KEY, F.lit(0))
    for single in singles:
        keyed = single.withColumn(_KEY, F.lit(0))
        out = out.join(F.broadcast(keyed), _KEY, "left")
    columns = list(target.columns) + [c for s in singles for c in s.columns]
    return out.select(*columns)
