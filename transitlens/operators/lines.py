"""Ordered stop sequences of bus lines, put together from their single hops.

A hop goes on with the next one where the line leaves no choice: the stop between them leads to
one other stop only, and is reached from one other only. The hops of a line so form chains, and
each hop's place is found by following them back to their first (see ``chains``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.operators.chains import follow_chains


def _only_other(least: str, most: str, but: str) -> Column:
    """The only stop other than ``but`` in a set, or null if there is none or more than one.

    ``least`` and ``most`` hold the set's least and greatest stop, ``least`` with ``_count`` its size.
    """
    size = F.col(f"{least}_count")
    return (
        F.when((size == 1) & (F.col(least) != F.col(but)), F.col(least))
        .when((size == 2) & (F.col(least) == F.col(but)), F.col(most))
        .when((size == 2) & (F.col(most) == F.col(but)), F.col(least))
    )


def _with_next(hops: DataFrame) -> DataFrame:
    """Add ``next_stop``, the stop that each hop's chain goes on to, or null."""
    ends = F.array(
        F.struct(F.col("from_stop").alias("stop"), F.col("to_stop").alias("leads_to"), F.lit(None).cast("long").alias("comes_from")),
        F.struct(F.col("to_stop").alias("stop"), F.lit(None).cast("long").alias("leads_to"), F.col("from_stop").alias("comes_from")),
    )
    sides = [(c, f) for c in ("leads_to", "comes_from") for f in (("", F.min), ("_most", F.max), ("_count", F.count))]
    calls = hops.select("line_id", F.inline(ends)).groupBy("line_id", F.col("stop").alias("to_stop")).agg(
        *[f(c).alias(c + suffix) for c, (suffix, f) in sides]
    )
    onward = hops.join(calls, ["line_id", "to_stop"]).withColumn("next_stop", _only_other("leads_to", "leads_to_most", "from_stop"))
    alone = _only_other("comes_from", "comes_from_most", "next_stop") == F.col("from_stop")
    return onward.select("line_id", "from_stop", "to_stop", F.when(alone, F.col("next_stop")).alias("next_stop"))


def line_sequences(line_hops: DataFrame) -> DataFrame:
    """``line_id, sequence_no, position, stop_id``: every line's stops in the order it calls at them.

    Uses the distinct hops between two different stops, and each is in exactly one sequence. A
    line that runs out and back over the same stops has two; where a line forks or merges,
    sequences end and begin. A circle starts and ends at its smallest stop. Sequences are numbered
    by their first stop, then their second.
    """
    hop = ["line_id", "from_stop", "to_stop"]
    hops = line_hops.select(*hop).dropna().where("from_stop != to_stop").distinct()
    node = F.struct(*hop)
    linked = _with_next(hops).checkpoint()
    before = linked.where("next_stop is not null").select(
        F.struct("line_id", F.col("to_stop").alias("from_stop"), F.col("next_stop").alias("to_stop")).alias("node"), node.alias("before")
    )
    chained = linked.select(node.alias("node"), F.col("next_stop").isNull().alias("last")).join(before, "node", "left")
    rows = chained.select("node", "before", "last", F.lit(0).cast("long").alias("label"), F.col("node.from_stop").alias("mark")).checkpoint()
    found = follow_chains(rows).join(rows.select("node", "before", "last"), "node").checkpoint()

    circles = found.where("first is null")
    cut = follow_chains(circles.select(
        "node", F.when(F.col("node.from_stop") != F.col("least"), F.col("before")).alias("before"), "label", F.col("least").alias("mark")
    )).withColumn("last", F.col("node.to_stop") == F.col("least"))
    placed = found.where("first is not null").select("node", "first", "steps", "last").unionByName(
        cut.select("node", "first", "steps", "last")
    )
    in_line = Window.partitionBy("first.line_id").orderBy("first.from_stop", "first.to_stop")
    numbers = placed.where("steps = 0").select("first", F.row_number().over(in_line).cast("long").alias("sequence_no")).checkpoint()
    calls = F.array(F.struct((F.col("steps") + 1).alias("position"), F.col("node.from_stop").alias("stop_id")))
    end = F.array(F.struct((F.col("steps") + 2).alias("position"), F.col("node.to_stop").alias("stop_id")))
    return placed.join(numbers, "first").select(
        F.col("node.line_id").alias("line_id"), "sequence_no", F.inline(F.when(F.col("last"), F.concat(calls, end)).otherwise(calls))
    )
