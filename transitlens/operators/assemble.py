"""Assembling a routes table from route batches.

Route rows arrive in numbered batches; within a batch each row has a sequence
number from its sender's list. ``union_route_batches`` appends separate batch
frames (keeping duplicates), and ``assign_route_ids`` numbers all rows 1..N
without gaps in (batch_no, seq) order using the scalable numbering of
``numbering.number_rows``. Rows delivered twice are identical, so they may take
their two ids in either order; a scan-time row id breaks such ties so that a
batch whose rows are all copies is still split across range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.numbering import number_rows
from transitlens.plans.workspace import ensure_checkpoint_dir

_BATCH_ROUTE_COLUMNS = ["from_stop", "to_stop", "bus_number", "travel_time"]


def union_route_batches(*batches: DataFrame) -> DataFrame:
    """Append batch frames (``seq, from_stop, to_stop, bus_number, travel_time``),
    numbering them 1, 2, ... in argument order as ``batch_no``."""
    if not batches:
        raise ValueError("at least one batch is needed")
    tagged = [
        b.select(F.lit(i).cast("int").alias("batch_no"), F.col("seq").cast("long"), *_BATCH_ROUTE_COLUMNS)
        for i, b in enumerate(batches, start=1)
    ]
    out = tagged[0]
    for b in tagged[1:]:
        out = out.unionByName(b)
    return out


def append_to_routes(routes: DataFrame, batches: DataFrame) -> DataFrame:
    """``batch_no, seq, from_stop, to_stop, bus_number, travel_time``: the routes table as
    batch 0, numbered by ``route_id``, and all rows of the delivered batches. Nothing is
    merged, so a row that occurs twice stays twice."""
    known = routes.select(F.lit(0).alias("batch_no"), F.col("route_id").alias("seq"), *_BATCH_ROUTE_COLUMNS)
    return known.unionByName(batches.select("batch_no", "seq", *_BATCH_ROUTE_COLUMNS))


def assign_route_ids(batches: DataFrame, *, partitions: int | None = None) -> DataFrame:
    """``route_id, from_stop, to_stop, bus_number, travel_time``: every batch row
    with a gap-free id from 1 in order of batch_no, then seq."""
    rows = batches.select("batch_no", "seq", *_BATCH_ROUTE_COLUMNS).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    order = [F.asc_nulls_last("batch_no"), F.asc_nulls_last("seq")] + [
        F.asc_nulls_last(c) for c in _BATCH_ROUTE_COLUMNS
    ]
    numbered = number_rows(rows, order, start=1, name="route_id", tie="_row", partitions=partitions)
    return numbered.select("route_id", *_BATCH_ROUTE_COLUMNS)


def merge_deliveries(routes: DataFrame, batches: DataFrame) -> DataFrame:
    """``route_id, from_stop, to_stop, bus_number, travel_time``: ``routes`` with the travel
    times that were delivered last, and the delivered hops that it lacks.

    A hop is a pair of stops and a bus, NULL equal to NULL. All rows of a known hop take the
    travel time of its last delivery by (batch_no, seq), even a NULL. New hops get ids after
    the highest one, in order of their first delivery. Merging the same batches again changes
    nothing. Deliveries are reduced to one row per hop before they meet the routes.
    """
    ensure_checkpoint_dir(routes.sparkSession)
    hop = ["from_stop", "to_stop", "bus_number"]
    at = F.struct("batch_no", "seq")
    latest = batches.groupBy(*hop).agg(
        F.min(at).alias("first"), F.max_by(F.struct("travel_time"), at).alias("last")
    ).checkpoint()

    def same_hop(left: DataFrame, right: DataFrame):
        return [left[c].eqNullSafe(right[c]) for c in hop]

    time = F.when(F.col("last").isNotNull(), F.col("last.travel_time")).otherwise(F.col("travel_time"))
    known = routes.join(latest, same_hop(routes, latest), "left").select(
        "route_id", *[routes[c] for c in hop], time.alias("travel_time")
    )
    hops = routes.select(*hop).distinct()
    new = latest.join(hops, same_hop(latest, hops), "left_anti").select("first", *hop, "last.travel_time")
    highest = routes.agg(F.max("route_id")).first()[0] or 0
    numbered = number_rows(new, [F.col("first"), *[F.col(c) for c in hop]], start=highest + 1, name="route_id")
    return known.unionByName(numbered.drop("first"))
