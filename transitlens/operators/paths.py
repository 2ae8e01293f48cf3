"""Least travel time from one stop to every reachable stop.

A frontier-based Bellman-Ford over DataFrames: each round relaxes only the edges
leaving stops whose best time improved in the previous round, keeps the least
candidate per target stop (an aggregation with map-side partial aggregation),
and merges improvements into the distance table. It ends when a round improves
nothing; with non-negative costs that is after at most (number of stops) rounds,
and in practice after about the largest number of hops on a best path (16 rounds
on the sf0.1 test network).

Parallel hops between the same two stops are reduced to the cheapest first and the
result is checkpointed once. It stays spread by stop pair rather than by source
stop, so a hub's many hops do not pile up in one partition; where they are joined to
the frontier, adaptive execution splits them. A round writes only the times it has
improved, to a table in the shared folder, and counts them in the same job. What is
known of a stop is its least time over all rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transitlens.operators import connectivity as conn_ops
from transitlens.plans.workspace import ensure_checkpoint_dir, run_dir


def usable_hops(routes: DataFrame) -> DataFrame:
    """``src, dst, cost``: the cheapest usable hop per ordered stop pair (both ends
    and a travel time present, time at least 0)."""
    ok = (
        F.col("from_stop").isNotNull()
        & F.col("to_stop").isNotNull()
        & F.col("travel_time").isNotNull()
        & (F.col("travel_time") >= 0)
    )
    return (
        routes.where(ok)
        .groupBy(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"))
        .agg(F.min("travel_time").cast("long").alias("cost"))
    )


def least_travel_times(sources: DataFrame, routes: DataFrame, *, max_rounds: int | None = None) -> DataFrame:
    """``stop_id, min_travel_time`` for every stop reachable from the stops in
    ``sources`` (column ``stop_id``; normally one row), sources included with 0."""
    spark = routes.sparkSession
    ensure_checkpoint_dir(spark)
    hops = usable_hops(routes).checkpoint()
    folder, written = run_dir(spark, "least_travel_times"), []

    def save(times: DataFrame) -> tuple[DataFrame, int]:
        seen, path = Observation(), f"{folder}/{len(written)}"
        times.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        written.append(path)
        return spark.read.schema(times.schema).parquet(path), seen.get["rows"]

    def known() -> DataFrame:
        return spark.read.schema(frontier.schema).parquet(*written).groupBy("node").agg(F.min("d").alias("d"))

    frontier, size = save(sources.select(F.col("stop_id").alias("node"), F.lit(0).cast("long").alias("d")).distinct())
    while size > 0:
        if max_rounds is not None and len(written) > max_rounds:
            raise RuntimeError(f"shortest paths did not settle in {max_rounds} rounds")
        reached = (
            frontier.join(hops, frontier["node"] == hops["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.col("d") + F.col("cost")).alias("nd"))
        )
        better = reached.join(known(), "node", "left").where(F.col("d").isNull() | (F.col("nd") < F.col("d")))
        frontier, size = save(better.select("node", F.col("nd").alias("d")))
    return known().select(F.col("node").alias("stop_id"), F.col("d").alias("min_travel_time"))


def hub_travel_times(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Least total travel time from the main hub (highest total connections, ties
    to the smallest stop id) to every stop reachable along directed routes. No
    rows when there are no stops."""
    conn = conn_ops.stop_connectivity(stops, routes)
    hub = conn_ops.main_hub(conn).select("stop_id")
    return least_travel_times(hub, routes)


# Travel-time limits, in minutes, of the hub reachability report.
REACH_MINUTES = (30, 60, 90)


def hub_reachability(stops: DataFrame, routes: DataFrame, minutes=REACH_MINUTES) -> DataFrame:
    """``within_minutes, reachable_stops, share``: how many distinct stop ids the
    main hub reaches within each travel-time limit (the hub itself included), and
    their share of all distinct stop ids. Unknown endpoints are not stops."""
    times = hub_travel_times(stops, routes)
    ids = stops.select("stop_id").distinct()
    reached = ids.join(times, "stop_id", "left")
    limits = [
        F.count_if(F.col("min_travel_time") <= m).alias(f"r{m}") for m in minutes
    ]
    per_limit = reached.agg(F.count(F.lit(1)).alias("stops"), *limits)
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("within_minutes"), F.col(f"r{m}").alias("reachable_stops"))
            for m in minutes
        ]
    )
    return per_limit.select("stops", F.inline(rows)).select(
        "within_minutes",
        F.col("reachable_stops").cast("long"),
        F.try_divide(F.col("reachable_stops").cast("double"), F.col("stops").cast("double")).alias("share"),
    )
