"""Fewest bus rides from one stop to every other.

Staying on a bus is free and boarding one costs a ride, so the search runs over pairs of a stop
and the bus it was reached by. A stop only needs the buses that reach it with its fewest rides:
with any other, boarding anew is no worse.

All numbers of rides are searched at once. A round goes one hop on from the pairs that were new
or better in the last one, and it ends when there are none, after as many rounds as the longest
best path has hops. Only what a round adds is written; what is known of a stop is the least over
all rounds. The stops that a round reaches are written before they are compared with what is known,
so that Spark knows how many there are: most rounds reach few, and only look those up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transitlens.operators import connectivity as conn_ops
from transitlens.plans.workspace import run_dir


def fewest_rides(sources: DataFrame, routes: DataFrame) -> DataFrame:
    """``stop_id, rides`` for every stop that hops lead to from ``sources`` (column ``stop_id``).

    Hops without an end or a bus play no part. Sources have 0 rides.
    """
    spark = routes.sparkSession
    folder, written = run_dir(spark, "fewest_rides"), []

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    hops = stored(routes.select("from_stop", "to_stop", "bus_number").dropna().distinct(), "hops")

    def save(found: DataFrame) -> tuple[DataFrame, int]:
        seen, path = Observation(), f"{folder}/{len(written)}"
        found.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        written.append(path)
        return spark.read.schema(found.schema).parquet(path), seen.get["rows"]

    # ``better``: the stop was new or reached with fewer rides, so that all its buses can be boarded.
    fresh, count = save(sources.select(
        F.col("stop_id").alias("stop"), F.lit(0).cast("long").alias("rides"), F.array().cast("array<int>").alias("buses"), F.lit(True).alias("better")
    ).distinct())
    while count:
        ride_on = F.array_contains("buses", F.col("bus_number"))
        reached = stored(
            fresh.join(hops, F.col("stop") == F.col("from_stop")).where(ride_on | F.col("better"))
            .groupBy("to_stop", "bus_number").agg(F.min(F.when(ride_on, F.col("rides")).otherwise(F.col("rides") + 1)).alias("now"))
            .groupBy("to_stop").agg(F.min("now").alias("now"), F.collect_list(F.struct("now", "bus_number")).alias("by"))
            .select("to_stop", "now", F.transform(F.filter("by", lambda b: b["now"] == F.col("now")), lambda b: b["bus_number"]).alias("fastest")),
            f"reached-{len(written)}",
        )
        before = spark.read.schema(fresh.schema).parquet(*written)
        known = before.join(reached, F.col("stop") == F.col("to_stop"), "left_semi").groupBy("stop").agg(
            F.min("rides").alias("least"), F.collect_list(F.struct("rides", "buses")).alias("before")
        )
        better = F.col("least").isNull() | (F.col("now") < F.col("least"))
        same = F.flatten(F.transform(F.filter("before", lambda b: b["rides"] == F.col("now")), lambda b: b["buses"]))
        found = reached.join(known, F.col("to_stop") == F.col("stop"), "left").where("least is null or now <= least").select(
            F.col("to_stop").alias("stop"), F.col("now").alias("rides"),
            F.when(better, F.col("fastest")).otherwise(F.array_except("fastest", same)).alias("buses"), better.alias("better"),
        )
        fresh, count = save(found.where(F.size("buses") > 0))
    return spark.read.schema(fresh.schema).parquet(*written).groupBy(F.col("stop").alias("stop_id")).agg(F.min("rides").alias("rides"))


def hub_transfers(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Fewest rides from the main hub to every stop that can be reached; none without stops."""
    hub = conn_ops.main_hub(conn_ops.stop_connectivity(stops, routes)).select("stop_id")
    return fewest_rides(hub, routes)
