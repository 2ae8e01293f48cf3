"""Route operators: travel-time statistics and bands, bus frequency, stop names.

Names are looked up through a one-row-per-id name table (the smallest non-NULL
``stop_name`` of each id), so repeated stop ids never multiply route rows. For the
top-k reports the k routes are chosen first and only their endpoints are looked up:
the stops scan is reduced with a semi join against the (at most 2k) endpoint ids
broadcast from the top-k result, whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import classes as C
from transitlens.operators.connectivity import endpoint_rows
from transitlens.operators.numbering import number_rows, top_k
from transitlens.plans.workspace import ensure_checkpoint_dir


def travel_aggregates() -> list[Column]:
    """Aggregate expressions for the mean and extremes of ``travel_time``."""
    t = F.col("travel_time")
    return [F.avg(t).alias("avg_travel"), F.max(t).alias("max_travel"), F.min(t).alias("min_travel")]


def travel_time_stats(routes: DataFrame) -> DataFrame:
    """One row: mean and extremes of the non-NULL travel times, as stored."""
    return routes.agg(*travel_aggregates())


def unique_bus_count(routes: DataFrame) -> DataFrame:
    """One row: distinct bus numbers, NULL counting as one more value.
    (``count(DISTINCT ...)`` would skip NULL.)"""
    return routes.select("bus_number").distinct().agg(F.count(F.lit(1)).alias("unique_buses"))


def bus_frequency(routes: DataFrame) -> DataFrame:
    """``bus_number, route_count``: route rows (hops) per bus; NULL is one group."""
    return routes.groupBy("bus_number").agg(F.count(F.lit(1)).alias("route_count"))


def bus_travel_partials(routes: DataFrame) -> DataFrame:
    """Per bus: route rows and the sum, count and extremes of its travel times --
    one pass over ``routes`` from which route totals, distinct buses, the busiest
    bus and travel-time statistics all follow."""
    t = F.col("travel_time")
    return routes.groupBy("bus_number").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.sum(t).alias("time_sum"),
        F.count(t).alias("time_count"),
        F.max(t).alias("max_travel"),
        F.min(t).alias("min_travel"),
    )


def route_totals_from_partials(per_bus: DataFrame) -> DataFrame:
    """One row: ``total_routes, unique_buses, avg_travel, max_travel, min_travel``
    from ``bus_travel_partials``."""
    return per_bus.agg(
        F.coalesce(F.sum("route_count"), F.lit(0)).cast("long").alias("total_routes"),
        F.count(F.lit(1)).alias("unique_buses"),
        F.try_divide(F.sum("time_sum").cast("double"), F.sum("time_count").cast("double")).alias("avg_travel"),
        F.max("max_travel").alias("max_travel"),
        F.min("min_travel").alias("min_travel"),
    )


def bus_order() -> list[Column]:
    """Busiest first; ties by bus number, NULL last."""
    return [F.desc("route_count"), F.asc_nulls_last("bus_number")]


def bus_frequency_ranking(routes: DataFrame) -> DataFrame:
    """Every bus with ``position`` from 1, busiest first."""
    ranked = number_rows(bus_frequency(routes), bus_order(), start=1, name="position")
    return ranked.select("position", "bus_number", "route_count")


def most_active_bus(routes: DataFrame) -> DataFrame:
    """The bus number with the most route rows (no row for no routes)."""
    return top_k(bus_frequency(routes), bus_order(), 1, rank=None)


def busiest_buses(routes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` bus numbers with the most route rows, ranked 1..k."""
    return top_k(bus_frequency(routes), bus_order(), k, rank="rank")


def classify_travel_time(routes: DataFrame) -> DataFrame:
    """``route_id, travel_time, time_band`` for every route row."""
    return routes.select("route_id", "travel_time", C.time_band("travel_time").alias("time_band"))


def travel_band_counts(routes: DataFrame) -> DataFrame:
    """Exactly three rows (short, medium, long) with their route counts.

    One pass of conditional counts, then ``stack`` into rows, so an empty band
    still reports 0."""
    band = C.time_band("travel_time")
    counts = routes.agg(
        F.count_if(band == "short").alias("short"),
        F.count_if(band == "medium").alias("medium"),
        F.count_if(band == "long").alias("long"),
    )
    return counts.select(
        F.expr("stack(3, 'short', short, 'medium', medium, 'long', long) AS (time_band, route_count)")
    )


def stop_names(stops: DataFrame) -> DataFrame:
    """``stop_id, stop_name``: one row per id with its smallest non-NULL name
    (code point order); NULL when all its names are NULL."""
    return stops.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))


def _name_lookup(stops: DataFrame) -> DataFrame:
    """Stop names as a finished table: Spark splits a hot stop's routes between tasks only if
    the names they are joined with aren't still to be aggregated."""
    ensure_checkpoint_dir(stops.sparkSession)
    return stop_names(stops).checkpoint()


def with_stop_names(routes: DataFrame, names: DataFrame, *, or_ids: bool = False) -> DataFrame:
    """Add ``from_name`` and ``to_name`` to route rows (two left joins on a table
    unique per id). With ``or_ids`` a missing name is the stop id in digits; whoever
    needs the names alone then has no id shuffled along once its name is found."""
    for end in ("from", "to"):
        stop, name = f"{end}_stop", f"{end}_name"
        lookup = names.select(F.col("stop_id").alias(stop), F.col("stop_name").alias(name))
        routes = routes.join(lookup, stop, "left")
        if or_ids:
            routes = routes.withColumn(name, F.coalesce(F.col(name), F.col(stop).cast("string")))
    return routes


def routes_with_stop_names(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Every route row with the names of its endpoints (NULL when unknown)."""
    out = with_stop_names(routes, _name_lookup(stops))
    return out.select(
        "route_id", "from_stop", "to_stop", "bus_number", "travel_time", "from_name", "to_name"
    )


def names_for_few_routes(few_routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop names for a small, bounded set of routes (a top-k): the stops scan is
    cut down by a broadcast semi join on the routes' endpoint ids."""
    ids = endpoint_rows(few_routes).select("stop_id").distinct()
    wanted = stops.join(F.broadcast(ids), "stop_id", "left_semi")
    return with_stop_names(few_routes, stop_names(wanted))


def _extreme_routes(routes: DataFrame, stops: DataFrame, order: list[Column], k: int) -> DataFrame:
    best = top_k(routes, order, k, rank="rank")
    named = names_for_few_routes(best, stops)
    return named.select("rank", "route_id", "bus_number", "from_name", "to_name", "travel_time")


def longest_routes(routes: DataFrame, stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` slowest hops (NULL times last, ties by route id) with stop names."""
    return _extreme_routes(routes, stops, [F.desc_nulls_last("travel_time"), F.asc("route_id")], k)


def shortest_routes(routes: DataFrame, stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` quickest single hops; not a shortest-path search."""
    return _extreme_routes(routes, stops, [F.asc_nulls_last("travel_time"), F.asc("route_id")], k)


def route_labels(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """``route_id, label`` for every route row."""
    named = with_stop_names(routes, _name_lookup(stops), or_ids=True)
    no_id = F.lit(None).cast("long")
    label = C.route_label("bus_number", "from_name", no_id, "to_name", no_id, "travel_time")
    return named.select("route_id", label.alias("label"))


def bus_line_profile(routes: DataFrame) -> DataFrame:
    """Per bus: route rows, distinct stops served and travel-time statistics.

    Stops served come from the distinct (bus, stop) endpoint pairs; the bus tables
    are joined null-safely so the NULL bus keeps its row."""
    stats = routes.groupBy("bus_number").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.avg("travel_time").alias("avg_travel"),
        F.min("travel_time").alias("min_travel"),
        F.max("travel_time").alias("max_travel"),
    )
    served = (
        endpoint_rows(routes, "bus_number")
        .select("bus_number", "stop_id")
        .distinct()
        .groupBy(F.col("bus_number").alias("served_bus"))
        .agg(F.count(F.lit(1)).alias("stops_served"))
    )
    joined = stats.join(served, stats["bus_number"].eqNullSafe(served["served_bus"]), "left")
    return joined.select(
        "bus_number",
        "route_count",
        F.coalesce(F.col("stops_served"), F.lit(0)).alias("stops_served"),
        "avg_travel",
        "min_travel",
        "max_travel",
    )


def stop_bus_counts(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Per distinct stop id: distinct bus numbers (NULL is one value) among the
    route rows touching it; 0 when none does."""
    per_stop = (
        endpoint_rows(routes, "bus_number")
        .select("stop_id", "bus_number")
        .distinct()
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("bus_count"))
    )
    ids = stops.select("stop_id").distinct()
    return ids.join(per_stop, "stop_id", "left").select(
        "stop_id", F.coalesce(F.col("bus_count"), F.lit(0)).cast("long").alias("bus_count")
    )
