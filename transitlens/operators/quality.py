"""Data-quality operators: the defects of the input that change the results.

Unknown endpoints are found from the totals of each endpoint, one row per stop id, so
a stop that very many routes share is no more work than others. Only where the route rows
themselves are asked for are those totals, checkpointed first, joined back to them. Pair
questions (repeated pairs, one-way links) are single aggregations with map-side
partial aggregation, never self joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.connectivity import endpoint_counts, endpoint_rows, isolated_stop_ids
from transitlens.operators.single_row import attach
from transitlens.plans.workspace import ensure_checkpoint_dir


def _stop_ids(stops: DataFrame) -> DataFrame:
    return stops.select("stop_id").distinct()


def unknown_endpoints(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """``stop_id, outgoing, incoming`` for every non-NULL endpoint that equals no stop id."""
    return endpoint_counts(routes).join(_stop_ids(stops), "stop_id", "left_anti")


def routes_to_unknown_stops(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Route rows with a non-NULL endpoint missing from stops, with
    ``unknown_end`` 'from', 'to' or 'both'."""
    ensure_checkpoint_dir(routes.sparkSession)
    unknown = unknown_endpoints(routes, stops).select("stop_id").checkpoint()
    ends = endpoint_rows(routes, "route_id", "from_stop", "to_stop").join(unknown, "stop_id")
    per_route = ends.groupBy("route_id", "from_stop", "to_stop").agg(
        F.max("is_from").alias("f"), F.max("is_to").alias("t")
    )
    end = F.when((F.col("f") == 1) & (F.col("t") == 1), "both").when(F.col("f") == 1, "from").otherwise("to")
    return per_route.select("route_id", "from_stop", "to_stop", end.alias("unknown_end"))


def route_quality_summary(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """One row of defect counts over the route rows."""
    f, t = F.col("from_stop"), F.col("to_stop")
    basic = routes.agg(
        F.count(F.lit(1)).alias("total_routes"),
        F.count_if(f.isNull()).alias("null_from"),
        F.count_if(t.isNull()).alias("null_to"),
        F.count_if(f.isNotNull() & (f == t)).alias("self_loops"),
        F.count_if(F.col("bus_number").isNull()).alias("null_bus"),
        F.count_if(F.col("travel_time").isNull()).alias("null_time"),
        F.count_if(F.col("travel_time") <= 0).alias("nonpositive_time"),
        F.count_if(f.isNotNull() & t.isNotNull()).alias("_pair_rows"),
    )
    unknown = unknown_endpoints(routes, stops).agg(
        F.coalesce(F.sum("outgoing"), F.lit(0)).cast("long").alias("unknown_from"),
        F.coalesce(F.sum("incoming"), F.lit(0)).cast("long").alias("unknown_to"),
    )
    pairs = (
        routes.where(f.isNotNull() & t.isNotNull())
        .select("from_stop", "to_stop")
        .distinct()
        .agg(F.count(F.lit(1)).alias("_pairs"))
    )
    row = attach(basic, unknown, pairs)
    return row.select(
        "total_routes",
        "null_from",
        "null_to",
        "unknown_from",
        "unknown_to",
        "self_loops",
        "null_bus",
        "null_time",
        "nonpositive_time",
        (F.col("_pair_rows") - F.col("_pairs")).alias("repeated_pair_rows"),
    )


def duplicate_stop_ids(stops: DataFrame) -> DataFrame:
    """Stop ids held by two or more stops rows: ``row_count`` and ``version_count``
    (distinct name/latitude/longitude combinations, NULL equal to NULL).

    Exact copies collapse in the first, partially aggregated grouping, so an id
    repeated very often does not skew the second one."""
    versions = stops.groupBy("stop_id", "stop_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = versions.groupBy("stop_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "stop_id", F.col("row_count").cast("long"), F.col("version_count").cast("long")
    )


def repeated_stop_pairs(routes: DataFrame) -> DataFrame:
    """Ordered non-NULL pairs served by two or more route rows, with their row
    count, distinct buses (NULL counting as one) and the highest route id."""
    pairs = routes.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull())
    per_bus = pairs.groupBy("from_stop", "to_stop", "bus_number").agg(
        F.count(F.lit(1)).alias("n"), F.max("route_id").alias("last")
    )
    per_pair = per_bus.groupBy("from_stop", "to_stop").agg(
        F.sum("n").alias("route_count"),
        F.count(F.lit(1)).alias("bus_count"),
        F.max("last").alias("last_route_id"),
    )
    return per_pair.where(F.col("route_count") >= 2).select(
        "from_stop",
        "to_stop",
        F.col("route_count").cast("long"),
        F.col("bus_count").cast("long"),
        "last_route_id",
    )


def one_way_links(routes: DataFrame) -> DataFrame:
    """Distinct ordered pairs (no self-loops) whose reverse direction no route
    serves. Each pair is keyed by its unordered form; a key seen in only one
    direction is one-way. One aggregation, no self join."""
    f, t = F.col("from_stop"), F.col("to_stop")
    links = routes.where(f.isNotNull() & t.isNotNull() & (f != t)).select(
        F.least(f, t).alias("lo"), F.greatest(f, t).alias("hi"), (f < t).alias("forward")
    )
    per_link = links.groupBy("lo", "hi").agg(
        F.min(F.col("forward").cast("int")).alias("any_back"),
        F.max(F.col("forward").cast("int")).alias("any_fwd"),
    )
    one_way = per_link.where(F.col("any_back") == F.col("any_fwd"))
    forward = F.col("any_fwd") == 1
    return one_way.select(
        F.when(forward, F.col("lo")).otherwise(F.col("hi")).alias("from_stop"),
        F.when(forward, F.col("hi")).otherwise(F.col("lo")).alias("to_stop"),
    )


def shared_corridors(routes: DataFrame) -> DataFrame:
    """Unordered stop pairs (both ends known to the route rows, not a self-loop)
    served by two or more distinct bus numbers: ``stop_a < stop_b``, the number of
    distinct non-NULL buses and of all route rows in either direction. These are the
    corridors where riders can switch lines. Partial aggregation on
    (pair, bus) collapses busy pairs before the second grouping."""
    f, t = F.col("from_stop"), F.col("to_stop")
    links = routes.where(f.isNotNull() & t.isNotNull() & (f != t)).select(
        F.least(f, t).alias("stop_a"), F.greatest(f, t).alias("stop_b"), "bus_number"
    )
    per_bus = links.groupBy("stop_a", "stop_b", "bus_number").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_bus.groupBy("stop_a", "stop_b").agg(
        F.count("bus_number").alias("bus_count"), F.sum("n").cast("long").alias("route_count")
    )
    return per_pair.where(F.col("bus_count") >= 2)


def isolated_stop_routes(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Route rows that touch an isolated stop id (total connections at most 2).

    Such a stop has at most two route rows, so its least and its greatest ``route_id``
    name them all. Routes are joined by those ids, of which none is frequent, and a route
    touching two isolated stops is kept once."""
    cols = ["route_id", "from_stop", "to_stop", "bus_number", "travel_time"]
    ids = endpoint_rows(routes, "route_id").groupBy("stop_id").agg(
        F.min("route_id").alias("least"), F.max("route_id").alias("greatest")
    )
    touching = ids.join(isolated_stop_ids(stops, routes), "stop_id", "left_semi").select(
        "stop_id", F.explode(F.array_distinct(F.array("least", "greatest"))).alias("route_id")
    )
    hits = routes.join(touching, "route_id").where("stop_id in (from_stop, to_stop)")
    return hits.select(*cols).dropDuplicates(["route_id"])


def batch_starts(route_batches: DataFrame) -> DataFrame:
    """``batch_no, first_received``: when each batch started arriving."""
    return route_batches.groupBy("batch_no").agg(F.min("received_at").alias("first_received"))


def late_batch_rows(route_batches: DataFrame) -> DataFrame:
    """Distinct (batch_no, seq) rows received after the next batch (batch_no + 1)
    had started arriving. The start table has one row per batch; the join with
    the rows is planned by adaptive execution from its measured size."""
    starts = batch_starts(route_batches)
    nxt = starts.select(
        (F.col("batch_no") - 1).alias("batch_no"), F.col("first_received").alias("next_batch_start")
    )
    late = route_batches.join(nxt, "batch_no").where(F.col("received_at") > F.col("next_batch_start"))
    return late.select("batch_no", "seq", "received_at", "next_batch_start").dropDuplicates(["batch_no", "seq"])



# Travel times above this many minutes are treated as placeholders or errors (a
# single hop of more than ten hours).
MAX_PLAUSIBLE_MINUTES = 600


def travel_time_outliers(routes: DataFrame, max_minutes: int = MAX_PLAUSIBLE_MINUTES) -> DataFrame:
    """Route rows whose travel time cannot be a real hop: missing, zero or
    negative, or above ``max_minutes``; ``issue`` says which."""
    t = F.col("travel_time")
    issue = (
        F.when(t.isNull(), F.lit("missing"))
        .when(t <= 0, F.lit("not positive"))
        .when(t > max_minutes, F.lit("too long"))
    )
    flagged = routes.select("route_id", "from_stop", "to_stop", "bus_number", "travel_time", issue.alias("issue"))
    return flagged.where(F.col("issue").isNotNull())


def duplicate_batch_rows(route_batches: DataFrame) -> DataFrame:
    """(batch_no, seq) keys delivered more than once, with how many copies
    arrived and the first and last arrival. Partial aggregation collapses the
    copies before the shuffle."""
    per_key = route_batches.groupBy("batch_no", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where(F.col("copies") >= 2)


# A stop whose coordinates lie more than this many degrees from the network's
# centre, while the same pair swapped lies within it, is reported as swapped.
SWAP_RADIUS_DEGREES = 5.0


def stop_coordinate_issues(stops: DataFrame, radius: float = SWAP_RADIUS_DEGREES) -> DataFrame:
    """Stops rows whose coordinates cannot be drawn as they are: ``missing`` (either
    value NULL), ``zero`` (both 0), ``out of range`` (beyond +-90 / +-180) or
    ``swapped`` (far from the network's centre, but near it with latitude and
    longitude exchanged). The centre is the median of the usable coordinates,
    from mergeable quantile summaries, so it costs one aggregation."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = (lat == 0) & (lon == 0)
    out_of_range = (F.abs(lat) > 90) | (F.abs(lon) > 180)
    usable = stops.where(~missing & ~zero & ~out_of_range)
    centre = usable.agg(
        F.percentile_approx("latitude", 0.5).alias("c_lat"), F.percentile_approx("longitude", 0.5).alias("c_lon")
    )
    near = (F.abs(lat - F.col("c_lat")) <= radius) & (F.abs(lon - F.col("c_lon")) <= radius)
    near_swapped = (F.abs(lon - F.col("c_lat")) <= radius) & (F.abs(lat - F.col("c_lon")) <= radius)
    issue = (
        F.when(missing, F.lit("missing"))
        .when(zero, F.lit("zero"))
        .when(out_of_range, F.lit("out of range"))
        .when(~near & near_swapped, F.lit("swapped"))
    )
    flagged = attach(stops, centre).select(
        "stop_id", "stop_name", "latitude", "longitude", issue.alias("issue")
    )
    return flagged.where(F.col("issue").isNotNull())
