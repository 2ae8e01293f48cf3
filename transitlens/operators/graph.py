"""The stop graph: nodes, edges, sizes and the map layers.

Two views of the routes exist side by side:

* the *multigraph* -- ``routes`` as they are -- feeds degrees and density;
* the *simple graph* -- one edge per ordered stop pair, keeping the attributes of
  the pair's row with the highest ``route_id`` -- feeds node/edge counts and the
  map. Degrees and density never come from it.

Nodes are all non-NULL ids among ``stops.stop_id``, ``routes.from_stop`` and
``routes.to_stop``. A node's attributes come from one stops row chosen by a fixed
rule, so repeated stop ids never multiply nodes. All steps are aggregations with
map-side partial aggregation and joins of tables already hash-partitioned on
``stop_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import classes as C
from transitlens.operators.connectivity import endpoint_counts
from transitlens.operators.single_row import attach


def stop_attributes(stops: DataFrame) -> DataFrame:
    """One row per stop id: name, latitude and longitude of the row with the
    smallest name (code point order, NULL last), then smallest latitude, then
    smallest longitude (NULL last); plus ``known`` = true."""
    key = F.struct(
        F.col("stop_name").isNull().alias("n0"),
        F.col("stop_name").alias("n1"),
        F.col("latitude").isNull().alias("a0"),
        F.col("latitude").alias("a1"),
        F.col("longitude").isNull().alias("o0"),
        F.col("longitude").alias("o1"),
    )
    best = stops.groupBy("stop_id").agg(F.min(key).alias("b"))
    return best.select(
        "stop_id",
        F.col("b.n1").alias("stop_name"),
        F.col("b.a1").alias("latitude"),
        F.col("b.o1").alias("longitude"),
        F.lit(True).alias("known"),
    )


def node_table(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per graph node: ``stop_id, stop_name, latitude, longitude,
    total_connections``. A node missing from stops has NULL attributes and total 0
    even when routes touch it."""
    attrs = stop_attributes(stops)
    counts = endpoint_counts(routes)
    joined = attrs.join(counts, "stop_id", "full")
    total = F.when(
        F.col("known"), F.coalesce(F.col("outgoing") + F.col("incoming"), F.lit(0))
    ).otherwise(F.lit(0))
    return joined.select(
        "stop_id", "stop_name", "latitude", "longitude", total.cast("int").alias("total_connections")
    )


def graph_vertices(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per graph node with the attributes of its chosen stops row."""
    return node_table(stops, routes).select("stop_id", "stop_name", "latitude", "longitude")


def vertex_degrees(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Degree per node, computed from the route rows (multigraph), 0 for nodes
    missing from stops. Only the distinct stop ids are needed, not their names."""
    ids = stops.select("stop_id").distinct().withColumn("known", F.lit(True))
    joined = ids.join(endpoint_counts(routes), "stop_id", "full")
    total = F.when(
        F.col("known"), F.coalesce(F.col("outgoing") + F.col("incoming"), F.lit(0))
    ).otherwise(F.lit(0))
    return joined.select("stop_id", total.cast("int").alias("total_connections"))


def node_sizes(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Degree and drawing size of every graph node."""
    return vertex_degrees(stops, routes).withColumn("node_size", C.node_size("total_connections"))


def graph_edges(routes: DataFrame) -> DataFrame:
    """One edge per ordered non-NULL stop pair; bus and time of the row with the
    highest ``route_id``, NULL values kept. ``max_by`` keeps a hash aggregate."""
    pairs = routes.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull())
    return pairs.groupBy("from_stop", "to_stop").agg(
        F.max_by("bus_number", "route_id").alias("bus_number"),
        F.max_by("travel_time", "route_id").alias("travel_time"),
    )


def node_ids(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """``stop_id``: every graph node once -- the non-NULL stop ids united with the
    route endpoints (taken from the per-stop endpoint counts)."""
    endpoint_ids = endpoint_counts(routes).select("stop_id")
    return stops.select("stop_id").where(F.col("stop_id").isNotNull()).unionByName(endpoint_ids).distinct()


def graph_size(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """One row: ``node_count, edge_count``.

    Route endpoints are taken from the per-stop endpoint counts -- the same
    aggregation the connectivity table uses, so a plan holding both computes it
    once -- and united with the stop ids; edges are the distinct non-NULL
    ordered pairs."""
    nodes = node_ids(stops, routes).agg(F.count(F.lit(1)).alias("node_count"))
    pairs = routes.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull()).select(
        "from_stop", "to_stop"
    ).distinct()
    edges = pairs.agg(F.count(F.lit(1)).alias("edge_count"))
    return attach(nodes, edges)


def edge_style(routes: DataFrame) -> DataFrame:
    """Travel time, colour and width of every graph edge."""
    edges = graph_edges(routes)
    return edges.select(
        "from_stop",
        "to_stop",
        "travel_time",
        C.edge_color("travel_time").alias("edge_color"),
        C.edge_width("travel_time").alias("edge_width"),
    )


def map_edges(routes: DataFrame) -> DataFrame:
    """Edge layer of the network map: every graph edge with band, colour and width."""
    edges = graph_edges(routes)
    return edges.select(
        "from_stop",
        "to_stop",
        "bus_number",
        "travel_time",
        C.time_band("travel_time").alias("time_band"),
        C.edge_color("travel_time").alias("edge_color"),
        C.edge_width("travel_time").alias("edge_width"),
    )


def map_nodes(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Node layer of the network map: position, degree, class, size and colour."""
    nodes = node_table(stops, routes)
    return nodes.select(
        "stop_id",
        "stop_name",
        "latitude",
        "longitude",
        "total_connections",
        C.accessibility("total_connections").alias("accessibility"),
        C.node_size("total_connections").alias("node_size"),
        C.accessibility_color("total_connections").alias("node_color"),
    )


#: Deepest zoom level of the map tiles, and the latitude (degrees) where the square world map ends.
TILE_ZOOM = 14
_MAP_END = 85.0511


def map_tiles(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """The network map summed up in square Web Mercator tiles, for networks too large to draw.

    ``zoom, tile_x, tile_y, stop_count, isolated_stops, main_stop`` for every tile with stops
    from zoom 0 (the whole world) to ``TILE_ZOOM``; the main stop has the most connections,
    ties to the smallest id. Stops without a usable position (missing, out of range, or 0, 0)
    are left out. Stops are summed up once, at the deepest level; the tiles above add up those."""
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    phi = F.radians(F.greatest(F.lit(-_MAP_END), F.least(F.lit(_MAP_END), lat)))
    side = 1 << TILE_ZOOM
    x = F.least(F.floor(side * (lon + 180) / 360), F.lit(side - 1))
    y = F.floor(side * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2)
    deepest = (
        node_table(stops, routes).where(placed)
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            F.count(F.lit(1)).alias("stop_count"),
            F.count_if(C.accessibility("total_connections") == "isolated").alias("isolated_stops"),
            F.min(F.struct((-F.col("total_connections")).alias("rank"), "stop_id")).alias("main"),
        )
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(TILE_ZOOM))).alias("zoom")
    up = f"cast({TILE_ZOOM} - zoom as int)"
    return (
        deepest.select("*", levels)
        .groupBy("zoom", F.expr(f"cast(shiftright(x, {up}) as int)").alias("tile_x"), F.expr(f"cast(shiftright(y, {up}) as int)").alias("tile_y"))
        .agg(F.sum("stop_count").alias("stop_count"), F.sum("isolated_stops").alias("isolated_stops"), F.min("main").alias("main"))
        .select("zoom", "tile_x", "tile_y", "stop_count", "isolated_stops", F.col("main.stop_id").alias("main_stop"))
    )
