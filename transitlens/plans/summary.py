"""Composite outputs: headline numbers, the text report and chart data.

Everything is assembled from one-row aggregates. Aggregates over the same input
are fused into one ``agg`` (stop count, degree statistics and class counts all
come from one pass over the connectivity table; route count, distinct buses, the
busiest bus and travel-time statistics all come from one per-bus aggregate), and
the one-row results are attached to each other by joins
(``single_row.attach``). The main hub and the most active bus may be missing
(empty input); they then give NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import classes as C
from transitlens.operators import connectivity as conn_ops
from transitlens.operators import graph as graph_ops
from transitlens.operators import routes as route_ops
from transitlens.operators.numbering import top_k
from transitlens.operators.single_row import attach


def density(total_routes: Column, total_stops: Column) -> Column:
    """Route rows as a percentage of all ordered stop pairs, in double arithmetic
    (no integer overflow); NULL below two stops."""
    s = total_stops.cast("double")
    pct = total_routes.cast("double") / (s * (s - F.lit(1.0))) * F.lit(100.0)
    return F.when(total_stops >= 2, pct)


def network_counts(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """One row: stops rows and route rows."""
    a = stops.agg(F.count(F.lit(1)).alias("total_stops"))
    b = routes.agg(F.count(F.lit(1)).alias("total_routes"))
    return attach(a, b)


def network_density(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """One row: route rows as a percentage of all ordered stop pairs."""
    counts = network_counts(stops, routes)
    return counts.select(density(F.col("total_routes"), F.col("total_stops")).alias("density_pct"))


def network_summary(stops: DataFrame, routes: DataFrame, *, conn: DataFrame | None = None) -> DataFrame:
    """Every headline number of the network in exactly one row. ``conn`` may pass
    an already computed connectivity table."""
    if conn is None:
        conn = conn_ops.stop_connectivity(stops, routes)
    stop_side = conn.agg(
        F.count(F.lit(1)).alias("total_stops"),
        *conn_ops.degree_aggregates(),
        *conn_ops.class_count_aggregates(),
    )
    per_bus = route_ops.bus_travel_partials(routes)
    route_side = route_ops.route_totals_from_partials(per_bus)
    sizes = graph_ops.graph_size(stops, routes)

    hub = conn_ops.main_hub(conn).select(
        *[F.col(c).alias(f"hub_{c}") for c in ("stop_id", "stop_name", "outgoing", "incoming", "total_connections")]
    )
    top = top_k(per_bus.select("bus_number", "route_count"), route_ops.bus_order(), 1, rank=None).select(
        F.col("bus_number").alias("top_bus_number"), F.col("route_count").alias("top_route_count")
    )

    row = attach(stop_side, route_side, sizes, hub, top)
    return row.select(
        "total_stops",
        "total_routes",
        "unique_buses",
        "avg_travel",
        "max_travel",
        "min_travel",
        density(F.col("total_routes"), F.col("total_stops")).alias("density_pct"),
        "node_count",
        "edge_count",
        "avg_degree",
        "max_degree",
        "min_degree",
        "high_stops",
        "medium_stops",
        "low_stops",
        "isolated_stops",
        "hub_stop_id",
        "hub_stop_name",
        "hub_outgoing",
        "hub_incoming",
        "hub_total_connections",
        "top_bus_number",
        "top_route_count",
        C.coverage_recommendation("isolated_stops").alias("recommendation"),
    )


def key_findings(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Main hub, density, isolated stops and average connectivity in one row."""
    conn = conn_ops.stop_connectivity(stops, routes)
    stop_side = conn.agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.avg("total_connections").alias("avg_degree"),
        F.count_if(F.col("total_connections") <= C.ISOLATED_MAX).alias("isolated_stops"),
    )
    route_side = routes.agg(F.count(F.lit(1)).alias("total_routes"))
    hub = conn_ops.main_hub(conn).select(
        F.col("stop_name").alias("hub_stop_name"), F.col("total_connections").alias("hub_total_connections")
    )
    row = attach(stop_side, route_side, hub)
    return row.select(
        "hub_stop_name",
        "hub_total_connections",
        density(F.col("total_routes"), F.col("total_stops")).alias("density_pct"),
        "isolated_stops",
        "avg_degree",
    )


def format_metric(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """The printed forms of the average degree, average travel time and density."""
    conn = conn_ops.stop_connectivity(stops, routes)
    stop_side = conn.agg(F.count(F.lit(1)).alias("total_stops"), F.avg("total_connections").alias("avg_degree"))
    route_side = routes.agg(F.count(F.lit(1)).alias("total_routes"), F.avg("travel_time").alias("avg_travel"))
    row = attach(stop_side, route_side)
    return row.select(
        C.format_fixed("avg_degree", 2).alias("avg_degree_text"),
        C.format_fixed("avg_travel", 2).alias("avg_travel_text"),
        C.format_fixed(density(F.col("total_routes"), F.col("total_stops")), 2).alias("density_text"),
        C.format_fixed("avg_degree", 1).alias("avg_degree_chart_text"),
    )


_STATUS = "Primary Transport Interchange"
_GRAPH_TYPE = "Directed"


def _two(c: str) -> Column:
    return C.format_fixed(c, 2)


def _line(no: int, section: str, label: str, value: Column) -> Column:
    return F.struct(
        F.lit(no).alias("line_no"),
        F.lit(section).alias("section"),
        F.lit(label).alias("label"),
        value.cast("string").alias("value"),
    )


def network_report(
    stops: DataFrame, routes: DataFrame, k: int = 5, *, conn: DataFrame | None = None
) -> DataFrame:
    """The summary report as numbered lines: ``line_no, section, label, value``.

    Sections: overview, graph, main_hub, accessibility, top_hubs (one line per top
    hub) and routes. Integers print in decimal, averages and density with two
    decimals; a NULL number gives a NULL value."""
    if conn is None:
        conn = conn_ops.stop_connectivity(stops, routes)
    s = network_summary(stops, routes, conn=conn)
    head = [
        ("overview", "Total Bus Stops", F.col("total_stops")),
        ("overview", "Total Routes", F.col("total_routes")),
        ("overview", "Unique Bus Numbers", F.col("unique_buses")),
        ("overview", "Average Travel Time", _two("avg_travel")),
        ("overview", "Network Density", _two("density_pct")),
        ("graph", "Graph Type", F.lit(_GRAPH_TYPE)),
        ("graph", "Nodes", F.col("node_count")),
        ("graph", "Edges", F.col("edge_count")),
        ("graph", "Average Degree", _two("avg_degree")),
        ("graph", "Maximum Degree", F.col("max_degree")),
        ("graph", "Minimum Degree", F.col("min_degree")),
        ("main_hub", "Name", F.col("hub_stop_name")),
        ("main_hub", "Stop ID", F.col("hub_stop_id")),
        ("main_hub", "Outgoing Routes", F.col("hub_outgoing")),
        ("main_hub", "Incoming Routes", F.col("hub_incoming")),
        ("main_hub", "Total Connections", F.col("hub_total_connections")),
        ("main_hub", "Status", F.lit(_STATUS)),
        ("accessibility", "High Accessibility Stops", F.col("high_stops")),
        ("accessibility", "Medium Accessibility Stops", F.col("medium_stops")),
        ("accessibility", "Low Accessibility Stops", F.col("low_stops")),
        ("accessibility", "Isolated Stops", F.col("isolated_stops")),
        ("accessibility", "Recommendation", F.col("recommendation")),
    ]
    first_hub_line = len(head) + 1

    hubs = conn_ops.top_hubs(conn, k)
    hub_rows = hubs.select(
        (F.col("rank") + F.lit(first_hub_line - 1)).alias("line_no"),
        F.lit("top_hubs").alias("section"),
        F.col("rank").cast("string").alias("label"),
        C.hub_label("stop_name", "stop_id", "total_connections", "outgoing", "incoming").alias("value"),
    )

    n_hubs = hubs.agg(F.count(F.lit(1)).cast("int").alias("n_hubs"))
    most_active = F.when(
        F.col("top_bus_number").isNotNull(),
        F.concat(
            F.lit("#"),
            F.col("top_bus_number").cast("string"),
            F.lit(" ("),
            F.col("top_route_count").cast("string"),
            F.lit(" routes)"),
        ),
    )
    tail = [
        ("routes", "Longest Route", F.col("max_travel")),
        ("routes", "Shortest Route", F.col("min_travel")),
        ("routes", "Most Active Bus", most_active),
    ]
    head_structs = [_line(i + 1, *spec) for i, spec in enumerate(head)]
    tail_structs = [
        F.struct(
            (F.col("n_hubs") + F.lit(first_hub_line + i)).alias("line_no"),
            F.lit(section).alias("section"),
            F.lit(label).alias("label"),
            value.cast("string").alias("value"),
        )
        for i, (section, label, value) in enumerate(tail)
    ]
    fixed_rows = attach(s, n_hubs).select(F.inline(F.array(*head_structs, *tail_structs)))
    report = fixed_rows.unionByName(hub_rows)
    return report.select(F.col("line_no").cast("int"), "section", "label", "value")


def connectivity_chart(stops: DataFrame, routes: DataFrame, *, tie: str | None = None) -> DataFrame:
    """Bars of the connectivity chart in order (position from 0, least connected
    first) with their colour, and the mean line value on every row."""
    conn = conn_ops.stop_connectivity(stops, routes, carry=(tie,) if tie else ())
    bars = conn_ops.connectivity_chart_order(conn, tie=tie)
    # The bars hold every stops row and are already materialised by the numbering,
    # so the mean is taken from them rather than recomputing the degrees.
    mean = bars.agg(F.avg("total_connections").alias("avg_degree"))
    return attach(bars, mean).select(
        "position",
        "stop_id",
        "stop_name",
        "total_connections",
        C.accessibility_color("total_connections").alias("bar_color"),
        "avg_degree",
    )
