"""One function per query, each taking ``(spark, data_dir)`` and returning a
DataFrame.

``data_dir`` holds the network tables as ``<name>.parquet`` (see
``sources.tables``). Queries that write outputs (exports, ingest, streaming) put
them in a new folder under the shared folder named by ``spark.checkpoint.dir``
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.assemble import append_to_routes
from transitlens.functions import classes as C
from transitlens.operators import approx as approx_ops
from transitlens.operators import nearest, spanning, transfers
from transitlens.operators import components as component_ops
from transitlens.operators import connectivity as conn_ops
from transitlens.operators import graph as graph_ops
from transitlens.operators import lines as line_ops
from transitlens.operators import paths as path_ops
from transitlens.operators import quality as quality_ops
from transitlens.operators import routes as route_ops
from transitlens.operators.numbering import preview
from transitlens.plans import jobs, release, summary
from transitlens.plans.workspace import run_dir
from transitlens.sources import tables
from transitlens.sources.type_inference import infer_column_types


def _network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_network(spark, data_dir)


def _conn(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, routes = _network(spark, data_dir)
    return conn_ops.stop_connectivity(stops, routes)


# Connectivity -----------------------------------------------------------------


def stop_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing, incoming and total route counts for every stops row, stops without routes included."""
    return _conn(spark, data_dir)


def stops_with_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stops row with the number of route rows leaving it."""
    return conn_ops.stops_with_outgoing(*_network(spark, data_dir))


def stops_with_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stops row with the number of route rows reaching it."""
    return conn_ops.stops_with_incoming(*_network(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows per from_stop value, unknown and NULL values included."""
    return conn_ops.out_degree(tables.read_routes(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows per to_stop value, unknown and NULL values included."""
    return conn_ops.in_degree(tables.read_routes(spark, data_dir))


def classify_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connectivity counts of every stops row with its accessibility class."""
    return conn_ops.classify_accessibility(_conn(spark, data_dir))


def stop_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop id to name lookup, rows exactly as stored."""
    return conn_ops.stop_labels(tables.read_stops(spark, data_dir))


def isolated_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows with at most 2 connections."""
    return conn_ops.isolated_stops(_conn(spark, data_dir))


def low_access_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows with exactly 3 connections."""
    return conn_ops.low_access_stops(_conn(spark, data_dir))


def medium_access_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows with 4 or 5 connections."""
    return conn_ops.medium_access_stops(_conn(spark, data_dir))


def high_access_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows with 6 or more connections."""
    return conn_ops.high_access_stops(_conn(spark, data_dir))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, maximum and minimum total connections over all stops rows."""
    return conn_ops.degree_stats(_conn(spark, data_dir))


def accessibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stops rows per accessibility class, in one row."""
    return conn_ops.accessibility_summary(_conn(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stops rows have each total number of connections."""
    return conn_ops.degree_distribution(_conn(spark, data_dir))


def coverage_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of isolated stops rows and the matching network advice."""
    return conn_ops.coverage_recommendation(_conn(spark, data_dir))


def main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most connected stops row (ties to the smallest stop id, then name)."""
    return conn_ops.main_hub(_conn(spark, data_dir))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most connected stops rows, ranked 1 to 5."""
    return conn_ops.top_hubs(_conn(spark, data_dir), 5).select(
        "rank", "stop_id", "stop_name", "outgoing", "incoming", "total_connections"
    )


def top_hubs_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-connected stops with their accessibility class."""
    hubs = conn_ops.top_hubs(_conn(spark, data_dir), 5)
    return hubs.select(
        "rank",
        "stop_id",
        "stop_name",
        "outgoing",
        "incoming",
        "total_connections",
        C.accessibility("total_connections").alias("accessibility"),
    )


def connectivity_chart_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows numbered from 0, least connected first (the bar chart order)."""
    stops, routes = _network(spark, data_dir)
    tagged = stops.withColumn("_row", F.monotonically_increasing_id())
    conn = conn_ops.stop_connectivity(tagged, routes, carry=("_row",))
    return conn_ops.connectivity_chart_order(conn, tie="_row")


def accessibility_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart colour of every stops row's accessibility class."""
    conn = _conn(spark, data_dir)
    return conn.select("stop_id", "total_connections", C.accessibility_color("total_connections").alias("color"))


def accessibility_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity word of every stops row's accessibility class."""
    conn = _conn(spark, data_dir)
    return conn.select(
        "stop_id", "total_connections", C.accessibility_severity("total_connections").alias("severity")
    )


def hub_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label of every stops row with its connection counts."""
    conn = _conn(spark, data_dir)
    label = C.hub_label("stop_name", "stop_id", "total_connections", "outgoing", "incoming")
    return conn.select("stop_id", label.alias("label"))


# Routes and buses ---------------------------------------------------------------


def travel_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, longest and shortest travel time over all route rows."""
    return route_ops.travel_time_stats(tables.read_routes(spark, data_dir))


def unique_bus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct bus numbers, NULL counting as one."""
    return route_ops.unique_bus_count(tables.read_routes(spark, data_dir))


def bus_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows per bus number, NULL buses forming one group."""
    return route_ops.bus_frequency(tables.read_routes(spark, data_dir))


def bus_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bus number with its route count and position, busiest first."""
    return route_ops.bus_frequency_ranking(tables.read_routes(spark, data_dir))


def most_active_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus number with the most route rows."""
    return route_ops.most_active_bus(tables.read_routes(spark, data_dir))


def busiest_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five bus numbers with the most route rows, ranked 1 to 5."""
    return route_ops.busiest_buses(tables.read_routes(spark, data_dir), 5).select(
        "rank", "bus_number", "route_count"
    )


def classify_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel-time band of every route row."""
    return route_ops.classify_travel_time(tables.read_routes(spark, data_dir))


def travel_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows in each travel-time band (short, medium, long)."""
    return route_ops.travel_band_counts(tables.read_routes(spark, data_dir))


def routes_with_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route row with the names of its two endpoints."""
    stops, routes = _network(spark, data_dir)
    return route_ops.routes_with_stop_names(routes, stops)


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three slowest single hops with the names of their stops."""
    stops, routes = _network(spark, data_dir)
    return route_ops.longest_routes(routes, stops, 3)


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quickest single hops with the names of their stops."""
    stops, routes = _network(spark, data_dir)
    return route_ops.shortest_routes(routes, stops, 3)


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label of every route row: bus, stops and time."""
    stops, routes = _network(spark, data_dir)
    return route_ops.route_labels(routes, stops)


def bus_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus number: route rows, stops served and travel-time statistics."""
    return route_ops.bus_line_profile(tables.read_routes(spark, data_dir))


def stop_bus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bus numbers serving each stop id (transfer choice)."""
    stops, routes = _network(spark, data_dir)
    return route_ops.stop_bus_counts(stops, routes)


def stops_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stops rows by id, name and coordinates."""
    stops = tables.read_stops(spark, data_dir)
    order = [
        F.asc("stop_id"),
        F.asc_nulls_last("stop_name"),
        F.asc_nulls_last("latitude"),
        F.asc_nulls_last("longitude"),
    ]
    return preview(stops, order, 5)


def routes_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five route rows with the smallest route ids."""
    return preview(tables.read_routes(spark, data_dir), [F.asc("route_id")], 5)


# Graph ----------------------------------------------------------------------------


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One graph node per stop id, endpoints missing from stops included."""
    return graph_ops.graph_vertices(*_network(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per ordered stop pair, with the last route row's bus and time."""
    return graph_ops.graph_edges(tables.read_routes(spark, data_dir))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of graph nodes and edges."""
    return graph_ops.graph_size(*_network(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total connections of every graph node, 0 for nodes missing from stops."""
    return graph_ops.vertex_degrees(*_network(spark, data_dir))


def node_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawing size of every graph node from its connections."""
    return graph_ops.node_sizes(*_network(spark, data_dir))


def edge_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour and width of every graph edge from its travel time."""
    return graph_ops.edge_style(tables.read_routes(spark, data_dir))


def map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node layer of the network map: position, degree, class, size and colour."""
    return graph_ops.map_nodes(*_network(spark, data_dir))


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge layer of the network map: time band, colour and width."""
    return graph_ops.map_edges(tables.read_routes(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops summed up in square map tiles at every zoom level."""
    return graph_ops.map_tiles(*_network(spark, data_dir))


def stop_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected part of every graph node, with the part's size."""
    return component_ops.stop_components(*_network(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least travel time from the main hub to every reachable stop."""
    return path_ops.hub_travel_times(*_network(spark, data_dir))


def hub_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops the main hub reaches within 30, 60 and 90 minutes, and their share."""
    return path_ops.hub_reachability(*_network(spark, data_dir))


# Data quality --------------------------------------------------------------------


def route_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the route defects that change the results."""
    stops, routes = _network(spark, data_dir)
    return quality_ops.route_quality_summary(routes, stops)


def routes_to_unknown_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows with an endpoint missing from stops, and which end."""
    stops, routes = _network(spark, data_dir)
    return quality_ops.routes_to_unknown_stops(routes, stops)


def duplicate_stop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ids held by several stops rows, with their number of versions."""
    return quality_ops.duplicate_stop_ids(tables.read_stops(spark, data_dir))


def repeated_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered stop pairs served by more than one route row."""
    return quality_ops.repeated_stop_pairs(tables.read_routes(spark, data_dir))


def one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed stop pairs served in one direction only."""
    return quality_ops.one_way_links(tables.read_routes(spark, data_dir))


def shared_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered stop pairs served by two or more bus lines, where riders can switch lines."""
    return quality_ops.shared_corridors(tables.read_routes(spark, data_dir))


def union_route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes table and all delivered batches in one table, each row marked with its list and place."""
    return append_to_routes(tables.read_routes(spark, data_dir), tables.read_route_batches(spark, data_dir))


def isolated_stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows touching a stop id with at most 2 connections."""
    stops, routes = _network(spark, data_dir)
    return quality_ops.isolated_stop_routes(routes, stops)


def late_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route batch rows received after the next batch had started arriving."""
    return quality_ops.late_batch_rows(tables.read_route_batches(spark, data_dir))


def travel_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows whose travel time cannot be a real hop."""
    return quality_ops.travel_time_outliers(tables.read_routes(spark, data_dir))


def duplicate_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route batch rows delivered more than once."""
    return quality_ops.duplicate_batch_rows(tables.read_route_batches(spark, data_dir))


def stop_coordinate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops rows with missing, zero, out-of-range or swapped coordinates."""
    return quality_ops.stop_coordinate_issues(tables.read_stops(spark, data_dir))


# Summaries and reports ---------------------------------------------------------


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stops rows and route rows."""
    return summary.network_counts(*_network(spark, data_dir))


def network_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows as a percentage of all ordered stop pairs."""
    return summary.network_density(*_network(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline number of the network in one row."""
    return summary.network_summary(*_network(spark, data_dir))


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report as numbered lines of section, label and value."""
    return summary.network_report(*_network(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main hub, density, isolated stops and average connectivity in one row."""
    return summary.key_findings(*_network(spark, data_dir))


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed forms of the average degree, average travel time and density."""
    return summary.format_metric(*_network(spark, data_dir))


def connectivity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the connectivity chart with colours and the mean line."""
    stops, routes = _network(spark, data_dir)
    tagged = stops.withColumn("_row", F.monotonically_increasing_id())
    return summary.connectivity_chart(tagged, routes, tie="_row")


# Approximate statistics ----------------------------------------------------------


def approx_unique_bus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct bus numbers (HyperLogLog)."""
    return approx_ops.approx_unique_bus_count(tables.read_routes(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stop connections."""
    return approx_ops.approx_degree_quantiles(_conn(spark, data_dir))


def approx_travel_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of travel time."""
    return approx_ops.approx_travel_time_quantiles(tables.read_routes(spark, data_dir))


# Jobs that write outputs ---------------------------------------------------------


def network_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis export job into a new shared folder; returns the ranking it wrote."""
    return jobs.network_analysis_export(spark, data_dir, run_dir(spark, "network_analysis_export"))


def network_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all results of the analysis as one release; returns its manifest."""
    return release.publish_release(*_network(spark, data_dir), run_dir(spark, "network_release"))


def network_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number route batch rows into routes and export stops and routes; returns the routes written."""
    return jobs.network_dataset_build(spark, data_dir, run_dir(spark, "network_dataset_build"))


def routes_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update routes with the newest delivered travel times and add new hops; returns the table written."""
    return jobs.merge_route_batches(spark, data_dir, run_dir(spark, "routes_batch_merge"))


def stops_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported stops files; returns the accepted rows, rejected lines go to quarantine."""
    lines = tables.read_stop_file_lines(spark, data_dir)
    return jobs.ingest_stop_files(spark, lines, run_dir(spark, "stops_csv_ingest"))


def routes_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported routes files; returns the accepted rows, rejected lines go to quarantine."""
    lines = tables.read_route_file_lines(spark, data_dir)
    return jobs.ingest_route_files(spark, lines, run_dir(spark, "routes_csv_ingest"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types that the values of each exported CSV file suggest, to spot damaged exports."""
    kinds = {"stops": tables.read_stop_file_lines(spark, data_dir), "routes": tables.read_route_file_lines(spark, data_dir)}
    found = [infer_column_types(lines).select(F.lit(kind).alias("source"), "*") for kind, lines in kinds.items()]
    return found[0].unionByName(found[1])


# Links and importance ----------------------------------------------------------------


def suggested_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every isolated stop, the nearest well-connected stop to link it to."""
    return nearest.suggested_links(*_network(spark, data_dir))


def hub_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest bus rides from the main hub to every stop that can be reached."""
    return transfers.hub_transfers(*_network(spark, data_dir))


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose loss would cut stops off, and how many stops each would cut off."""
    return spanning.critical_links(tables.read_routes(spark, data_dir))


def backbone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest links that keep all connected stops connected, at the least total travel time."""
    return spanning.backbone_links(tables.read_routes(spark, data_dir))


# Bus lines -------------------------------------------------------------------------


def line_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered stop sequences of each bus line, put together from its hops."""
    return line_ops.line_sequences(tables.read_line_hops(spark, data_dir))


# Streaming -------------------------------------------------------------------------
