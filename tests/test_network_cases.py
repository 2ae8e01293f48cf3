"""Golden values on a small sample network and on an edge-case network built here.

The sample network has six stops, one of them without routes, and eight hops. The edge-case network has a repeated stop pair, a
self-loop, an unknown endpoint, a NULL bus, a NULL travel time, a stop without
routes and a name holding a quote and a comma.
"""

from __future__ import annotations

import pytest

from transitlens.functions import classes as C
from transitlens.operators import connectivity as conn_ops
from transitlens.operators import graph as graph_ops
from transitlens.operators import routes as route_ops
from transitlens.plans import summary
from transitlens.sources import schemas

# A network made up for the test. Connections: Harbour Gate 6, Mill Lane 4, Quarry Hill 3,
# Orchard Row 2, Signal Box 1, Ferry Slip 0.
SAMPLE_STOPS = [
    (10, "Harbour Gate", 54.10, 9.20), (20, "Mill Lane", 54.11, 9.22), (30, "Quarry Hill", 54.13, 9.21),
    (40, "Orchard Row", 54.12, 9.25), (50, "Signal Box", 54.09, 9.18), (60, "Ferry Slip", 54.08, 9.19),
]
SAMPLE_ROUTES = [
    (1, 10, 20, 4, 8), (2, 20, 10, 4, 8), (3, 10, 30, 4, 33), (4, 30, 10, 6, 31),
    (5, 10, 40, 6, 16), (6, 40, 20, 6, 15), (7, 20, 30, 9, 45), (8, 50, 10, 9, 12),
]


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE_STOPS, schemas.STOPS), spark.createDataFrame(SAMPLE_ROUTES, schemas.ROUTES)


@pytest.fixture(scope="module")
def edge(spark):
    # A network made up for the test, one defect per row.
    stops = spark.createDataFrame(
        [(1, "Alpha", 1.0, 1.0), (2, 'Pier "A", East', 2.0, 2.0), (3, "Gamma", 3.0, 3.0),
         (4, "Delta", 4.0, 4.0), (5, "Echo", 5.0, 5.0)],
        schemas.STOPS,
    )
    routes = spark.createDataFrame(
        [(1, 1, 2, 7, 15), (2, 1, 2, 8, 31), (3, 2, 1, 7, 16), (4, 1, 1, 9, 30),
         (5, 3, 99, 8, 90), (6, 4, 1, None, 15), (7, 2, 3, 7, 15), (8, 2, 3, 8, None)],
        schemas.ROUTES,
    )
    return stops, routes


def test_sample_summary(sample):
    stops, routes = sample
    s = summary.network_summary(stops, routes).collect()[0]
    assert (s.total_stops, s.total_routes, s.node_count, s.edge_count) == (6, 8, 6, 8)
    assert (s.avg_degree, s.max_degree, s.min_degree) == (pytest.approx(16 / 6), 6, 0)
    assert (s.high_stops, s.medium_stops, s.low_stops, s.isolated_stops) == (1, 1, 1, 3)
    assert (s.avg_travel, s.max_travel, s.min_travel) == (21.0, 45, 8)
    assert s.unique_buses == 3
    assert s.hub_stop_id == 10 and s.hub_total_connections == 6
    assert s.recommendation == "Add routes to isolated stops"
    assert s.density_pct == pytest.approx(8 / 30 * 100)


def test_sample_rankings(sample):
    stops, routes = sample
    conn = conn_ops.stop_connectivity(stops, routes)
    assert [r.stop_id for r in conn_ops.top_hubs(conn).orderBy("rank").collect()] == [10, 20, 30, 40, 50]
    longest = route_ops.longest_routes(routes, stops).orderBy("rank").collect()
    assert [r.route_id for r in longest] == [7, 3, 4]
    shortest = route_ops.shortest_routes(routes, stops).orderBy("rank").collect()
    assert [r.route_id for r in shortest] == [1, 2, 8]
    busiest = route_ops.busiest_buses(routes).orderBy("rank").collect()
    assert [r.bus_number for r in busiest] == [4, 6, 9]
    bands = {r.time_band: r.route_count for r in route_ops.travel_band_counts(routes).collect()}
    assert bands == {"long": 3, "medium": 1, "short": 4}


def test_sample_density_text(sample):
    stops, routes = sample
    row = summary.format_metric(stops, routes).collect()[0]
    assert (row.density_text, row.avg_degree_text, row.avg_degree_chart_text) == ("26.67", "2.67", "2.7")


def test_edge_connectivity(edge):
    stops, routes = edge
    conn = conn_ops.classify_accessibility(conn_ops.stop_connectivity(stops, routes))
    got = {r.stop_id: (r.outgoing, r.incoming, r.accessibility) for r in conn.collect()}
    assert got == {
        1: (3, 3, "high"),
        2: (3, 2, "medium"),
        3: (1, 2, "low"),
        4: (1, 0, "isolated"),
        5: (0, 0, "isolated"),
    }
    stats = conn_ops.degree_stats(conn).collect()[0]
    assert (stats.avg_degree, stats.max_degree, stats.min_degree) == (3.0, 6, 0)


def test_edge_graph(edge):
    stops, routes = edge
    size = graph_ops.graph_size(stops, routes).collect()[0]
    assert (size.node_count, size.edge_count) == (6, 6)
    edges = {(r.from_stop, r.to_stop): (r.bus_number, r.travel_time) for r in graph_ops.graph_edges(routes).collect()}
    assert edges[(1, 2)] == (8, 31)
    assert edges[(2, 3)] == (8, None)
    nodes = {r.stop_id: r for r in graph_ops.map_nodes(stops, routes).collect()}
    assert nodes[99].stop_name is None and nodes[99].total_connections == 0 and nodes[99].node_size == 300


def test_edge_routes(edge):
    stops, routes = edge
    assert summary.network_density(stops, routes).collect()[0].density_pct == pytest.approx(40.0)
    assert route_ops.unique_bus_count(routes).collect()[0].unique_buses == 4
    ranking = route_ops.bus_frequency_ranking(routes).orderBy("position").collect()
    assert [(r.bus_number, r.route_count) for r in ranking] == [(7, 3), (8, 3), (9, 1), (None, 1)]
    stats = route_ops.travel_time_stats(routes).collect()[0]
    assert stats.avg_travel == pytest.approx(212 / 7) and (stats.max_travel, stats.min_travel) == (90, 15)
    longest = route_ops.longest_routes(routes, stops).orderBy("rank").collect()
    assert [r.route_id for r in longest] == [5, 2, 4]
    assert longest[0].to_name is None and longest[0].from_name == "Gamma"
    shortest = route_ops.shortest_routes(routes, stops).orderBy("rank").collect()
    assert [r.route_id for r in shortest] == [1, 6, 7]
    bands = {r.route_id: r.time_band for r in route_ops.classify_travel_time(routes).collect()}
    assert {k for k, v in bands.items() if v == "short"} == {1, 6, 7, 8}
    assert {k for k, v in bands.items() if v == "medium"} == {3, 4}
    assert {k for k, v in bands.items() if v == "long"} == {2, 5}


def test_empty_tables(spark):
    stops = spark.createDataFrame([], schemas.STOPS)
    routes = spark.createDataFrame([], schemas.ROUTES)
    rows = summary.network_summary(stops, routes).collect()
    assert len(rows) == 1
    s = rows[0]
    assert (s.total_stops, s.total_routes, s.unique_buses, s.node_count, s.edge_count) == (0, 0, 0, 0, 0)
    assert s.avg_degree is None and s.density_pct is None and s.hub_stop_id is None and s.top_bus_number is None
    conn = conn_ops.stop_connectivity(stops, routes)
    assert conn_ops.top_hubs(conn).count() == 0
    assert conn_ops.main_hub(conn).count() == 0
    assert route_ops.travel_band_counts(routes).count() == 3
    assert summary.network_report(stops, routes).count() == 25


def test_density_below_two_stops(spark):
    stops = spark.createDataFrame([(1, "Only", None, None)], schemas.STOPS)
    routes = spark.createDataFrame([(1, 1, 1, 5, 10)], schemas.ROUTES)
    assert summary.network_density(stops, routes).collect()[0].density_pct is None


def test_fixed_point_rounds_half_to_even(spark):
    df = spark.createDataFrame([(4.625,), (2.675,), (-1234.5,), (None,)], "x double")
    got = [r.t for r in df.select(C.format_fixed("x", 2).alias("t")).collect()]
    assert got == ["4.62", "2.67", "-1234.50", None]
