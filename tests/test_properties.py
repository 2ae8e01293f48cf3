"""Laws that hold for any network, checked on small random ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.operators import connectivity as conn_ops
from transitlens.operators import graph as graph_ops
from transitlens.sources import schemas

stop_ids = st.integers(min_value=1, max_value=12)
route_rows = st.lists(
    st.tuples(stop_ids, stop_ids, st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(-1, 60))),
    max_size=40,
)


def _network(spark, n_stops, hops):
    stops = spark.createDataFrame([(i, f"s{i}", None, None) for i in range(1, n_stops + 1)], schemas.STOPS)
    routes = spark.createDataFrame(
        [(i + 1, a, b, bus, t) for i, (a, b, bus, t) in enumerate(hops)], schemas.ROUTES
    )
    return stops, routes


@settings(max_examples=6, deadline=None)
@given(hops=route_rows)
def test_degree_laws(spark, hops):
    stops, routes = _network(spark, 12, hops)
    conn = conn_ops.stop_connectivity(stops, routes)
    totals = conn.agg(F.sum("outgoing").alias("o"), F.sum("incoming").alias("i")).collect()[0]
    assert (totals.o or 0) == len(hops) and (totals.i or 0) == len(hops)
    classes = conn_ops.accessibility_summary(conn).collect()[0]
    assert sum(classes) == 12

    reversed_routes = routes.select(
        "route_id", F.col("to_stop").alias("from_stop"), F.col("from_stop").alias("to_stop"), "bus_number", "travel_time"
    )
    flipped = {r.stop_id: (r.incoming, r.outgoing) for r in conn_ops.stop_connectivity(stops, reversed_routes).collect()}
    assert flipped == {r.stop_id: (r.outgoing, r.incoming) for r in conn.collect()}


@settings(max_examples=6, deadline=None)
@given(hops=route_rows, parts=st.integers(1, 5))
def test_graph_laws_and_partitioning(spark, hops, parts):
    stops, routes = _network(spark, 8, hops)
    size = graph_ops.graph_size(stops, routes).collect()[0]
    assert size.edge_count <= len(hops)
    assert size.node_count >= 8
    plain = sorted(tuple(r) for r in conn_ops.stop_connectivity(stops, routes).collect())
    spread = sorted(
        tuple(r) for r in conn_ops.stop_connectivity(stops.repartition(parts), routes.repartition(parts)).collect()
    )
    assert plain == spread
