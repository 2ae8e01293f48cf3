"""Quality reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

from transitlens.operators import graph, quality
from transitlens.sources import schemas


def test_coordinate_issues(spark):
    # Coordinates made up for the test: a network around 52 N 14 E plus one row
    # of each defect.
    good = [(i, f"s{i}", 52.0 + i / 100, 14.0 + i / 100) for i in range(1, 21)]
    odd = [
        (101, "no latitude", None, 14.0),
        (102, "no longitude", 52.0, None),
        (103, "zero", 0.0, 0.0),
        (104, "swapped", 14.1, 52.2),
        (105, "too far north", 95.0, 14.0),
        (106, "far away", -33.9, 18.4),
    ]
    stops = spark.createDataFrame(good + odd, schemas.STOPS)
    got = {r.stop_id: r.issue for r in quality.stop_coordinate_issues(stops).collect()}
    assert got == {101: "missing", 102: "missing", 103: "zero", 104: "swapped", 105: "out of range"}


def test_travel_time_outliers(spark):
    routes = spark.createDataFrame(
        [(1, 1, 2, 5, 10), (2, 1, 2, 5, None), (3, 2, 1, 5, 0), (4, 2, 1, 5, -1), (5, 1, 3, 5, 9999)],
        schemas.ROUTES,
    )
    got = {r.route_id: r.issue for r in quality.travel_time_outliers(routes).collect()}
    assert got == {2: "missing", 3: "not positive", 4: "not positive", 5: "too long"}


def test_late_batch_rows_with_copies_and_a_gap(spark):
    # Arrival times made up for the test: batch 2 starts at minute 10; a batch-1
    # row arrives at minute 12 (late, delivered twice); batch 4 has no batch 5.
    def t(minute):
        return dt.datetime(2026, 1, 5, 8, minute)

    rows = [
        (1, 1, 1, 2, 5, 10, t(1)),
        (1, 2, 2, 3, 5, 10, t(12)),
        (1, 2, 2, 3, 5, 10, t(12)),
        (2, 1, 3, 4, 5, 10, t(10)),
        (4, 1, 5, 6, 5, 10, t(59)),
    ]
    batches = spark.createDataFrame(rows, schemas.ROUTE_BATCHES)
    got = [(r.batch_no, r.seq) for r in quality.late_batch_rows(batches).collect()]
    assert got == [(1, 2)]


def test_node_attributes_pick_the_first_name_then_coordinates(spark):
    # Stops made up for the test: one id with several versions, one with only NULL names.
    stops = spark.createDataFrame(
        [
            (1, None, 1.0, 1.0),
            (1, "Beta", 5.0, 5.0),
            (1, "Alpha", None, 2.0),
            (1, "Alpha", 3.0, None),
            (2, None, None, 9.0),
            (2, None, 4.0, 8.0),
        ],
        schemas.STOPS,
    )
    routes = spark.createDataFrame([(1, 1, 3, 7, 10)], schemas.ROUTES)
    got = {r.stop_id: (r.stop_name, r.latitude, r.longitude) for r in graph.graph_vertices(stops, routes).collect()}
    assert got == {1: ("Alpha", 3.0, None), 2: (None, 4.0, 8.0), 3: (None, None, None)}


def test_shared_corridors(spark):
    # Routes made up for the test: pair 1-2 served by buses 5 and 6 (both
    # directions), pair 2-3 only by bus 5 plus a NULL bus, a self-loop on 4.
    routes = spark.createDataFrame(
        [
            (1, 1, 2, 5, 10),
            (2, 2, 1, 6, 10),
            (3, 1, 2, 5, 11),
            (4, 2, 3, 5, 7),
            (5, 3, 2, None, 7),
            (6, 4, 4, 8, 1),
            (7, 4, 4, 9, 1),
        ],
        schemas.ROUTES,
    )
    got = [tuple(r) for r in quality.shared_corridors(routes).collect()]
    assert got == [(1, 2, 2, 3)]


def test_shared_corridor_counts_rows_without_bus(spark):
    # Made up for the test: two buses and one row without a bus on the same pair.
    routes = spark.createDataFrame([(1, 1, 2, 7, 5), (2, 2, 1, 8, 5), (3, 1, 2, None, 5)], schemas.ROUTES)
    assert [tuple(r) for r in quality.shared_corridors(routes).collect()] == [(1, 2, 2, 3)]
