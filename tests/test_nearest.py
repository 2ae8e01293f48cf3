"""Nearest well-connected stops against measuring all distances."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from transitlens.operators.graph import stop_attributes
from transitlens.operators.nearest import LEVELS, _in_space, _pyramid, cells_within_reach, nearest_places, suggested_links
from transitlens.sources import schemas, tables


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    square = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(square)))


def _check(got, here, places):
    """Whether ``got`` (id, distance) is the nearest of ``places``, by id, up to rounding."""
    best = min(_km(here, p) for p in places.values())
    assert got[1] == pytest.approx(best, rel=1e-6, abs=1e-6) and _km(here, places[got[0]]) == pytest.approx(best, rel=1e-6, abs=1e-6)
    assert all(i >= got[0] for i, p in places.items() if p == places[got[0]])


def test_nearest_across_poles_and_the_date_line(spark):
    draw = random.Random(2)

    def somewhere():
        middle = draw.choice([(90, 0), (-89.9, 50), (0, 180), (48.2, 16.4), (0, 0)])
        lat, lon = middle[0] + draw.gauss(0, 0.3), middle[1] + draw.gauss(0, 0.3)
        return max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180

    places = {i: somewhere() for i in range(400)}
    places |= {1000 + i: places[i] for i in range(0, 400, 7)} | {2000: (0.0, 180.0), 2001: (90.0, 12.0)}
    searches = {i: somewhere() for i in range(300)} | {300: (0.0, -180.0), 301: (90.0, -5.0), 302: places[5], 303: (-45.0, -100.0)}
    frames = [spark.createDataFrame([(i, *p) for i, p in x.items()], "id long, latitude double, longitude double") for x in (searches, places)]
    got = {(r.latitude, r.longitude): (r.nearest, r.distance_km) for r in nearest_places(*frames).collect()}
    assert set(got) == set(searches.values())
    for here, found in got.items():
        _check(found, here, places)


def test_links_of_the_odd_tables(spark, odd_dir):
    stops, routes = tables.read_network(spark, odd_dir)
    ends = [e for r in routes.collect() for e in (r.from_stop, r.to_stop)]
    at = {r.stop_id: (r.latitude, r.longitude) for r in stop_attributes(stops).collect()}
    totals = dict.fromkeys(at, 0)
    for end in ends:
        if end in totals:
            totals[end] += 1
    usable = {i: p for i, p in at.items() if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180 and p != (0, 0)}
    connected = {i: p for i, p in usable.items() if totals[i] >= 6}
    got = suggested_links(stops, routes).collect()
    assert sorted(r.stop_id for r in got) == sorted(i for i, n in totals.items() if n <= 2)
    for row in got:
        if row.stop_id in usable:
            _check((row.link_to, row.distance_km), usable[row.stop_id], connected)
        else:
            assert row.link_to is None and row.distance_km is None


def test_no_well_connected_stop(spark):
    stops = spark.createDataFrame([(1, "a", 1.0, 2.0), (1, "b", 3.0, 4.0), (2, None, None, 2.0)], schemas.STOPS)
    got = suggested_links(stops, spark.createDataFrame([], schemas.ROUTES))
    assert sorted(map(tuple, got.collect())) == [(1, None, None), (2, None, None)]
    assert suggested_links(stops.where(F.lit(False)), spark.createDataFrame([], schemas.ROUTES)).count() == 0


def test_few_cells_are_compared_in_a_crowded_town(spark):
    draw = random.Random(4)
    # Searches in, beside and far from a town of made-up places, about 60 metres apart.
    town = [(i, 48 + draw.random() * 0.05, 16 + draw.random() * 0.05) for i in range(6000)]
    around = [(i, 48 + draw.random() * 0.07, 16 + draw.random() * 0.07) for i in range(500)] + [(500, -20.0, 30.0)]
    points = [_in_space(spark.createDataFrame(x, "id long, latitude double, longitude double")) for x in (around, town)]
    cells = cells_within_reach(points[0], points[1].checkpoint())
    assert len(set(map(tuple, cells.select("latitude", "longitude").collect()))) == 501
    assert cells.count() < 8 * 501


def test_cells_with_few_places_are_not_divided(spark):
    draw = random.Random(5)
    # A made-up town with places about 60 metres apart, and one more with 200 places at a crossing.
    town = [(i, 48 + draw.random() * 0.05, 16 + draw.random() * 0.05) for i in range(6000)]
    crossing = [(10_000 + i, 48.2 + draw.random() * 0.0003, 16.2 + draw.random() * 0.0003) for i in range(200)]
    last = [
        max(_pyramid(_in_space(spark.createDataFrame(x, "id long, latitude double, longitude double"))))
        for x in (town[:50], town, town + crossing)
    ]
    assert last[0] < last[1] < last[2] == LEVELS


def test_repeated_ids_shared_positions_and_missing_ones(spark):
    # Made-up stops: 1 is listed twice, 2 and 3 share a position, as do the hubs 8 and 9, and 4 has none.
    stops = [(1, "b", 10.0, 10.0), (1, "a", 50.0, 10.0), (2, None, 50.1, 10.0), (3, "c", 50.1, 10.0), (4, "d", None, 10.0)]
    hubs = [(9, "h", 50.2, 10.0), (8, "h", 50.2, 10.0), (7, "h", 10.0, 10.1), (6, "h", 0.0, 0.0)]
    routes = [(i, hub, hub, None, None) for i, hub in enumerate([6, 7, 8, 9] * 3)] + [(99, None, 1, 1, 1)]
    got = suggested_links(spark.createDataFrame(stops + hubs, schemas.STOPS), spark.createDataFrame(routes, schemas.ROUTES))
    found = {r.stop_id: (r.link_to, r.distance_km and round(r.distance_km, 2)) for r in got.collect()}
    assert found == {1: (8, 22.24), 2: (8, 11.12), 3: (8, 11.12), 4: (None, None)}
