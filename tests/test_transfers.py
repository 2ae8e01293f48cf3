"""Fewest rides against a search over stops and buses in plain Python."""

from __future__ import annotations

import random
from collections import deque

from transitlens.operators import transfers
from transitlens.operators.transfers import fewest_rides, hub_transfers
from transitlens.sources import schemas, tables


def _expected(source, hops):
    leaving = {}
    for a, b, bus in hops:
        if None not in (a, b, bus):
            leaving.setdefault(a, set()).add((b, bus))
    rides, queue = {(source, None): 0}, deque([(source, None)])
    while queue:
        stop, on = state = queue.popleft()
        for to, bus in leaving.get(stop, ()):
            cost = rides[state] + (bus != on)
            if cost < rides.get((to, bus), cost + 1):
                rides[to, bus] = cost
                (queue.appendleft if bus == on else queue.append)((to, bus))
    best = {}
    for (stop, _), count in rides.items():
        best[stop] = min(count, best.get(stop, count))
    return best


def test_rides_from_the_hub(spark, odd_dir):
    stops, routes = tables.read_network(spark, odd_dir)
    got = {r.stop_id: r.rides for r in hub_transfers(stops, routes).collect()}
    assert got == _expected(101, [(r.from_stop, r.to_stop, r.bus_number) for r in routes.collect()])


def test_fewest_hops_are_not_fewest_rides(spark):
    hops = [(1, 2, 7), (2, 9, 8), (1, 3, 5), (3, 4, 5), (4, 9, 5), (9, 1, 5)]
    draw = random.Random(3)
    hops += [(100 + draw.randrange(60), 100 + draw.randrange(60), draw.randrange(9)) for _ in range(150)] + [(9, 100 + i, 3) for i in range(4)] + [(9, 160, None)]
    routes = spark.createDataFrame([(i, *h, 5) for i, h in enumerate(hops + hops[:9])], schemas.ROUTES)
    got = {r.stop_id: r.rides for r in fewest_rides(spark.createDataFrame([(1,)], "stop_id long"), routes).collect()}
    assert got == _expected(1, hops) and got[9] == 1 and max(got.values()) > 2


def test_no_stops(spark):
    routes = spark.createDataFrame([(1, 1, 2, 1, 5)], schemas.ROUTES)
    assert hub_transfers(spark.createDataFrame([], schemas.STOPS), routes).count() == 0


def test_a_round_looks_up_only_the_stops_it_reaches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(transfers, "run_dir", lambda *_: str(tmp_path / "run"))
    hops = [(i, i + 1, 1) for i in range(1, 5)] + [(1, 100 + i, 2) for i in range(50)]
    routes = spark.createDataFrame([(i, *h, 5) for i, h in enumerate(hops)], schemas.ROUTES)
    assert fewest_rides(spark.createDataFrame([(1,)], "stop_id long"), routes).count() == 55
    rounds = [spark.read.parquet(str(tmp_path / "run" / f"reached-{i}")).count() for i in range(1, 6)]
    assert rounds == [51, 1, 1, 1, 0]
