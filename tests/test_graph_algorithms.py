"""Connected parts and least travel times, checked against brute-force versions
(union-find and Dijkstra) on the collected small tables."""

from __future__ import annotations

import heapq

import pytest

from transitlens.operators import components, paths
from transitlens.sources import schemas, tables


@pytest.fixture(scope="module")
def network(spark, small_dir):
    return tables.read_network(spark, small_dir)


def _brute_components(stop_ids, pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = set(stop_ids)
    for a, b in pairs:
        if a is not None:
            nodes.add(a)
        if b is not None:
            nodes.add(b)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_components_match_union_find(network):
    stops, routes = network
    got = {r.stop_id: (r.component_id, r.component_size) for r in components.stop_components(stops, routes).collect()}
    pairs = [(r.from_stop, r.to_stop) for r in routes.select("from_stop", "to_stop").collect()]
    expected = _brute_components([r.stop_id for r in stops.select("stop_id").collect()], pairs)
    assert got == expected


def test_components_of_a_long_line(spark):
    n = 300
    stops = spark.createDataFrame([(i, f"s{i}", None, None) for i in range(n + 5)], schemas.STOPS)
    routes = spark.createDataFrame([(i, i + 1, i, 1, 5) for i in range(n)], schemas.ROUTES)
    got = {r.stop_id: (r.component_id, r.component_size) for r in components.stop_components(stops, routes).collect()}
    assert all(got[i] == (0, n + 1) for i in range(n + 1))
    assert got[n + 3] == (n + 3, 1)


def _dijkstra(source, hops):
    adj: dict[int, list[tuple[int, int]]] = {}
    for a, b, t in hops:
        if a is None or b is None or t is None or t < 0:
            continue
        adj.setdefault(a, []).append((b, t))
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def test_hub_travel_times_match_dijkstra(network):
    stops, routes = network
    got = {r.stop_id: r.min_travel_time for r in paths.hub_travel_times(stops, routes).collect()}
    hops = [(r.from_stop, r.to_stop, r.travel_time) for r in routes.collect()]
    assert got[101] == 0
    assert got == _dijkstra(101, hops)


def test_hub_reachability_matches_dijkstra(network):
    stops, routes = network
    got = {r.within_minutes: (r.reachable_stops, r.share) for r in paths.hub_reachability(stops, routes).collect()}
    dist = _dijkstra(101, [(r.from_stop, r.to_stop, r.travel_time) for r in routes.collect()])
    ids = {r.stop_id for r in stops.select("stop_id").collect()}
    for limit in (30, 60, 90):
        reached = sum(1 for i in ids if dist.get(i, float("inf")) <= limit)
        assert got[limit][0] == reached
        assert abs(got[limit][1] - reached / len(ids)) < 1e-12


def test_no_stops_gives_no_travel_times(spark):
    stops = spark.createDataFrame([], schemas.STOPS)
    routes = spark.createDataFrame([(1, 1, 2, 1, 5)], schemas.ROUTES)
    assert paths.hub_travel_times(stops, routes).count() == 0


def test_parts_with_hot_stops(spark, monkeypatch):
    monkeypatch.setattr(components, "HOT_ROWS", 4)
    # Two hubs with many neighbours each, a line hanging on one of them, and a pair.
    links = [(50, 100 + i) for i in range(30)] + [(60, 200 + i) for i in range(20)] + [(129, 10), (10, 11), (7, 8)]
    nodes = {end for link in links for end in link} | {1}
    frame = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {tuple(r) for r in components.connected_components(frame, spark.createDataFrame(links, "a long, b long")).collect()}
    parts = [{1}, {7, 8}, {60, *range(200, 220)}, {50, 10, 11, *range(100, 130)}]
    assert got == {(n, min(part), len(part)) for part in parts for n in part}
