"""Backbone and critical links against plain-Python versions that test every link."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from transitlens.operators.spanning import backbone_links, critical_links
from transitlens.plans.workspace import shared_dir
from transitlens.sources import schemas, tables


def _links(rows, timed):
    found = {}
    for a, b, time in rows:
        if None not in (a, b) and a != b and (not timed or (time is not None and time >= 0)):
            pair = min(a, b), max(a, b)
            found[pair] = min(found.get(pair, time), time) if timed else 0
    return found


def _backbone(rows):
    part, kept = {}, set()

    def root(x):
        while part.setdefault(x, x) != x:
            part[x] = x = part[part[x]]
        return x

    for (a, b), time in sorted(_links(rows, True).items(), key=lambda link: (link[1], link[0])):
        if root(a) != root(b):
            part[root(a)] = root(b)
            kept.add((a, b, time))
    return kept


def _critical(rows):
    near = {}
    for a, b in _links(rows, False):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    order, low, size, found, parts = {}, {}, {}, [], {}
    for start in near:
        if start in order:
            continue
        order[start] = low[start] = len(order)
        size[start], stack, seen = 1, [(start, None, iter(near[start]))], 1
        while stack:
            stop, parent, rest = stack[-1]
            other = next(rest, None)
            if other is None:
                stack.pop()
                if parent is not None:
                    low[parent] = min(low[parent], low[stop])
                    size[parent] += size[stop]
                    if low[stop] > order[parent]:
                        found.append((stop, parent, start))
            elif other not in order:
                order[other] = low[other] = len(order)
                size[other], seen = 1, seen + 1
                stack.append((other, stop, iter(near[other])))
            elif other != parent:
                low[stop] = min(low[stop], order[other])
        parts[start] = seen
    return {(min(a, b), max(a, b), min(size[a], parts[start] - size[a])) for a, b, start in found}


def _made_up():
    draw = random.Random(7)
    rows = [(i, i + 1, 9) for i in range(1000, 1500)]  # a long line
    rows += [(2000, 2001 + i, 3) for i in range(60)] + [(2001, 2002, 1)]  # a hub
    rows += [(draw.randrange(400), draw.randrange(400), draw.choice([None, -1, 0, 4, 4, 30])) for _ in range(380)]
    return rows + [(b, a, t) for a, b, t in rows[:50]] + [(None, 5, 1), (5, None, 1), (3000, 3000, 2)]


@pytest.mark.parametrize("table", ["odd", "made up"])
def test_links_match_plain_python(spark, odd_dir, table):
    if table == "odd":
        routes = tables.read_routes(spark, odd_dir)
    else:
        routes = spark.createDataFrame([(i, a, b, 1, t) for i, (a, b, t) in enumerate(_made_up())], schemas.ROUTES)
    rows = [(r.from_stop, r.to_stop, r.travel_time) for r in routes.collect()]
    got = [tuple(r) for r in backbone_links(routes).collect()]
    assert len(got) == len(set(got)) and set(got) == _backbone(rows)
    got = [tuple(r) for r in critical_links(routes).collect()]
    assert len(got) == len(set(got)) and set(got) == _critical(rows)


def test_no_routes(spark):
    routes = spark.createDataFrame([(1, 4, 4, 1, 2), (2, None, 4, 1, 2)], schemas.ROUTES)
    assert backbone_links(routes).count() == critical_links(routes).count() == 0


def test_critical_links_write_few_rows_for_each_link(spark):
    def files():
        return {f for f in Path(shared_dir(spark), "transitlens").rglob("*.parquet") if f.is_file()}

    before = files()
    routes = spark.range(4000).selectExpr("id route_id", "id from_stop", "id + 1 to_stop", "1 bus_number", "5 travel_time")
    assert critical_links(routes).count() == 4000
    rows = sum(pq.read_metadata(f).num_rows for f in files() - before)
    assert rows < 14 * 4000, rows
