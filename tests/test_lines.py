"""Stop sequences of bus lines against following the hops one by one."""

from __future__ import annotations

import random

from transitlens.operators.lines import line_sequences
from transitlens.sources import tables

SCHEMA = "line_id long, from_stop long, to_stop long"


def _expected(rows):
    lines = {}
    for line, a, b in rows:
        if None not in (line, a, b) and a != b:
            lines.setdefault(line, set()).add((a, b))
    found = set()
    for line, hops in lines.items():
        leads, comes = {}, {}
        for a, b in hops:
            leads.setdefault(a, set()).add(b)
            comes.setdefault(b, set()).add(a)
        after = {}
        for a, b in hops:
            onward = leads.get(b, set()) - {a}
            if len(onward) == 1 and comes[b] - onward == {a}:
                after[a, b] = b, *onward
        left, sequences = set(hops), []
        for first in sorted(hops - set(after.values())) + sorted(hops):  # then what is left, circles
            if first in left:
                stops, hop = [first[0]], first
                while hop in left:
                    left.remove(hop)
                    stops.append(hop[1])
                    hop = after.get(hop)
                sequences.append(stops)
        for number, stops in enumerate(sorted(sequences, key=lambda s: s[:2]), 1):
            found |= {(line, number, position, stop) for position, stop in enumerate(stops, 1)}
    return found


def test_sequences_of_the_odd_tables(spark, odd_dir):
    hops = tables.read_line_hops(spark, odd_dir)
    rows = [(r.line_id, r.from_stop, r.to_stop) for r in hops.collect()]
    got = [tuple(r) for r in line_sequences(hops).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows)


def test_sequences_of_random_lines(spark):
    draw, rows = random.Random(8), [(None, 1, 2), (1, None, 2), (1, 3, 3), (500, 1, 2)]
    for line in range(1, 120):
        stops = draw.sample(range(40), draw.randint(2, 12))
        ring = draw.choice([stops, [*stops, stops[0]]])
        hops = list(zip(ring, ring[1:]))
        hops += [(b, a) for a, b in hops] * draw.randint(0, 1) + [tuple(draw.sample(range(40), 2))] * draw.randint(0, 1)
        rows += [(line, *h) for h in hops + hops[:2]]
    rows += [(900, i, i + 1) for i in range(1000)] + [(901, i, (i + 1) % 700) for i in range(700)]
    got = [tuple(r) for r in line_sequences(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows)


def test_no_hops(spark):
    assert line_sequences(spark.createDataFrame([], SCHEMA)).count() == 0
