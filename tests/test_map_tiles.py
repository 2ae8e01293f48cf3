"""Map tiles: places on the map's edges, and sums over four tiles one level deeper."""

from __future__ import annotations

from collections import Counter

from transitlens.operators.graph import map_tiles
from transitlens.plans import queries
from transitlens.sources import schemas


def test_edges_of_the_map_and_unusable_positions(spark):
    places = [(1, 90.0, 180.0), (2, -90.0, -180.0), (3, 0.0, 0.0), (4, None, 5.0), (5, 91.0, 5.0), (6, 0.0, 10.0)]
    stops = spark.createDataFrame([(i, None, lat, lon) for i, lat, lon in places], schemas.STOPS)
    routes = spark.createDataFrame([(i, 6, 2, 1, 1) for i in range(3)], schemas.ROUTES)
    rows = {(r.zoom, r.tile_x, r.tile_y): r[3:] for r in map_tiles(stops, routes).collect()}
    assert rows[0, 0, 0] == (3, 1, 2)
    assert {k: v for k, v in rows.items() if k[0] == 1} == {(1, 1, 0): (1, 1, 1), (1, 0, 1): (1, 0, 2), (1, 1, 1): (1, 0, 6)}
    assert rows[14, 16383, 0] == (1, 1, 1) and rows[14, 0, 16383] == (1, 0, 2)


def test_a_tile_is_the_sum_of_the_four_below(spark, odd_dir):
    rows = queries.map_tiles(spark, odd_dir).collect()
    above, below = Counter(), Counter()
    for r in rows:
        above[r.zoom, r.tile_x, r.tile_y] += r.stop_count
        if r.zoom:
            below[r.zoom - 1, r.tile_x // 2, r.tile_y // 2] += r.stop_count
    assert below == Counter({k: n for k, n in above.items() if k[0] < 14})
