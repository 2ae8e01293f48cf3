"""Hot keys: one stop is an endpoint of a third of all routes and a third of the
stops rows repeat one stop. With broadcast joins switched off the shuffled joins
must still give exact results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from transitlens.operators import connectivity as conn_ops
from transitlens.operators import routes as route_ops
from transitlens.plans import jobs
from transitlens.sources import schemas


@pytest.fixture()
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_hot_stop_counts_are_exact(spark, no_broadcast):
    # A network made up for the test, with stop 7 as the hot stop.
    n = 3000
    hops = [(i, 7 if i % 3 == 0 else i % 100, (i * 13) % 100, i % 9, i % 50) for i in range(n)]
    stop_rows = [(7, "Hot", None, None)] * 50 + [(i, f"s{i}", None, None) for i in range(100) if i != 7]
    stops = spark.createDataFrame(stop_rows, schemas.STOPS).repartition(5)
    routes = spark.createDataFrame(hops, schemas.ROUTES).repartition(5)

    out = Counter(a for _, a, _, _, _ in hops)
    inc = Counter(b for _, _, b, _, _ in hops)
    conn = conn_ops.stop_connectivity(stops, routes)
    got = Counter((r.stop_id, r.outgoing, r.incoming) for r in conn.collect())
    expected = Counter((s, out[s], inc[s]) for s, _, _, _ in stop_rows)
    assert got == expected

    named = route_ops.routes_with_stop_names(routes, stops)
    assert named.count() == n
    assert named.where(F.col("from_stop") == 7).where(F.col("from_name") == "Hot").count() == out[7]

    ranked = jobs.ranked_connectivity(stops, routes).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(stop_rows) + 1))
    assert all(r.stop_id == 7 for r in ranked[:50])
