"""Approximate statistics stay within their stated error on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from transitlens.operators import approx
from transitlens.operators import connectivity as conn_ops
from transitlens.operators import routes as route_ops
from transitlens.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bus_estimate_within_five_percent(spark, folder):
    routes = tables.read_routes(spark, table_dir(folder))
    exact = route_ops.unique_bus_count(routes).collect()[0].unique_buses
    estimate = approx.approx_unique_bus_count(routes).collect()[0].unique_buses_estimate
    assert abs(estimate - exact) <= round(0.05 * exact)


def _check_quantiles(values_df, column, result):
    values = values_df.where(F.col(column).isNotNull())
    n = values.count()
    rows = {r.q: r.value for r in result.collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, v in rows.items():
        assert values.where(F.col(column) == v).limit(1).count() == 1
        at_most = values.where(F.col(column) <= v).count()
        below = values.where(F.col(column) < v).count()
        assert at_most >= (q - 0.01) * n
        assert below <= (q + 0.01) * n


def test_degree_quantiles_rank_error(spark):
    conn = conn_ops.stop_connectivity(*tables.read_network(spark, table_dir("sf0.01")))
    _check_quantiles(conn, "total_connections", approx.approx_degree_quantiles(conn))


def test_travel_time_quantiles_rank_error(spark):
    routes = tables.read_routes(spark, table_dir("sf0.01"))
    _check_quantiles(routes, "travel_time", approx.approx_travel_time_quantiles(routes))


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "travel_time int")
    rows = approx.approx_travel_time_quantiles(empty).collect()
    assert len(rows) == 3 and all(r.value is None for r in rows)
