"""Gap-free numbering and top-k: positions are 1..n in order whatever the
partitioning, including long runs of identical rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.operators.assemble import assign_route_ids, union_route_batches
from transitlens.operators.numbering import number_rows, top_k


def _check(rows, order_key):
    positions = [r.position for r in rows]
    assert sorted(positions) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [order_key(r) for r in ordered]
    assert keys == sorted(keys)


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_positions_are_gap_free_in_order(spark, partitions):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id").alias("v"))
    out = number_rows(df, [F.asc("k"), F.asc("v")], partitions=partitions).collect()
    _check(out, lambda r: (r.k, r.v))


def test_a_hot_run_of_identical_rows_is_split(spark):
    hot = spark.range(0, 6000).select(F.lit(1).alias("k"), F.monotonically_increasing_id().alias("_row"))
    cold = spark.range(0, 3000).select((F.col("id") + 2).alias("k"), (F.col("id") + 10**9).alias("_row"))
    df = hot.unionByName(cold)
    numbered = number_rows(df, [F.asc("k")], tie="_row", partitions=6)
    rows = numbered.collect()
    _check(rows, lambda r: r.k)
    per_partition = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_partition) < 6000


def test_descending_order_and_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (None,)], "x int")
    rows = number_rows(df, [F.desc_nulls_last("x")], start=0, name="p").orderBy("p").collect()
    assert [(r.p, r.x) for r in rows] == [(0, 3), (1, 2), (2, 1), (3, None)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50)), min_size=0, max_size=60))
def test_route_ids_follow_batch_and_seq(spark, items):
    batches = [(b, s) for b, s in items]
    df = spark.createDataFrame(
        [(b, s, 1, 2, 3, 4) for b, s in batches] or [],
        "batch_no int, seq long, from_stop long, to_stop long, bus_number int, travel_time int",
    )
    out = assign_route_ids(df, partitions=3).collect()
    assert sorted(r.route_id for r in out) == list(range(1, len(batches) + 1))


def test_union_of_batches_numbers_in_argument_order(spark):
    schema = "seq long, from_stop long, to_stop long, bus_number int, travel_time int"
    first = spark.createDataFrame([(2, 1, 2, 7, 10), (1, 2, 1, 7, 10)], schema)
    second = spark.createDataFrame([(1, 3, 4, 8, 20)], schema)
    routes = assign_route_ids(union_route_batches(first, second)).orderBy("route_id").collect()
    assert [(r.route_id, r.from_stop) for r in routes] == [(1, 2), (2, 1), (3, 3)]


def test_top_k_is_a_prefix_of_the_ranking(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 37) % 101).alias("k"), F.col("id").alias("v"))
    order = [F.desc("k"), F.asc("v")]
    best = top_k(df, order, 7).orderBy("rank").collect()
    ranked = number_rows(df, order).where(F.col("position") <= 7).orderBy("position").collect()
    assert [(r.k, r.v) for r in best] == [(r.k, r.v) for r in ranked]
    assert [r.rank for r in best] == list(range(1, 8))


def test_empty_input_numbers_nothing(spark):
    empty = spark.createDataFrame([], "k int, v long")
    assert number_rows(empty, [F.asc("k")]).count() == 0
    assert assign_route_ids(
        spark.createDataFrame([], "batch_no int, seq long, from_stop long, to_stop long, bus_number int, travel_time int")
    ).count() == 0
