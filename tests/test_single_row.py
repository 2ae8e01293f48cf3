"""Attaching one-row results to other frames."""

from __future__ import annotations

from transitlens.operators.single_row import attach


def test_attach_adds_columns_to_every_row(spark):
    target = spark.range(5).withColumnRenamed("id", "k")
    totals = spark.createDataFrame([(10, 2.5)], "n long, mean double")
    flags = spark.createDataFrame([("yes",)], "flag string")
    rows = sorted(tuple(r) for r in attach(target, totals, flags).collect())
    assert rows == [(k, 10, 2.5, "yes") for k in range(5)]


def test_attach_of_an_empty_frame_gives_nulls(spark):
    target = spark.createDataFrame([(1,)], "k int")
    nothing = spark.createDataFrame([], "hub long, name string")
    assert [tuple(r) for r in attach(target, nothing).collect()] == [(1, None, None)]
    assert attach(target, nothing).columns == ["k", "hub", "name"]
