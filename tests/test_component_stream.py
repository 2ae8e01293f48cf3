"""Connected parts kept by a stream equal those of all rows together, after every arrival."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from transitlens.operators import components
from transitlens.operators.components import stop_components


def _sorted(rows):
    return sorted(map(tuple, rows.select("stop_id", "component_id", "component_size").collect()))


def test_nodes_of_a_large_part_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(components, "HOT_ROWS", 100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        large = spark.range(1, 4001, numPartitions=8).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("component_id"))
        links = spark.createDataFrame([(0, 7), (5000, 5001)], "a long, b long")
        merged = components.merge_links(large, links)
        rows = merged.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert {(r.node, r.component_id) for r in merged.collect()} == {(i, 0) for i in range(4001)} | {(5000, 5000), (5001, 5000)}
        assert max(r["count"] for r in rows) < 1000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
