"""Jobs write all of their outputs, and running one again replaces or keeps them as it says."""

from __future__ import annotations

import tempfile

from transitlens.operators.assemble import merge_deliveries
from transitlens.plans import jobs
from transitlens.sources import schemas


def test_ingest_writes_accepted_rows_and_quarantine(spark):
    # Lines made up for the test; the last two are damaged on purpose.
    texts = ["route_id,from_stop,to_stop,bus_number,travel_time\r", "1,10,20,4,8\r", "2,20,10,4,8\r\r", "x,1,2,3,4"]
    lines = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(texts, 1)], schemas.FILE_LINES)
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = jobs.ingest_route_files(spark, lines, out).collect()
    assert [(r.route_id, r.from_stop, r.to_stop, r.bus_number, r.travel_time) for r in rows] == [(1, 10, 20, 4, 8)]
    rejected = spark.read.parquet(f"{out}/quarantine").orderBy("line_no").collect()
    assert [(r.line_no, r.line, r.reason) for r in rejected] == [
        (3, texts[2], "bad travel_time"), (4, texts[3], "bad route_id"),
    ]


def test_analysis_export_replaces_its_three_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="export-")
    written = []
    for _ in range(2):
        ranking = jobs.network_analysis_export(spark, small_dir, out)
        buses = spark.read.csv(f"{out}/bus_frequency", header=True)
        written.append((ranking.count(), buses.count(), spark.read.text(f"{out}/report").collect()))
    assert written[0] == written[1]
    assert written[0][0] == spark.read.parquet(f"{small_dir}/stops.parquet").count()
    assert written[0][1] == spark.read.parquet(f"{small_dir}/routes.parquet").select("bus_number").distinct().count()
    assert written[0][2]


def test_merging_deliveries_again_changes_nothing(spark):
    routes = spark.createDataFrame([(4, 1, 2, 7, 10), (9, 1, 2, 7, 11), (5, 2, None, None, 3)], schemas.ROUTES)
    batches = spark.createDataFrame(
        [(2, 1, 1, 2, 7, None), (1, 1, 1, 2, 7, 20), (1, 2, 3, 1, 8, 6), (2, 2, 3, 1, 8, 7), (1, 3, 2, None, None, 4)],
        "batch_no int, seq long, from_stop long, to_stop long, bus_number int, travel_time int",
    )
    merged = merge_deliveries(routes, batches)
    expected = [(4, 1, 2, 7, None), (5, 2, None, None, 4), (9, 1, 2, 7, None), (10, 3, 1, 8, 7)]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, merge_deliveries(merged, batches).collect())) == expected
    first = merge_deliveries(routes.limit(0), batches).collect()
    assert sorted(r.route_id for r in first) == [1, 2, 3]
