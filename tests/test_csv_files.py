"""CSV export and import keep text, NULLs and row order, and reject files whose
header does not fit the declared schema."""

from __future__ import annotations

import glob
import tempfile

import pytest

from transitlens.plans import jobs
from transitlens.sources import csv_files, schemas

# Stop names made up for the test: quotes, commas, line ends, edge spaces,
# empty and missing names, non-ASCII letters.
ODD_STOPS = [
    (1, 'Pier "C", East', 52.1, 14.2),
    (2, "  padded  ", None, 14.0),
    (3, "two\nlines", 52.0, None),
    (4, "", 0.0, 0.0),
    (5, None, None, None),
    (6, "Ørñá Depot", -1.5, 2.25),
]


def test_stops_round_trip(spark):
    out = tempfile.mkdtemp(prefix="stops-csv-")
    stops = spark.createDataFrame(ODD_STOPS, schemas.STOPS)
    csv_files.write_stops_csv(stops, out)
    back = csv_files.read_stops_csv(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ODD_STOPS, key=lambda r: r[0])


def test_routes_round_trip_with_nulls(spark):
    out = tempfile.mkdtemp(prefix="routes-csv-")
    rows = [(1, 10, 20, 5, 15), (2, None, 20, None, None), (3, 10, 10, 7, -1)]
    csv_files.write_routes_csv(spark.createDataFrame(rows, schemas.ROUTES), out)
    back = csv_files.read_routes_csv(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_swapped_header_is_rejected(spark):
    out = tempfile.mkdtemp(prefix="swapped-")
    with open(f"{out}/stops.csv", "w", encoding="utf-8") as f:
        f.write("stop_name,stop_id,latitude,longitude\nAlpha,1,2.0,3.0\n")
    with pytest.raises(Exception):
        csv_files.read_stops_csv(spark, out).collect()


def test_crlf_file_reads(spark):
    out = tempfile.mkdtemp(prefix="crlf-")
    with open(f"{out}/stops.csv", "w", encoding="utf-8", newline="") as f:
        f.write("stop_id,stop_name,latitude,longitude\r\n1,Alpha,2.0,3.0\r\n2,Beta,,\r\n")
    rows = sorted(tuple(r) for r in csv_files.read_stops_csv(spark, out).collect())
    assert rows == [(1, "Alpha", 2.0, 3.0), (2, "Beta", None, None)]


def test_ranking_export_is_in_order_across_part_files(spark):
    out = tempfile.mkdtemp(prefix="ranking-")
    stops = spark.createDataFrame([(i, f"s{i}", None, None) for i in range(200)], schemas.STOPS)
    routes = spark.createDataFrame([(i, i % 50, (i * 7) % 200, 1, 5) for i in range(600)], schemas.ROUTES)
    jobs.write_connectivity_csv(jobs.ranked_connectivity(stops, routes), f"{out}/conn")
    positions = []
    for part in sorted(glob.glob(f"{out}/conn/part-*.csv")):
        with open(part, encoding="utf-8") as f:
            lines = f.read().splitlines()[1:]
        positions.extend(int(line.split(",")[0]) for line in lines)
    assert positions == list(range(1, 201))


def test_report_is_one_file_in_line_order(spark):
    out = tempfile.mkdtemp(prefix="report-")
    lines = spark.createDataFrame(
        [(3, "b", "x", "3"), (1, "a", "y", None), (2, "a", "z", "2")], "line_no int, section string, label string, value string"
    ).repartition(3)
    csv_files.write_report_text(lines, out)
    (part,) = glob.glob(f"{out}/part-*")
    with open(part, encoding="utf-8") as f:
        assert f.read().splitlines() == ["A", "   * y: ", "   * z: 2", "B", "   * x: 3"]


def test_bus_frequency_export_is_busiest_first(spark):
    out = tempfile.mkdtemp(prefix="buses-")
    routes = spark.createDataFrame([(i, 1, 2, i % 37, 5) for i in range(1, 500)], schemas.ROUTES).repartition(4)
    jobs.write_bus_frequency_csv(routes, f"{out}/buses")
    rows = []
    for part in sorted(glob.glob(f"{out}/buses/part-*.csv")):
        with open(part, encoding="utf-8") as f:
            rows.extend(tuple(int(v) for v in line.split(",")) for line in f.read().splitlines()[1:])
    assert [r[0] for r in rows] == list(range(1, 38))
    counts = [r[2] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_header_only_file_is_an_empty_typed_table(spark):
    out = tempfile.mkdtemp(prefix="header-only-")
    with open(f"{out}/stops.csv", "w", encoding="utf-8") as f:
        f.write("stop_id,stop_name,latitude,longitude\n")
    df = csv_files.read_stops_csv(spark, out)
    assert df.count() == 0
    assert df.schema == schemas.STOPS


def test_large_routes_file_is_read_by_several_tasks(spark):
    out = tempfile.mkdtemp(prefix="routes-csv-")
    routes = spark.range(20_000).selectExpr(
        "id as route_id", "id % 50 as from_stop", "id % 49 as to_stop", "int(id % 9) as bus_number", "int(id % 60) as travel_time"
    )
    csv_files.write_csv(routes, out, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = csv_files.read_routes_csv(spark, out)
        assert back.rdd.getNumPartitions() > 1
        assert back.exceptAll(routes).isEmpty() and back.count() == 20_000
        inferred = csv_files.read_routes_csv(spark, out, infer=True)
        assert {f.dataType.simpleString() for f in inferred.schema} == {"int"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
