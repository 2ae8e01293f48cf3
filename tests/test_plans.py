"""Physical plan shapes: one routes scan for degrees with partial aggregation, top-k
as TakeOrderedAndProject, no Python evaluation and no unpartitioned window over a
whole table in the core queries."""

from __future__ import annotations

import contextlib
import io
import re

from transitlens.plans import queries as q


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_degrees_scan_routes_once_and_aggregate_partially(spark, small_dir):
    plan = plan_of(q.stop_connectivity(spark, small_dir))
    assert len(re.findall(r"FileScan parquet .*routes\.parquet", plan)) == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<from_stop:bigint,to_stop:bigint>" in plan


def test_top_k_uses_take_ordered(spark, small_dir):
    for df in (q.top_hubs(spark, small_dir), q.longest_routes(spark, small_dir), q.busiest_buses(spark, small_dir)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_core_queries_stay_in_the_jvm(spark, small_dir):
    for query in (q.stop_connectivity, q.network_summary, q.routes_with_stop_names, q.map_nodes, q.one_way_links):
        plan = plan_of(query(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_no_whole_table_single_partition_window(spark, small_dir):
    for query in (q.connectivity_chart_order, q.bus_frequency_ranking, q.network_summary):
        plan = plan_of(query(spark, small_dir))
        for line in plan.splitlines():
            if "Window [" in line:
                assert "_part" in line or "_rows" in line, line


def test_unknown_stops_are_joined_to_routes_as_they_are(spark, small_dir):
    """Spark splits the rows of a hot stop only if neither side of the join is an aggregate."""
    plan = plan_of(q.routes_to_unknown_stops(spark, small_dir))
    join = plan[re.search(r"\w*Join", plan).start():]
    assert "FileScan parquet" in join and "Scan ExistingRDD" in join and "Aggregate" not in join


def test_route_labels_shuffle_no_id_whose_name_is_known(spark, small_dir):
    """Between the two joins for names only the id that is looked up next is needed."""
    plan = plan_of(q.route_label(spark, small_dir))
    between = re.search(r"Project \[([^\n]*)\]\n[^\n]*Join \[from_stop", plan)
    columns = re.sub(r"coalesce\(.*?\) AS ", "", between[1])
    assert "to_stop" in columns and "from_name" in columns and "from_stop" not in columns
