"""Batch jobs that read the network, compute and write their outputs.

* ``network_analysis_export`` -- rank every stop by connectivity and write the
  ranking, the bus frequency table (both CSV with header, in ranking order) and
  the text report; earlier outputs are replaced.
* ``network_dataset_build`` -- number route batch rows into a routes table and
  export stops and routes as CSV.
* ``ingest_stop_files`` / ``ingest_route_files`` -- parse raw exported CSV lines,
  write the accepted rows and a quarantine of the rejected lines.

The export job numbers the connectivity table once, which checkpoints it, and takes the
report's figures from the numbered table as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.operators import connectivity as conn_ops
from transitlens.operators import routes as route_ops
from transitlens.operators.assemble import assign_route_ids, merge_deliveries
from transitlens.plans import summary
from transitlens.plans.workspace import ensure_checkpoint_dir
from transitlens.sources import csv_files, raw_lines, tables

RANKING = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("outgoing", T.IntegerType()),
        T.StructField("incoming", T.IntegerType()),
        T.StructField("total_connections", T.IntegerType()),
    ]
)

BUS_RANKING = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("bus_number", T.IntegerType()),
        T.StructField("route_count", T.LongType()),
    ]
)


def ranked_connectivity(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Every stops row with its counts and ``position`` from 1 in ranking order.

    A row id taken at the stops scan breaks ties between identical stops rows, so
    even a stop repeated very many times is spread over range partitions."""
    tagged = stops.withColumn("_row", F.monotonically_increasing_id())
    conn = conn_ops.stop_connectivity(tagged, routes, carry=("_row",))
    ranked = conn_ops.connectivity_ranking(conn, tie="_row")
    return ranked.select(*RANKING.fieldNames())


def write_connectivity_csv(ranking: DataFrame, path: str) -> None:
    """Export a connectivity ranking with ``position``, best connected first."""
    csv_files.write_csv(ranking.select(*RANKING.fieldNames()).sortWithinPartitions("position"), path)


def write_bus_frequency_csv(routes: DataFrame, path: str) -> None:
    """Export route rows per bus, busiest bus first, with ``position``."""
    buses = route_ops.bus_frequency_ranking(routes)
    csv_files.write_csv(buses.sortWithinPartitions("position"), path)


def network_analysis_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the whole analysis and write its three outputs under ``out_dir``:
    ``connectivity/`` and ``bus_frequency/`` (CSV) and ``report/`` (text).
    Returns the connectivity ranking read back from what was written."""
    stops, routes = tables.read_network(spark, data_dir)
    ranking = ranked_connectivity(stops, routes)
    write_connectivity_csv(ranking, f"{out_dir}/connectivity")
    write_bus_frequency_csv(routes, f"{out_dir}/bus_frequency")
    report = summary.network_report(stops, routes, conn=ranking.drop("position"))
    csv_files.write_report_text(report, f"{out_dir}/report")
    return csv_files.read_csv(spark, f"{out_dir}/connectivity", RANKING)


def network_dataset_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Number the route batch rows into ``routes`` and write ``stops/`` and
    ``routes/`` as CSV under ``out_dir``. Returns the routes read back."""
    batches = tables.read_route_batches(spark, data_dir)
    stops = tables.read_stops(spark, data_dir)
    routes = assign_route_ids(batches)
    csv_files.write_stops_csv(stops, f"{out_dir}/stops")
    csv_files.write_routes_csv(routes.sortWithinPartitions("route_id"), f"{out_dir}/routes")
    return csv_files.read_routes_csv(spark, f"{out_dir}/routes")


def merge_route_batches(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Bring the routes table up to date with the delivered batches and write it to
    ``out_dir``; the table that was read stays as it is. Returns the rows written."""
    merged = merge_deliveries(tables.read_routes(spark, data_dir), tables.read_route_batches(spark, data_dir))
    merged.write.parquet(f"{out_dir}/routes")
    return spark.read.parquet(f"{out_dir}/routes")


def _ingest(spark: SparkSession, lines: DataFrame, rules, out_dir: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Only the quarantine needs the text of a line.
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = raw_lines.parse_file_lines(lines, rules).withColumn("line", rejected_text).checkpoint()
    raw_lines.accepted_rows(parsed, rules).write.mode("overwrite").parquet(f"{out_dir}/{table}")
    raw_lines.quarantined_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/{table}")


def ingest_stop_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse exported stops files given as raw lines; write ``stops/`` (accepted
    rows) and ``quarantine/`` under ``out_dir``; return the accepted rows."""
    return _ingest(spark, lines, raw_lines.STOP_RULES, out_dir, "stops")


def ingest_route_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse exported routes files given as raw lines; write ``routes/`` and
    ``quarantine/`` under ``out_dir``; return the accepted rows."""
    return _ingest(spark, lines, raw_lines.ROUTE_RULES, out_dir, "routes")

