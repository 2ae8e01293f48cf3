"""Readers for the network tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. Readers apply the declared
schema, so only the columns a query selects are read (column pruning) and filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stops table."""
    return read_table(spark, data_dir, "stops", schemas.STOPS)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes table."""
    return read_table(spark, data_dir, "routes", schemas.ROUTES)


def read_route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route batch rows."""
    return read_table(spark, data_dir, "route_batches", schemas.ROUTE_BATCHES)


def read_line_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hops of whole bus lines."""
    return read_table(spark, data_dir, "line_hops", schemas.LINE_HOPS)


def read_stop_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of exported stops files."""
    return read_table(spark, data_dir, "stop_file_lines", schemas.FILE_LINES)


def read_route_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of exported routes files."""
    return read_table(spark, data_dir, "route_file_lines", schemas.FILE_LINES)


def read_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two core tables, ``(stops, routes)``."""
    return read_stops(spark, data_dir), read_routes(spark, data_dir)
