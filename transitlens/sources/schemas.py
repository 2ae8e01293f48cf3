"""Declared schemas of the network tables.

Reading with a declared schema (instead of inferring one) keeps column types stable
whatever the data looks like, and lets a reader fail fast on a file whose columns
do not fit.
"""

from pyspark.sql import types as T

STOPS = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("from_stop", T.LongType()),
        T.StructField("to_stop", T.LongType()),
        T.StructField("bus_number", T.IntegerType()),
        T.StructField("travel_time", T.IntegerType()),
    ]
)

ROUTE_BATCHES = T.StructType(
    [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_stop", T.LongType()),
        T.StructField("to_stop", T.LongType()),
        T.StructField("bus_number", T.IntegerType()),
        T.StructField("travel_time", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LINE_HOPS = T.StructType(
    [
        T.StructField("hop_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("from_stop", T.LongType()),
        T.StructField("to_stop", T.LongType()),
        T.StructField("travel_time", T.IntegerType()),
    ]
)

FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

ROUTE_COLUMNS = [f.name for f in ROUTES.fields]
STOP_COLUMNS = [f.name for f in STOPS.fields]
