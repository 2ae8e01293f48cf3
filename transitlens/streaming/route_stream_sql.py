"""Reference SQL (DuckDB dialect) for the final results of the streaming queries:
once every route batch row has arrived, each equals a batch query over
``route_batches``."""

STREAMING_ROUTE_INGEST = """
SELECT batch_no, seq, from_stop, to_stop, bus_number, travel_time, received_at FROM route_batches
"""

STREAMING_STOP_CONNECTIVITY = """
WITH ends AS (
    SELECT from_stop AS stop_id, 1 AS o, 0 AS i FROM route_batches WHERE from_stop IS NOT NULL
    UNION ALL
    SELECT to_stop AS stop_id, 0 AS o, 1 AS i FROM route_batches WHERE to_stop IS NOT NULL
),
deg AS (SELECT stop_id, SUM(o) AS o, SUM(i) AS i FROM ends GROUP BY stop_id)
SELECT s.stop_id, s.stop_name,
       CAST(COALESCE(d.o, 0) AS INTEGER) AS outgoing,
       CAST(COALESCE(d.i, 0) AS INTEGER) AS incoming,
       CAST(COALESCE(d.o, 0) + COALESCE(d.i, 0) AS INTEGER) AS total_connections
FROM stops s LEFT JOIN deg d ON s.stop_id = d.stop_id
"""

STREAMING_BUS_FREQUENCY = "SELECT bus_number, COUNT(*) AS route_count FROM route_batches GROUP BY bus_number"

STREAMING_TRAVEL_TIME_STATS = """
SELECT AVG(travel_time) AS avg_travel, MAX(travel_time) AS max_travel, MIN(travel_time) AS min_travel
FROM route_batches
"""
