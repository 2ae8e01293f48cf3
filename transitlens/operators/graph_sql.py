"""Reference SQL (DuckDB dialect) for the graph operators."""

NODES_CTE = """
WITH node_ids AS (
    SELECT stop_id FROM stops
    UNION SELECT from_stop FROM routes WHERE from_stop IS NOT NULL
    UNION SELECT to_stop FROM routes WHERE to_stop IS NOT NULL
),
attrs AS (
    SELECT stop_id, stop_name, latitude, longitude FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY stop_id
            ORDER BY stop_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM stops
    ) WHERE rn = 1
),
ends AS (
    SELECT from_stop AS stop_id FROM routes WHERE from_stop IS NOT NULL
    UNION ALL SELECT to_stop FROM routes WHERE to_stop IS NOT NULL
),
deg AS (SELECT stop_id, COUNT(*) AS total FROM ends GROUP BY stop_id),
nodes AS (
    SELECT n.stop_id, a.stop_name, a.latitude, a.longitude,
           CAST(CASE WHEN n.stop_id IN (SELECT stop_id FROM stops) THEN COALESCE(d.total, 0) ELSE 0 END
                AS INTEGER) AS total_connections
    FROM node_ids n
    LEFT JOIN attrs a ON n.stop_id = a.stop_id
    LEFT JOIN deg d ON n.stop_id = d.stop_id
)
"""

EDGES_CTE = """
WITH edges AS (
    SELECT from_stop, to_stop, bus_number, travel_time FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY from_stop, to_stop ORDER BY route_id DESC) AS rn
        FROM routes WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL
    ) WHERE rn = 1
)
"""

GRAPH_VERTICES = NODES_CTE + "SELECT stop_id, stop_name, latitude, longitude FROM nodes"

VERTEX_DEGREES = NODES_CTE + "SELECT stop_id, total_connections FROM nodes"

NODE_SIZE = NODES_CTE + (
    "SELECT stop_id, total_connections, CAST(total_connections * 150 + 300 AS INTEGER) AS node_size FROM nodes"
)

MAP_NODES = NODES_CTE + """
SELECT stop_id, stop_name, latitude, longitude, total_connections,
       CASE WHEN total_connections >= 6 THEN 'high' WHEN total_connections >= 4 THEN 'medium'
            WHEN total_connections = 3 THEN 'low' ELSE 'isolated' END AS accessibility,
       CAST(total_connections * 150 + 300 AS INTEGER) AS node_size,
       CASE WHEN total_connections >= 6 THEN '#E74C3C' WHEN total_connections >= 4 THEN '#F39C12'
            WHEN total_connections = 3 THEN '#27AE60' ELSE '#3498DB' END AS node_color
FROM nodes
"""

GRAPH_EDGES = EDGES_CTE + "SELECT * FROM edges"

EDGE_STYLE = EDGES_CTE + """
SELECT from_stop, to_stop, travel_time,
       CASE WHEN travel_time > 30 THEN '#E74C3C' WHEN travel_time > 15 THEN '#F39C12' ELSE '#95A5A6' END
           AS edge_color,
       CASE WHEN travel_time > 30 THEN 3.0 WHEN travel_time > 15 THEN 2.0 ELSE 1.5 END::DOUBLE AS edge_width
FROM edges
"""

MAP_EDGES = EDGES_CTE + """
SELECT from_stop, to_stop, bus_number, travel_time,
       CASE WHEN travel_time > 30 THEN 'long' WHEN travel_time > 15 THEN 'medium' ELSE 'short' END AS time_band,
       CASE WHEN travel_time > 30 THEN '#E74C3C' WHEN travel_time > 15 THEN '#F39C12' ELSE '#95A5A6' END
           AS edge_color,
       CASE WHEN travel_time > 30 THEN 3.0 WHEN travel_time > 15 THEN 2.0 ELSE 1.5 END::DOUBLE AS edge_width
FROM edges
"""

GRAPH_SIZE = """
SELECT (SELECT COUNT(*) FROM (
            SELECT stop_id FROM stops
            UNION SELECT from_stop FROM routes WHERE from_stop IS NOT NULL
            UNION SELECT to_stop FROM routes WHERE to_stop IS NOT NULL)) AS node_count,
       (SELECT COUNT(*) FROM (
            SELECT DISTINCT from_stop, to_stop FROM routes
            WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL)) AS edge_count
"""

MAP_TILES = NODES_CTE + """,
placed AS (
    SELECT stop_id, total_connections, longitude,
           radians(greatest(-85.0511, least(85.0511, latitude))) AS phi
    FROM nodes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
tiled AS (
    SELECT zoom::INTEGER AS zoom, stop_id, total_connections,
           least(floor(pow(2, zoom) * (longitude + 180) / 360), pow(2, zoom) - 1)::INTEGER AS tile_x,
           floor(pow(2, zoom) * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2)::INTEGER AS tile_y
    FROM placed, range(15) AS levels(zoom)
)
SELECT zoom, tile_x, tile_y, count(*) AS stop_count,
       count(*) FILTER (WHERE total_connections <= 2) AS isolated_stops,
       first(stop_id ORDER BY total_connections DESC, stop_id) AS main_stop
FROM tiled GROUP BY zoom, tile_x, tile_y
"""
