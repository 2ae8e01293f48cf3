"""Reference SQL (DuckDB dialect) for the composite outputs."""

from transitlens.operators.connectivity_sql import CONNECTIVITY_CTE, RANKING_ORDER

NETWORK_COUNTS = """
SELECT (SELECT COUNT(*) FROM stops) AS total_stops, (SELECT COUNT(*) FROM routes) AS total_routes
"""

DENSITY_EXPR = """CASE WHEN total_stops >= 2
            THEN CAST(total_routes AS DOUBLE) / (CAST(total_stops AS DOUBLE) * (CAST(total_stops AS DOUBLE) - 1.0)) * 100.0
       END"""

NETWORK_DENSITY = f"SELECT {DENSITY_EXPR} AS density_pct FROM ({NETWORK_COUNTS})"

# One CTE chain holding every headline number; the summary, the report and the key
# findings select from it.
SUMMARY_CTE = CONNECTIVITY_CTE + f"""
, stop_side AS (
    SELECT COUNT(*) AS total_stops,
           AVG(total_connections) AS avg_degree,
           MAX(total_connections) AS max_degree,
           MIN(total_connections) AS min_degree,
           COUNT(*) FILTER (WHERE total_connections >= 6) AS high_stops,
           COUNT(*) FILTER (WHERE total_connections BETWEEN 4 AND 5) AS medium_stops,
           COUNT(*) FILTER (WHERE total_connections = 3) AS low_stops,
           COUNT(*) FILTER (WHERE total_connections <= 2) AS isolated_stops
    FROM conn
),
route_side AS (
    SELECT COUNT(*) AS total_routes, AVG(travel_time) AS avg_travel,
           MAX(travel_time) AS max_travel, MIN(travel_time) AS min_travel
    FROM routes
),
buses AS (SELECT bus_number, COUNT(*) AS route_count FROM routes GROUP BY bus_number),
bus_side AS (SELECT COUNT(*) AS unique_buses FROM buses),
top_bus AS (SELECT bus_number, route_count FROM buses ORDER BY route_count DESC, bus_number ASC NULLS LAST LIMIT 1),
hub AS (SELECT * FROM conn ORDER BY {RANKING_ORDER} LIMIT 1),
sizes AS (
    SELECT (SELECT COUNT(*) FROM (
                SELECT stop_id FROM stops
                UNION SELECT from_stop FROM routes WHERE from_stop IS NOT NULL
                UNION SELECT to_stop FROM routes WHERE to_stop IS NOT NULL)) AS node_count,
           (SELECT COUNT(*) FROM (
                SELECT DISTINCT from_stop, to_stop FROM routes
                WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL)) AS edge_count
),
summary AS (
    SELECT s.total_stops, r.total_routes, b.unique_buses, r.avg_travel, r.max_travel, r.min_travel,
           CASE WHEN s.total_stops >= 2
                THEN CAST(r.total_routes AS DOUBLE)
                     / (CAST(s.total_stops AS DOUBLE) * (CAST(s.total_stops AS DOUBLE) - 1.0)) * 100.0
           END AS density_pct,
           z.node_count, z.edge_count, s.avg_degree, s.max_degree, s.min_degree,
           s.high_stops, s.medium_stops, s.low_stops, s.isolated_stops,
           h.stop_id AS hub_stop_id, h.stop_name AS hub_stop_name, h.outgoing AS hub_outgoing,
           h.incoming AS hub_incoming, h.total_connections AS hub_total_connections,
           t.bus_number AS top_bus_number, t.route_count AS top_route_count,
           CASE WHEN s.isolated_stops = 0 THEN 'Network well-connected!'
                ELSE 'Add routes to isolated stops' END AS recommendation
    FROM stop_side s CROSS JOIN route_side r CROSS JOIN bus_side b CROSS JOIN sizes z
    LEFT JOIN hub h ON TRUE LEFT JOIN top_bus t ON TRUE
)
"""

NETWORK_SUMMARY = SUMMARY_CTE + "SELECT * FROM summary"

KEY_FINDINGS = SUMMARY_CTE + """
SELECT hub_stop_name, hub_total_connections, density_pct, isolated_stops, avg_degree FROM summary
"""

FORMAT_METRIC = SUMMARY_CTE + """
SELECT printf('%.2f', avg_degree) AS avg_degree_text,
       printf('%.2f', avg_travel) AS avg_travel_text,
       printf('%.2f', density_pct) AS density_text,
       printf('%.1f', avg_degree) AS avg_degree_chart_text
FROM summary
"""

NETWORK_REPORT = SUMMARY_CTE + f"""
, hubs AS (
    SELECT ROW_NUMBER() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
    FROM conn ORDER BY {RANKING_ORDER} LIMIT 5
),
n_hubs AS (SELECT COUNT(*) AS n FROM hubs),
head(line_no, section, label, value) AS (
    SELECT 1, 'overview', 'Total Bus Stops', CAST(total_stops AS VARCHAR) FROM summary
    UNION ALL SELECT 2, 'overview', 'Total Routes', CAST(total_routes AS VARCHAR) FROM summary
    UNION ALL SELECT 3, 'overview', 'Unique Bus Numbers', CAST(unique_buses AS VARCHAR) FROM summary
    UNION ALL SELECT 4, 'overview', 'Average Travel Time', printf('%.2f', avg_travel) FROM summary
    UNION ALL SELECT 5, 'overview', 'Network Density', printf('%.2f', density_pct) FROM summary
    UNION ALL SELECT 6, 'graph', 'Graph Type', 'Directed' FROM summary
    UNION ALL SELECT 7, 'graph', 'Nodes', CAST(node_count AS VARCHAR) FROM summary
    UNION ALL SELECT 8, 'graph', 'Edges', CAST(edge_count AS VARCHAR) FROM summary
    UNION ALL SELECT 9, 'graph', 'Average Degree', printf('%.2f', avg_degree) FROM summary
    UNION ALL SELECT 10, 'graph', 'Maximum Degree', CAST(max_degree AS VARCHAR) FROM summary
    UNION ALL SELECT 11, 'graph', 'Minimum Degree', CAST(min_degree AS VARCHAR) FROM summary
    UNION ALL SELECT 12, 'main_hub', 'Name', hub_stop_name FROM summary
    UNION ALL SELECT 13, 'main_hub', 'Stop ID', CAST(hub_stop_id AS VARCHAR) FROM summary
    UNION ALL SELECT 14, 'main_hub', 'Outgoing Routes', CAST(hub_outgoing AS VARCHAR) FROM summary
    UNION ALL SELECT 15, 'main_hub', 'Incoming Routes', CAST(hub_incoming AS VARCHAR) FROM summary
    UNION ALL SELECT 16, 'main_hub', 'Total Connections', CAST(hub_total_connections AS VARCHAR) FROM summary
    UNION ALL SELECT 17, 'main_hub', 'Status', 'Primary Transport Interchange' FROM summary
    UNION ALL SELECT 18, 'accessibility', 'High Accessibility Stops', CAST(high_stops AS VARCHAR) FROM summary
    UNION ALL SELECT 19, 'accessibility', 'Medium Accessibility Stops', CAST(medium_stops AS VARCHAR) FROM summary
    UNION ALL SELECT 20, 'accessibility', 'Low Accessibility Stops', CAST(low_stops AS VARCHAR) FROM summary
    UNION ALL SELECT 21, 'accessibility', 'Isolated Stops', CAST(isolated_stops AS VARCHAR) FROM summary
    UNION ALL SELECT 22, 'accessibility', 'Recommendation', recommendation FROM summary
),
hub_lines AS (
    SELECT 22 + rank AS line_no, 'top_hubs' AS section, CAST(rank AS VARCHAR) AS label,
           COALESCE(stop_name, CAST(stop_id AS VARCHAR)) || ' - ' || CAST(total_connections AS VARCHAR)
           || ' connections (Out: ' || CAST(outgoing AS VARCHAR) || ', In: ' || CAST(incoming AS VARCHAR) || ')'
           AS value
    FROM hubs
),
tail AS (
    SELECT 23 + n AS line_no, 'routes' AS section, 'Longest Route' AS label, CAST(max_travel AS VARCHAR) AS value
    FROM summary, n_hubs
    UNION ALL SELECT 24 + n, 'routes', 'Shortest Route', CAST(min_travel AS VARCHAR) FROM summary, n_hubs
    UNION ALL SELECT 25 + n, 'routes', 'Most Active Bus',
           '#' || CAST(top_bus_number AS VARCHAR) || ' (' || CAST(top_route_count AS VARCHAR) || ' routes)'
    FROM summary, n_hubs
)
SELECT CAST(line_no AS INTEGER) AS line_no, section, label, value
FROM (SELECT * FROM head UNION ALL SELECT * FROM hub_lines UNION ALL SELECT * FROM tail)
"""

CONNECTIVITY_CHART = CONNECTIVITY_CTE + """
SELECT ROW_NUMBER() OVER (
           ORDER BY total_connections ASC, stop_id DESC, stop_name DESC NULLS FIRST) - 1 AS position,
       stop_id, stop_name, total_connections,
       CASE WHEN total_connections >= 6 THEN '#E74C3C' WHEN total_connections >= 4 THEN '#F39C12'
            WHEN total_connections = 3 THEN '#27AE60' ELSE '#3498DB' END AS bar_color,
       (SELECT AVG(total_connections) FROM conn) AS avg_degree
FROM conn
"""
