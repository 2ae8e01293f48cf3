"""Reference SQL (DuckDB dialect) for the data-quality operators."""

ROUTES_TO_UNKNOWN_STOPS = """
WITH ids AS (SELECT DISTINCT stop_id FROM stops),
flags AS (
    SELECT route_id, from_stop, to_stop,
           from_stop IS NOT NULL AND from_stop NOT IN (SELECT stop_id FROM ids) AS f,
           to_stop IS NOT NULL AND to_stop NOT IN (SELECT stop_id FROM ids) AS t
    FROM routes
)
SELECT route_id, from_stop, to_stop,
       CASE WHEN f AND t THEN 'both' WHEN f THEN 'from' ELSE 'to' END AS unknown_end
FROM flags WHERE f OR t
"""

ROUTE_QUALITY_SUMMARY = """
WITH ids AS (SELECT DISTINCT stop_id FROM stops)
SELECT COUNT(*) AS total_routes,
       COUNT(*) FILTER (WHERE from_stop IS NULL) AS null_from,
       COUNT(*) FILTER (WHERE to_stop IS NULL) AS null_to,
       COUNT(*) FILTER (WHERE from_stop IS NOT NULL AND from_stop NOT IN (SELECT stop_id FROM ids))
           AS unknown_from,
       COUNT(*) FILTER (WHERE to_stop IS NOT NULL AND to_stop NOT IN (SELECT stop_id FROM ids)) AS unknown_to,
       COUNT(*) FILTER (WHERE from_stop = to_stop) AS self_loops,
       COUNT(*) FILTER (WHERE bus_number IS NULL) AS null_bus,
       COUNT(*) FILTER (WHERE travel_time IS NULL) AS null_time,
       COUNT(*) FILTER (WHERE travel_time <= 0) AS nonpositive_time,
       COUNT(*) FILTER (WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL)
           - (SELECT COUNT(*) FROM (SELECT DISTINCT from_stop, to_stop FROM routes
                                    WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL)) AS repeated_pair_rows
FROM routes
"""

DUPLICATE_STOP_IDS = """
SELECT stop_id, COUNT(*) AS row_count,
       COUNT(DISTINCT (stop_name, latitude, longitude)) AS version_count
FROM stops GROUP BY stop_id HAVING COUNT(*) >= 2
"""

REPEATED_STOP_PAIRS = """
SELECT from_stop, to_stop, COUNT(*) AS route_count,
       COUNT(DISTINCT bus_number) + MAX(CASE WHEN bus_number IS NULL THEN 1 ELSE 0 END) AS bus_count,
       MAX(route_id) AS last_route_id
FROM routes WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL
GROUP BY from_stop, to_stop HAVING COUNT(*) >= 2
"""

ONE_WAY_LINKS = """
WITH pairs AS (
    SELECT DISTINCT from_stop, to_stop FROM routes
    WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND from_stop <> to_stop
)
SELECT p.from_stop, p.to_stop FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.from_stop = p.to_stop AND q.to_stop = p.from_stop)
"""

ISOLATED_STOP_ROUTES = """
WITH ends AS (
    SELECT from_stop AS stop_id FROM routes WHERE from_stop IS NOT NULL
    UNION ALL SELECT to_stop FROM routes WHERE to_stop IS NOT NULL
),
deg AS (SELECT stop_id, COUNT(*) AS total FROM ends GROUP BY stop_id),
isolated AS (
    SELECT i.stop_id FROM (SELECT DISTINCT stop_id FROM stops) i LEFT JOIN deg d ON i.stop_id = d.stop_id
    WHERE COALESCE(d.total, 0) <= 2
)
SELECT route_id, from_stop, to_stop, bus_number, travel_time FROM routes
WHERE from_stop IN (SELECT stop_id FROM isolated) OR to_stop IN (SELECT stop_id FROM isolated)
"""

LATE_BATCH_ROWS = """
WITH starts AS (SELECT batch_no, MIN(received_at) AS first_received FROM route_batches GROUP BY batch_no)
SELECT DISTINCT r.batch_no, r.seq, r.received_at, s.first_received AS next_batch_start
FROM route_batches r JOIN starts s ON s.batch_no = r.batch_no + 1
WHERE r.received_at > s.first_received
"""

TRAVEL_TIME_OUTLIERS = """
SELECT route_id, from_stop, to_stop, bus_number, travel_time,
       CASE WHEN travel_time IS NULL THEN 'missing' WHEN travel_time <= 0 THEN 'not positive'
            ELSE 'too long' END AS issue
FROM routes WHERE travel_time IS NULL OR travel_time <= 0 OR travel_time > 600
"""

DUPLICATE_BATCH_ROWS = """
SELECT batch_no, seq, COUNT(*) AS copies, MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM route_batches GROUP BY batch_no, seq HAVING COUNT(*) >= 2
"""

SHARED_CORRIDORS = """
SELECT LEAST(from_stop, to_stop) AS stop_a, GREATEST(from_stop, to_stop) AS stop_b,
       COUNT(DISTINCT bus_number) AS bus_count, COUNT(*) AS route_count
FROM routes
WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND from_stop <> to_stop
GROUP BY 1, 2 HAVING COUNT(DISTINCT bus_number) >= 2
"""

UNION_ROUTE_BATCHES = """
SELECT 0 AS batch_no, route_id AS seq, from_stop, to_stop, bus_number, travel_time FROM routes
UNION ALL
SELECT batch_no, seq, from_stop, to_stop, bus_number, travel_time FROM route_batches
"""
