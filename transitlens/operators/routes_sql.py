"""Reference SQL (DuckDB dialect) for the route operators."""

STOP_NAMES_CTE = """
WITH names AS (SELECT stop_id, MIN(stop_name) AS stop_name FROM stops GROUP BY stop_id)
"""

TRAVEL_TIME_STATS = """
SELECT AVG(travel_time) AS avg_travel, MAX(travel_time) AS max_travel, MIN(travel_time) AS min_travel
FROM routes
"""

UNIQUE_BUS_COUNT = "SELECT COUNT(*) AS unique_buses FROM (SELECT DISTINCT bus_number FROM routes)"

BUS_FREQUENCY = "SELECT bus_number, COUNT(*) AS route_count FROM routes GROUP BY bus_number"

BUS_ORDER = "route_count DESC, bus_number ASC NULLS LAST"

BUS_FREQUENCY_RANKING = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {BUS_ORDER}) AS position, bus_number, route_count
FROM ({BUS_FREQUENCY})
"""

MOST_ACTIVE_BUS = f"SELECT bus_number, route_count FROM ({BUS_FREQUENCY}) ORDER BY {BUS_ORDER} LIMIT 1"

BUSIEST_BUSES = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {BUS_ORDER}) AS INTEGER) AS rank, bus_number, route_count
FROM ({BUS_FREQUENCY}) ORDER BY {BUS_ORDER} LIMIT 5
"""

TIME_BAND_CASE = """CASE WHEN travel_time > 30 THEN 'long'
            WHEN travel_time > 15 THEN 'medium'
            ELSE 'short' END"""

CLASSIFY_TRAVEL_TIME = f"SELECT route_id, travel_time, {TIME_BAND_CASE} AS time_band FROM routes"

TRAVEL_BAND_COUNTS = f"""
SELECT b.time_band, COUNT(r.band) AS route_count
FROM (VALUES ('short'), ('medium'), ('long')) AS b(time_band)
LEFT JOIN (SELECT {TIME_BAND_CASE} AS band FROM routes) r ON r.band = b.time_band
GROUP BY b.time_band
"""

ROUTES_WITH_STOP_NAMES = STOP_NAMES_CTE + """
SELECT r.route_id, r.from_stop, r.to_stop, r.bus_number, r.travel_time,
       f.stop_name AS from_name, t.stop_name AS to_name
FROM routes r
LEFT JOIN names f ON r.from_stop = f.stop_id
LEFT JOIN names t ON r.to_stop = t.stop_id
"""

LONGEST_ROUTES = STOP_NAMES_CTE + """
, best AS (
    SELECT * FROM routes ORDER BY travel_time DESC NULLS LAST, route_id ASC LIMIT 3
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY b.travel_time DESC NULLS LAST, b.route_id ASC) AS INTEGER) AS rank,
       b.route_id, b.bus_number, f.stop_name AS from_name, t.stop_name AS to_name, b.travel_time
FROM best b
LEFT JOIN names f ON b.from_stop = f.stop_id
LEFT JOIN names t ON b.to_stop = t.stop_id
"""

SHORTEST_ROUTES = STOP_NAMES_CTE + """
, best AS (
    SELECT * FROM routes ORDER BY travel_time ASC NULLS LAST, route_id ASC LIMIT 3
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY b.travel_time ASC NULLS LAST, b.route_id ASC) AS INTEGER) AS rank,
       b.route_id, b.bus_number, f.stop_name AS from_name, t.stop_name AS to_name, b.travel_time
FROM best b
LEFT JOIN names f ON b.from_stop = f.stop_id
LEFT JOIN names t ON b.to_stop = t.stop_id
"""

ROUTE_LABEL = STOP_NAMES_CTE + """
SELECT r.route_id,
       'Bus ' || COALESCE(CAST(r.bus_number AS VARCHAR), '?') || ': '
       || COALESCE(f.stop_name, CAST(r.from_stop AS VARCHAR), '?') || ' -> '
       || COALESCE(t.stop_name, CAST(r.to_stop AS VARCHAR), '?') || ' ('
       || COALESCE(CAST(r.travel_time AS VARCHAR), '?') || ' min)' AS label
FROM routes r
LEFT JOIN names f ON r.from_stop = f.stop_id
LEFT JOIN names t ON r.to_stop = t.stop_id
"""

BUS_LINE_PROFILE = """
WITH stats AS (
    SELECT bus_number, COUNT(*) AS route_count, AVG(travel_time) AS avg_travel,
           MIN(travel_time) AS min_travel, MAX(travel_time) AS max_travel
    FROM routes GROUP BY bus_number
),
served AS (
    SELECT bus_number, COUNT(DISTINCT stop_id) AS stops_served FROM (
        SELECT bus_number, from_stop AS stop_id FROM routes
        UNION ALL SELECT bus_number, to_stop FROM routes
    ) GROUP BY bus_number
)
SELECT s.bus_number, s.route_count, COALESCE(v.stops_served, 0) AS stops_served,
       s.avg_travel, s.min_travel, s.max_travel
FROM stats s LEFT JOIN served v ON s.bus_number IS NOT DISTINCT FROM v.bus_number
"""

STOP_BUS_COUNTS = """
WITH touch AS (
    SELECT DISTINCT stop_id, bus_number FROM (
        SELECT from_stop AS stop_id, bus_number FROM routes WHERE from_stop IS NOT NULL
        UNION ALL SELECT to_stop, bus_number FROM routes WHERE to_stop IS NOT NULL
    )
),
per_stop AS (SELECT stop_id, COUNT(*) AS bus_count FROM touch GROUP BY stop_id)
SELECT i.stop_id, COALESCE(p.bus_count, 0) AS bus_count
FROM (SELECT DISTINCT stop_id FROM stops) i LEFT JOIN per_stop p ON i.stop_id = p.stop_id
"""

STOPS_PREVIEW = """
SELECT * FROM stops
ORDER BY stop_id ASC, stop_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
LIMIT 5
"""

ROUTES_PREVIEW = "SELECT * FROM routes ORDER BY route_id LIMIT 5"

APPROX_TRAVEL_EXACT_QUANTILES = """
SELECT q, CAST(quantile_disc(travel_time, q) AS INTEGER) AS value
FROM routes, (VALUES (0.5), (0.9), (0.99)) AS t(q)
GROUP BY q
"""
