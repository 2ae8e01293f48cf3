"""Reference SQL (DuckDB dialect) for the connectivity operators.

Each constant states, over the tables ``stops`` and ``routes``, what the operator
of the same name returns. Tests run them in DuckDB and compare the results with
the Spark operators.
"""

# Degree per stop id and one connectivity row per stops row.
CONNECTIVITY_CTE = """
WITH ends AS (
    SELECT from_stop AS stop_id, 1 AS o, 0 AS i FROM routes WHERE from_stop IS NOT NULL
    UNION ALL
    SELECT to_stop AS stop_id, 0 AS o, 1 AS i FROM routes WHERE to_stop IS NOT NULL
),
deg AS (
    SELECT stop_id, SUM(o) AS o, SUM(i) AS i FROM ends GROUP BY stop_id
),
conn AS (
    SELECT s.stop_id,
           s.stop_name,
           CAST(COALESCE(d.o, 0) AS INTEGER) AS outgoing,
           CAST(COALESCE(d.i, 0) AS INTEGER) AS incoming,
           CAST(COALESCE(d.o, 0) + COALESCE(d.i, 0) AS INTEGER) AS total_connections
    FROM stops s LEFT JOIN deg d ON s.stop_id = d.stop_id
)
"""

ACCESSIBILITY_CASE = """CASE WHEN total_connections >= 6 THEN 'high'
            WHEN total_connections >= 4 THEN 'medium'
            WHEN total_connections = 3 THEN 'low'
            ELSE 'isolated' END"""

RANKING_ORDER = "total_connections DESC, stop_id ASC, stop_name ASC NULLS LAST"

STOP_CONNECTIVITY = CONNECTIVITY_CTE + "SELECT * FROM conn"

STOPS_WITH_OUTGOING = CONNECTIVITY_CTE + "SELECT stop_id, stop_name, outgoing FROM conn"

STOPS_WITH_INCOMING = CONNECTIVITY_CTE + "SELECT stop_id, stop_name, incoming FROM conn"

OUT_DEGREE = "SELECT from_stop, COUNT(*) AS outgoing FROM routes GROUP BY from_stop"

IN_DEGREE = "SELECT to_stop, COUNT(*) AS incoming FROM routes GROUP BY to_stop"

CLASSIFY_ACCESSIBILITY = CONNECTIVITY_CTE + f"SELECT *, {ACCESSIBILITY_CASE} AS accessibility FROM conn"

STOP_LABELS = "SELECT stop_id, stop_name FROM stops"

ISOLATED_STOPS = CONNECTIVITY_CTE + (
    "SELECT stop_id, stop_name, total_connections FROM conn WHERE total_connections <= 2"
)

LOW_ACCESS_STOPS = CONNECTIVITY_CTE + (
    "SELECT stop_id, stop_name, total_connections FROM conn WHERE total_connections = 3"
)

MEDIUM_ACCESS_STOPS = CONNECTIVITY_CTE + (
    "SELECT stop_id, stop_name, total_connections FROM conn WHERE total_connections BETWEEN 4 AND 5"
)

HIGH_ACCESS_STOPS = CONNECTIVITY_CTE + (
    "SELECT stop_id, stop_name, total_connections FROM conn WHERE total_connections >= 6"
)

DEGREE_STATS = CONNECTIVITY_CTE + """
SELECT AVG(total_connections) AS avg_degree,
       MAX(total_connections) AS max_degree,
       MIN(total_connections) AS min_degree
FROM conn
"""

ACCESSIBILITY_SUMMARY = CONNECTIVITY_CTE + """
SELECT CAST(COUNT(*) FILTER (WHERE total_connections >= 6) AS BIGINT) AS high_stops,
       CAST(COUNT(*) FILTER (WHERE total_connections BETWEEN 4 AND 5) AS BIGINT) AS medium_stops,
       CAST(COUNT(*) FILTER (WHERE total_connections = 3) AS BIGINT) AS low_stops,
       CAST(COUNT(*) FILTER (WHERE total_connections <= 2) AS BIGINT) AS isolated_stops
FROM conn
"""

COVERAGE_RECOMMENDATION = CONNECTIVITY_CTE + """
SELECT n AS isolated_stops,
       CASE WHEN n = 0 THEN 'Network well-connected!' ELSE 'Add routes to isolated stops' END AS recommendation
FROM (SELECT CAST(COUNT(*) FILTER (WHERE total_connections <= 2) AS BIGINT) AS n FROM conn)
"""

DEGREE_DISTRIBUTION = CONNECTIVITY_CTE + (
    "SELECT total_connections, COUNT(*) AS stop_rows FROM conn GROUP BY total_connections"
)

MAIN_HUB = CONNECTIVITY_CTE + f"SELECT * FROM conn ORDER BY {RANKING_ORDER} LIMIT 1"

TOP_HUBS = CONNECTIVITY_CTE + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {RANKING_ORDER}) AS INTEGER) AS rank,
       stop_id, stop_name, outgoing, incoming, total_connections
FROM conn ORDER BY {RANKING_ORDER} LIMIT 5
"""

TOP_HUBS_WITH_CLASS = CONNECTIVITY_CTE + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {RANKING_ORDER}) AS INTEGER) AS rank,
       stop_id, stop_name, outgoing, incoming, total_connections,
       {ACCESSIBILITY_CASE} AS accessibility
FROM conn ORDER BY {RANKING_ORDER} LIMIT 5
"""

CONNECTIVITY_RANKING = CONNECTIVITY_CTE + f"""
SELECT ROW_NUMBER() OVER (ORDER BY {RANKING_ORDER}) AS position,
       stop_id, stop_name, outgoing, incoming, total_connections
FROM conn
"""

CONNECTIVITY_CHART_ORDER = CONNECTIVITY_CTE + """
SELECT ROW_NUMBER() OVER (
           ORDER BY total_connections ASC, stop_id DESC, stop_name DESC NULLS FIRST) - 1 AS position,
       stop_id, stop_name, total_connections
FROM conn
"""

ACCESSIBILITY_COLOR = CONNECTIVITY_CTE + """
SELECT stop_id, total_connections,
       CASE WHEN total_connections >= 6 THEN '#E74C3C'
            WHEN total_connections >= 4 THEN '#F39C12'
            WHEN total_connections = 3 THEN '#27AE60'
            ELSE '#3498DB' END AS color
FROM conn
"""

ACCESSIBILITY_SEVERITY = CONNECTIVITY_CTE + """
SELECT stop_id, total_connections,
       CASE WHEN total_connections >= 6 THEN 'EXCELLENT'
            WHEN total_connections >= 4 THEN 'ACCEPTABLE'
            WHEN total_connections = 3 THEN 'CONCERN'
            ELSE 'CRITICAL' END AS severity
FROM conn
"""

HUB_LABEL = CONNECTIVITY_CTE + """
SELECT stop_id,
       COALESCE(stop_name, CAST(stop_id AS VARCHAR)) || ' - ' || CAST(total_connections AS VARCHAR)
       || ' connections (Out: ' || CAST(outgoing AS VARCHAR) || ', In: ' || CAST(incoming AS VARCHAR) || ')'
       AS label
FROM conn
"""

APPROX_DEGREE_EXACT_QUANTILES = CONNECTIVITY_CTE + """
SELECT q, CAST(quantile_disc(total_connections, q) AS INTEGER) AS value
FROM conn, (VALUES (0.5), (0.9), (0.99)) AS t(q)
GROUP BY q
"""
