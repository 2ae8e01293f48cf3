"""Reference SQL (DuckDB dialect) for what the batch jobs return."""

from transitlens.operators.connectivity_sql import CONNECTIVITY_RANKING

# The analysis export returns the connectivity ranking it wrote.
NETWORK_ANALYSIS_EXPORT = CONNECTIVITY_RANKING

# The dataset build numbers route batch rows by (batch_no, seq).
NETWORK_DATASET_BUILD = """
SELECT ROW_NUMBER() OVER (ORDER BY batch_no, seq) AS route_id,
       from_stop, to_stop, bus_number, travel_time
FROM route_batches
"""

ROUTES_BATCH_MERGE = """
WITH deliveries AS (
  SELECT from_stop, to_stop, bus_number, travel_time, batch_no, seq,
         row_number() OVER (PARTITION BY from_stop, to_stop, bus_number ORDER BY batch_no DESC, seq DESC) AS newest,
         row_number() OVER (PARTITION BY from_stop, to_stop, bus_number ORDER BY batch_no, seq) AS oldest
  FROM route_batches
), latest AS (
  SELECT l.from_stop, l.to_stop, l.bus_number, l.travel_time, f.batch_no, f.seq
  FROM deliveries l JOIN deliveries f
    ON l.newest = 1 AND f.oldest = 1 AND l.from_stop IS NOT DISTINCT FROM f.from_stop
   AND l.to_stop IS NOT DISTINCT FROM f.to_stop AND l.bus_number IS NOT DISTINCT FROM f.bus_number
)
SELECT r.route_id, r.from_stop, r.to_stop, r.bus_number,
       CASE WHEN l.batch_no IS NULL THEN r.travel_time ELSE l.travel_time END AS travel_time
FROM routes r LEFT JOIN latest l
  ON r.from_stop IS NOT DISTINCT FROM l.from_stop AND r.to_stop IS NOT DISTINCT FROM l.to_stop
 AND r.bus_number IS NOT DISTINCT FROM l.bus_number
UNION ALL
SELECT (SELECT coalesce(max(route_id), 0) FROM routes) + row_number() OVER (ORDER BY batch_no, seq),
       from_stop, to_stop, bus_number, travel_time
FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM routes r
  WHERE r.from_stop IS NOT DISTINCT FROM l.from_stop AND r.to_stop IS NOT DISTINCT FROM l.to_stop
    AND r.bus_number IS NOT DISTINCT FROM l.bus_number)
"""
