"""DuckDB SQL equivalents of the queries in :mod:`pedalgrid.plans.supply`."""

from pedalgrid.plans.timeline_sql import CELL, REQUESTS, TIMELINE

SUPPLY_DEMAND_CELLS = f"""
WITH {TIMELINE}, {REQUESTS},
demand AS (
    SELECT {CELL}, date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(DISTINCT user_id) AS riders
    FROM requests GROUP BY ALL
)
SELECT d.*, count(bike_id) AS free_bikes, greatest(max(riders) - count(bike_id), 0) AS shortfall
FROM demand d LEFT JOIN stays s
  ON s.cell_lat = d.cell_lat AND s.cell_lon = d.cell_lon AND since < hour_start AND hour_start <= until
GROUP BY ALL
"""

STOCKOUT_INTERVALS = f"""
WITH {TIMELINE}, {REQUESTS},
lasting AS (FROM stays WHERE since < until),
stockouts AS (
    SELECT DISTINCT cell_lat, cell_lon, until AS start_ts, (
        SELECT min(since) FROM lasting WHERE cell_lat = s.cell_lat AND cell_lon = s.cell_lon AND until > s.until
    ) AS end_ts
    FROM lasting s WHERE until < TIMESTAMP '9999-01-01'
)
SELECT o.*, count(r.ts) AS requests
FROM stockouts o LEFT JOIN (SELECT ts, {CELL} FROM requests) r
  ON r.cell_lat = o.cell_lat AND r.cell_lon = o.cell_lon AND start_ts <= ts AND (end_ts IS NULL OR ts < end_ts)
WHERE end_ts IS NULL OR end_ts > start_ts GROUP BY ALL
"""
