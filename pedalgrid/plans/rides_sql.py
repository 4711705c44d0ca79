"""DuckDB reference queries for :mod:`pedalgrid.plans.rides`."""

from pedalgrid.plans.timeline_sql import TIMELINE, distance, seconds

RIDES = f"""
WITH {TIMELINE},
started AS (SELECT *, if(after.notice, NULL, after) AS stop FROM timeline WHERE notice)
SELECT seq, bike_id, user_id, ts AS start_ts, lat AS start_lat, lon AS start_lon,
       CASE WHEN after IS NULL THEN 'open' WHEN after.notice THEN 'reassigned'
            WHEN after.user_id IS NULL THEN 'reported' ELSE 'returned' END AS outcome,
       stop.ts AS end_ts, stop.lat AS end_lat, stop.lon AS end_lon,
       {seconds("ts", "stop.ts")} AS duration_s, {distance("started", "stop")} AS distance
FROM started
"""

RIDE_FLOWS = f"""
SELECT floor(start_lat * 100)::INT AS from_cell_lat, floor(start_lon * 100)::INT AS from_cell_lon,
       floor(end_lat * 100)::INT AS to_cell_lat, floor(end_lon * 100)::INT AS to_cell_lon,
       count(*) AS rides, count(DISTINCT user_id) AS riders,
       avg(duration_s) AS mean_duration_s, median(duration_s) AS median_duration_s
FROM ({RIDES}) WHERE outcome = 'returned' GROUP BY ALL
"""
