"""DuckDB SQL equivalents of the final results of :mod:`pedalgrid.streaming.requests`."""

from pedalgrid.plans.timeline_sql import CELL, REQUESTS, TIMELINE, seconds

DEMAND_WINDOWS_STREAM = f"""
WITH {REQUESTS}
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, {CELL},
       count(*) AS requests, count(DISTINCT user_id) AS riders
FROM (SELECT *, if(sent_ts IS NULL OR sent_ts > ts, ts, sent_ts) AS event_ts FROM requests)
WHERE ts <= event_ts + INTERVAL 10 MINUTE GROUP BY ALL
"""

DEMAND_SURGE_STREAM = f"""
WITH {REQUESTS},
windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) - back * INTERVAL 5 MINUTE AS window_start, {CELL},
           count(DISTINCT user_id) AS riders
    FROM requests, range(3) steps(back) GROUP BY ALL
)
SELECT w.*, coalesce(b.riders, 0) AS riders_before
FROM windows w LEFT JOIN windows b
  ON b.cell_lat = w.cell_lat AND b.cell_lon = w.cell_lon AND b.window_start = w.window_start - INTERVAL 15 MINUTE
WHERE w.riders >= 5 AND w.riders >= 3 * riders_before
"""

REQUEST_OUTCOMES_STREAM = f"""
WITH {REQUESTS}, {TIMELINE}
SELECT r.seq, r.user_id, if(n.seq IS NULL, 'timed_out', 'answered') AS outcome, n.seq AS notice_seq, n.bike_id,
       {seconds("r.ts", "n.ts")} AS wait_s
FROM requests r LEFT JOIN (FROM bike_rows WHERE notice) n
  ON n.user_id = r.user_id AND n.ts BETWEEN r.ts AND r.ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY n.ts, n.seq) = 1
"""
