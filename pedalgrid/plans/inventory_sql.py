"""DuckDB SQL equivalents of jobs in :mod:`pedalgrid.plans.inventory`."""

from pedalgrid.plans.timeline_sql import VALID_POSITION, TIMELINE

INVENTORY_CHANGE_FEED = f"""
WITH {TIMELINE},
batch_ends AS (
    SELECT epoch_us(ts) // 5000000 AS batch_id, bike_id,
           if(notice, NULL, lat) AS new_lat, if(notice, NULL, lon) AS new_lon
    FROM timeline WHERE epoch_us(ts) // 5000000 IS DISTINCT FROM epoch_us(after.ts) // 5000000
),
compared AS (
    SELECT *, lag(new_lat) OVER bike AS old_lat, lag(new_lon) OVER bike AS old_lon
    FROM batch_ends WINDOW bike AS (PARTITION BY bike_id ORDER BY batch_id)
)
SELECT batch_id, bike_id,
       CASE WHEN old_lat IS NULL THEN 'insert' WHEN new_lat IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_lat, old_lon, new_lat, new_lon
FROM compared WHERE old_lat IS DISTINCT FROM new_lat OR old_lon IS DISTINCT FROM new_lon
"""

INVENTORY_DAILY_SNAPSHOTS = f"""
WITH {TIMELINE}
SELECT snapshot_date, bike_id, lat, lon, since AS reported_ts
FROM (SELECT DISTINCT ts::DATE AS snapshot_date FROM bike_rows)
JOIN stays ON since::DATE <= snapshot_date AND snapshot_date < until::DATE
"""

INVENTORY_LATE_MERGE = f"""
WITH reports AS (
    SELECT DISTINCT *, if(sent_ts IS NULL OR sent_ts > ts, ts, sent_ts) AS event_ts
    FROM bike_locations WHERE bike_id IS NOT NULL AND {VALID_POSITION}
)
SELECT bike_id, lat, lon, event_ts, seq,
       row_number() OVER (PARTITION BY bike_id ORDER BY ts DESC, seq DESC) > 1 AS overruled
FROM reports QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY event_ts DESC, seq DESC) = 1
"""
