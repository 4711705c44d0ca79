"""DuckDB SQL equivalents of the jobs in :mod:`pedalgrid.plans.fleet`."""

from pedalgrid.plans.timeline_sql import REQUESTS, TIMELINE, distance, seconds

_STATE_COLUMNS_SQL = "if(notice, 'in_use', 'free') AS status, lat, lon, if(notice, user_id, NULL) AS holder_id"

BIKE_STATUS = f"""
WITH {TIMELINE}
SELECT bike_id, {_STATE_COLUMNS_SQL}, ts AS last_ts FROM timeline WHERE after IS NULL
"""

BIKE_STATUS_HISTORY = f"""
WITH {TIMELINE}
SELECT bike_id, row_number() OVER versions AS version_no, {_STATE_COLUMNS_SQL}, ts AS valid_from, lead(ts) OVER versions AS valid_to
FROM timeline
WHERE before IS NULL OR notice <> before.notice OR lat <> before.lat OR lon <> before.lon
   OR notice AND user_id IS DISTINCT FROM before.user_id
WINDOW versions AS (PARTITION BY bike_id ORDER BY place)
"""

BIKE_DAILY_UTILIZATION = f"""
WITH {TIMELINE},
states AS (SELECT *, coalesce(after.ts, (FROM the_end)) AS until FROM timeline),
days AS (SELECT *, unnest(generate_series(ts::DATE, until::DATE, INTERVAL 1 DAY)) AS midnight FROM states),
pieces AS (SELECT *, {seconds("greatest(ts, midnight)", "least(until, midnight + INTERVAL 1 DAY)")} AS s FROM days)
SELECT bike_id, midnight::DATE AS usage_date, sum(if(notice, s, 0)) AS in_use_s, sum(if(notice, 0, s)) AS free_s,
       count(*) FILTER (notice AND ts >= midnight) AS matches
FROM pieces GROUP BY ALL
"""

IDLE_BIKES = f"""
WITH {TIMELINE}, {REQUESTS},
free AS (
    SELECT bike_id, last(lat ORDER BY place) AS lat, last(lon ORDER BY place) AS lon, min(ts) AS idle_since
    FROM timeline t WHERE NOT EXISTS (SELECT 1 FROM timeline WHERE notice AND bike_id = t.bike_id AND place >= t.place)
    GROUP BY bike_id
)
SELECT b.bike_id, b.lat, b.lon, idle_since, count(r.seq) AS requests_nearby
FROM free b LEFT JOIN requests r ON r.ts >= idle_since AND {distance("b", "r")} <= 0.005
WHERE idle_since + INTERVAL 48 HOUR <= (FROM the_end) GROUP BY ALL
"""

FREE_BIKE_TILES = f"""
WITH {TIMELINE}
SELECT zoom::INT AS zoom,
       least(greatest(floor((lon + 180) / 360 * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT AS tile_x,
       least(greatest(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT
           AS tile_y,
       count(*) AS bikes, avg(lat) AS mean_lat, avg(lon) AS mean_lon, min(bike_id) AS min_bike_id
FROM timeline, range(8, 17) zooms(zoom) WHERE after IS NULL AND NOT notice GROUP BY ALL
"""
