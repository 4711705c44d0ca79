"""DuckDB reference queries for :mod:`pedalgrid.plans.presence`."""

from pedalgrid.plans.timeline_sql import VALID_POSITION, TIMELINE, seconds

_DECIMAL_PATTERN = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PRESENCE = f"""
presence AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, step, seq) AS place,
           (SELECT coalesce(min(d.ts), TIMESTAMP '9999-01-01') FROM presence_events d
            WHERE d.kind = 'disconnect' AND d.user_id = p.user_id AND d.ts >= p.ts) AS gone_ts
    FROM (SELECT DISTINCT *, list_position(['connect', 'login', 'disconnect'], kind) AS step FROM presence_events) p
    WHERE step > 0
),
logins AS (
    SELECT * EXCLUDE (lat, lon), if({VALID_POSITION}, lat, NULL) AS login_lat, if({VALID_POSITION}, lon, NULL) AS login_lon
    FROM (
        SELECT *, try_cast(regexp_extract(trim(coordinate[1], ' '), {_DECIMAL_PATTERN}) AS DOUBLE) AS lat,
                  try_cast(regexp_extract(trim(coordinate[2], ' '), {_DECIMAL_PATTERN}) AS DOUBLE) AS lon
        FROM presence WHERE kind = 'login'
    )
),
sessions AS (SELECT user_id, min(ts) AS connect_ts, gone_ts FROM presence WHERE kind = 'connect' GROUP BY ALL)"""

PRESENCE_SESSIONS = f"""
WITH {PRESENCE}
SELECT s.user_id, row_number() OVER (PARTITION BY s.user_id ORDER BY connect_ts) AS session_no, connect_ts,
       nullif(s.gone_ts, TIMESTAMP '9999-01-01') AS disconnect_ts,
       {seconds("connect_ts", "disconnect_ts")} AS duration_s,
       count(l.seq) AS logins, last(l.user_name ORDER BY l.place) AS user_name
FROM sessions s LEFT JOIN logins l ON l.user_id = s.user_id AND l.ts BETWEEN s.connect_ts AND s.gone_ts
GROUP BY s.user_id, connect_ts, s.gone_ts
"""

ONLINE_USER_PEAKS = f"""
WITH {PRESENCE},
moments AS (SELECT ts FROM presence_events UNION SELECT date_trunc('hour', ts) FROM presence_events),
counted AS (
    SELECT ts, count(user_id) AS online FROM moments LEFT JOIN sessions ON connect_ts <= ts AND ts < gone_ts GROUP BY ts
)
SELECT date_trunc('hour', ts) AS hour_start, first(online ORDER BY ts) AS at_start, max(online) AS peak,
       first(ts ORDER BY online DESC, ts) AS peak_ts
FROM counted GROUP BY 1
"""

CONNECT_SNAPSHOTS = f"""
WITH {PRESENCE}, {TIMELINE},
visitors AS (SELECT user_id, min(connect_ts) AS connect_ts FROM sessions GROUP BY 1),
listed AS (
    SELECT v.user_id, count(DISTINCT l.user_id) AS listed_users
    FROM visitors v LEFT JOIN logins l ON l.ts <= connect_ts AND connect_ts < l.gone_ts GROUP BY 1
)
SELECT user_id, connect_ts, count(bike_id) AS free_bikes, avg(lat) AS mean_lat, avg(lon) AS mean_lon, listed_users
FROM visitors JOIN listed USING (user_id) LEFT JOIN stays ON since <= connect_ts AND connect_ts < until
GROUP BY ALL
"""

VISIT_FUNNEL = """
WITH a AS (SELECT user_id AS id, min(ts) AS t1 FROM presence_events WHERE kind = 'connect' GROUP BY 1),
b AS (SELECT *, (SELECT min(ts) FROM presence_events WHERE kind = 'login' AND user_id = id AND ts >= t1) AS t2 FROM a),
c AS (SELECT *, (SELECT min(ts) FROM bike_requests WHERE user_id = id AND ts >= t2) AS t3 FROM b),
d AS (SELECT *, (SELECT min(ts) FROM match_notices WHERE user_id = id AND ts >= t3) AS t4 FROM c),
e AS (SELECT *, (SELECT min(ts) FROM bike_locations WHERE user_id = id AND ts >= t4) AS t5 FROM d)
SELECT t1::DATE AS visit_date, count(t1) AS connected, count(t2) AS logged_in, count(t3) AS requested,
       count(t4) AS served, count(t5) AS returned
FROM e GROUP BY 1
"""

MAP_SNAPSHOT = f"""
WITH {TIMELINE}, {PRESENCE}, asked AS (SELECT TIMESTAMP '2025-03-20 17:30:00' AS moment)
SELECT 'bike' AS kind, bike_id::VARCHAR AS item_id, lat, lon, since AS since_ts, NULL AS user_name, NULL AS avatar
FROM stays JOIN asked ON since <= moment AND moment < until
UNION ALL
SELECT 'user', user_id, login_lat, login_lon, ts, user_name, avatar
FROM logins JOIN asked ON ts <= moment AND moment < gone_ts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
"""
