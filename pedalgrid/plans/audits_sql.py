"""DuckDB reference queries for :mod:`pedalgrid.plans.audits`."""

from pedalgrid.plans.timeline_sql import VALID_POSITION, TIMELINE, distance, seconds

NOTICE_AUDIT = f"""
WITH {TIMELINE}
SELECT seq, bike_id, user_id,
       CASE WHEN before IS NULL THEN 'unknown_bike' WHEN before.notice THEN 'already_taken'
            WHEN {distance("t", "before")} > 0.001 THEN 'wrong_position' ELSE 'ok' END AS verdict,
       before.ts AS previous_ts, if(before.notice, before.user_id, NULL) AS previous_holder_id
FROM timeline t WHERE notice
"""

RETURN_AUDIT = f"""
WITH {TIMELINE},
handovers AS (
    SELECT *, lag(r) OVER (PARTITION BY bike_id ORDER BY ts, notice, seq) AS before
    FROM bike_rows r WHERE notice OR user_id IS NOT NULL
)
SELECT seq, bike_id, user_id,
       CASE WHEN bike_id = 0 THEN 'phantom' WHEN before.notice IS NOT TRUE THEN 'not_in_use'
            WHEN before.user_id = user_id THEN 'ok' ELSE 'other_rider' END AS verdict,
       if(verdict IN ('ok', 'other_rider'), before.seq, NULL) AS notice_seq
FROM handovers WHERE NOT notice
"""

UNRENTED_MOVES = f"""
WITH {TIMELINE}
SELECT seq, bike_id, ts, before.seq AS previous_seq, {distance("t", "before")} AS distance,
       {seconds("before.ts", "ts")} AS gap_s,
       coalesce(NOT after.notice AND {distance("after", "before")} <= 0.001, false) AS bounced
FROM timeline t WHERE NOT notice AND NOT before.notice AND distance > 0.01
"""

MULTI_BIKE_HOLDERS = f"""
WITH {TIMELINE},
held AS (
    SELECT seq, user_id, ts, after.ts AS until FROM timeline
    WHERE notice AND user_id IS NOT NULL AND after.ts IS DISTINCT FROM ts
),
at_once AS (
    SELECT a.seq, a.user_id, a.ts, count(*) AS bikes
    FROM held a JOIN held b ON a.user_id = b.user_id AND b.ts <= a.ts AND (b.until IS NULL OR b.until > a.ts)
    GROUP BY ALL
)
SELECT user_id, count(*) AS holds, max(bikes) AS peak_bikes, first(ts ORDER BY bikes DESC, ts) AS peak_ts
FROM at_once GROUP BY user_id HAVING peak_bikes >= 2
"""

ABANDONED_BIKES = f"""
WITH {TIMELINE},
abandoned AS (
    SELECT n.seq, n.bike_id, n.user_id, n.place, min(d.ts) AS left_ts
    FROM timeline n JOIN presence_events d
      ON d.user_id = n.user_id AND d.kind = 'disconnect' AND d.ts >= n.ts AND (n.after IS NULL OR d.ts < n.after.ts)
    WHERE n.notice GROUP BY ALL
)
SELECT seq, bike_id, user_id, left_ts,
       (SELECT min(ts) FROM timeline WHERE bike_id = a.bike_id AND place > a.place AND NOT notice) AS recovered_ts
FROM abandoned a
"""

FEED_QUALITY_DAILY = f"""
WITH feeds AS (
    SELECT 'locations' AS feed, seq, ts, bike_id IS NULL AS nameless, lat, lon, sent_ts FROM bike_locations
    UNION ALL
    SELECT 'requests', seq, ts, user_id IS NULL, lat, lon, sent_ts FROM bike_requests
)
SELECT feed, ts::DATE AS feed_date, count(*) AS deliveries, count(DISTINCT seq) AS messages,
       count(DISTINCT seq) FILTER (nameless) AS no_id,
       count(DISTINCT seq) FILTER (({VALID_POSITION}) IS NOT TRUE) AS bad_position,
       count(DISTINCT seq) FILTER (sent_ts IS NULL) AS no_clock,
       count(DISTINCT seq) FILTER (sent_ts > ts) AS clock_ahead,
       count(DISTINCT seq) FILTER (ts > sent_ts + INTERVAL 10 MINUTE) AS late
FROM feeds GROUP BY ALL
"""
