"""DuckDB reference queries for :mod:`pedalgrid.plans.offers`, comparing every request with every bike."""

from pedalgrid.plans.timeline_sql import VALID_POSITION, REQUESTS, TIMELINE, distance

NEAREST_BIKE = f"""
WITH {REQUESTS},
bikes AS (
    SELECT * FROM bike_locations WHERE bike_id IS NOT NULL AND {VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT r.seq, r.user_id, b.bike_id, b.lat AS bike_lat, b.lon AS bike_lon, {distance("r", "b")} AS distance
FROM requests r LEFT JOIN bikes b ON true
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY distance, b.bike_id) = 1
"""

NEAREST_FREE_BIKES = f"""
WITH {REQUESTS}, {TIMELINE},
options AS (
    SELECT r.seq, s.bike_id, s.lat AS bike_lat, s.lon AS bike_lon, {distance("r", "s")} AS distance
    FROM requests r JOIN stays s ON s.since <= r.ts AND r.ts < s.until
)
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY distance, bike_id))::INT AS choice,
       bike_id, bike_lat, bike_lon, distance
FROM options QUALIFY choice <= 3
"""

MATCH_DISTANCE_AUDIT = f"""
WITH {REQUESTS}, {TIMELINE},
answers AS (
    SELECT n.seq, n.ts, r.seq AS request_seq, r.lat, r.lon, {distance("r", "n")} AS distance
    FROM bike_rows n JOIN requests r ON r.user_id = n.user_id AND r.ts BETWEEN n.ts - INTERVAL 60 SECOND AND n.ts
    WHERE n.notice QUALIFY row_number() OVER (PARTITION BY n.seq ORDER BY r.ts DESC, r.seq DESC) = 1
)
SELECT a.seq, a.request_seq, a.distance, s.bike_id AS nearest_bike_id, {distance("a", "s")} AS nearest_distance
FROM answers a LEFT JOIN stays s ON s.since < a.ts AND a.ts <= s.until
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY nearest_distance, s.bike_id) = 1
"""
