"""DuckDB reference queries for the final results of :mod:`pedalgrid.streaming.views`."""

from pedalgrid.plans.presence_sql import PRESENCE
from pedalgrid.plans.rooms_sql import ROOMS
from pedalgrid.plans.timeline_sql import TIMELINE

HELD_BIKE_SERVICE = f"""
WITH {TIMELINE}
SELECT user_id, bike_id, lat AS bike_lat, lon AS bike_lon, ts AS held_since FROM bike_rows WHERE user_id IS NOT NULL
QUALIFY notice AND row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, notice DESC, seq DESC) = 1
"""

PRESENCE_SERVICE = f"""
WITH {PRESENCE}
SELECT user_id, user_name, avatar, login_lat AS lat, login_lon AS lon, ts AS login_ts
FROM logins WHERE gone_ts = TIMESTAMP '9999-01-01'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
"""

ROOM_SERVICE = f"""
WITH {ROOMS}
SELECT room_id, last(user_id ORDER BY ts, seq) FILTER (kind = 'create') AS leader_id,
       count(DISTINCT user_id) FILTER (left_ts IS NULL) AS member_count,
       coalesce(string_agg(DISTINCT user_id, ',' ORDER BY user_id) FILTER (left_ts IS NULL), '') AS members
FROM joins GROUP BY room_id
"""
