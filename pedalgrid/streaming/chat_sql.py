"""DuckDB SQL queries that reproduce the final results of :mod:`pedalgrid.streaming.chat`."""

from pedalgrid.plans.chat_sql import CHAT

CHAT_BUBBLES = f"""
WITH {CHAT},
world AS (
    SELECT *, ts + INTERVAL 5 SECOND AS expiry, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS next_ts
    FROM chat WHERE room_id IS NULL
)
SELECT seq, user_id, line AS bubble, ts AS shown_from, if(next_ts < expiry, next_ts, expiry) AS shown_until,
       if(next_ts < expiry, 'replaced', 'expired') AS ended_by
FROM world
"""

ROOM_CONVERSATIONS_STREAM = f"""
WITH {CHAT},
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY room_id ORDER BY ts, seq) + INTERVAL 5 MINUTE, true) AS starts
    FROM chat WHERE room_id <> ''
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY room_id ORDER BY ts, seq) AS conversation FROM marked)
SELECT room_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages, count(DISTINCT user_id) AS speakers
FROM numbered GROUP BY room_id, conversation
"""
