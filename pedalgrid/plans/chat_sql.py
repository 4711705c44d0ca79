"""DuckDB reference queries for :mod:`pedalgrid.plans.chat`."""

from pedalgrid.plans.presence_sql import PRESENCE

CHAT = "chat AS (SELECT DISTINCT *, concat(user_name, ': ', message) AS line FROM chat_messages)"

WORLD_CHAT_DELIVERY = f"""
WITH {PRESENCE}, {CHAT}
SELECT s.user_id, connect_ts, count(seq) AS received,
       first(seq ORDER BY ts, seq) AS first_seq, last(seq ORDER BY ts, seq) AS last_seq
FROM sessions s LEFT JOIN (FROM chat WHERE room_id IS NULL) ON connect_ts <= ts AND ts < gone_ts
GROUP BY ALL
"""

CHAT_TRANSCRIPTS = f"""
WITH {CHAT}
SELECT coalesce('room:' || room_id, 'world') AS channel, date_trunc('hour', ts) AS hour_start, count(*) AS messages,
       string_agg(line, chr(10) ORDER BY ts, seq) AS transcript
FROM chat WHERE room_id IS DISTINCT FROM '' GROUP BY ALL
"""

LAST_CHAT_MESSAGE = f"""
WITH {PRESENCE}, {CHAT}
SELECT user_id, seq, ts, user_name, message,
       user_id IN (SELECT user_id FROM logins WHERE gone_ts = TIMESTAMP '9999-01-01') AS on_map
FROM chat WHERE room_id IS NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1
"""
