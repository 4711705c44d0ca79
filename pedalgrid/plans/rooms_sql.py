"""DuckDB reference queries for :mod:`pedalgrid.plans.rooms`."""

from pedalgrid.plans.presence_sql import PRESENCE

ROOMS = f"""{PRESENCE},
room_rows AS (SELECT DISTINCT * FROM room_events),
joins AS (
    SELECT *, (SELECT min(ts) FROM presence WHERE kind = 'disconnect' AND user_id = j.user_id AND ts >= j.ts) AS left_ts
    FROM room_rows j WHERE room_id <> '' AND (kind = 'create' OR kind = 'answer' AND status = 1)
),
led AS (
    SELECT * FROM room_rows e WHERE kind = 'event' AND user_id = (
        SELECT last(user_id ORDER BY ts, seq) FROM joins WHERE kind = 'create' AND room_id = e.room_id AND ts <= e.ts
    )
)"""


def _audience(messages_table: str) -> str:
    return f"""(
    SELECT m.*, j.user_id AS recipient_id
    FROM {messages_table} m JOIN joins j ON j.room_id = m.room_id AND j.ts <= m.ts AND (j.left_ts IS NULL OR j.left_ts > m.ts)
    UNION
    SELECT *, user_id FROM {messages_table} WHERE room_id IS NOT NULL
)"""


ROOM_EVENT_DELIVERY = f"""
WITH {ROOMS}
SELECT seq, recipient_id, room_id, event_type, payload FROM {_audience("led")}
WHERE event_type = 'travel' OR event_type IN ('bounds', 'streetview') AND recipient_id <> user_id
"""

ROOM_CHAT_DELIVERY = f"""
WITH {ROOMS}
SELECT seq, recipient_id, room_id, user_id AS sender_id, user_name, message FROM {_audience("chat_messages")}
"""

ROOM_MEMBERSHIPS = f"""
WITH {ROOMS}
SELECT seq, room_id, user_id, ts AS joined_ts, left_ts,
       CASE WHEN kind = 'create' THEN 'create'
            WHEN EXISTS (
                SELECT 1 FROM room_rows
                WHERE kind = 'invite' AND room_id = j.room_id AND target_id = j.user_id AND ts <= j.ts
            ) THEN 'invited' ELSE 'uninvited' END AS joined_by
FROM joins j WHERE NOT EXISTS (
    SELECT 1 FROM joins e WHERE e.room_id = j.room_id AND e.user_id = j.user_id AND (e.ts, e.seq) < (j.ts, j.seq)
    AND (e.left_ts IS NULL OR e.left_ts >= j.ts)
)
"""

ROOM_INVITATIONS = f"""
WITH {ROOMS},
invites AS (
    SELECT *,
        EXISTS (SELECT 1 FROM room_rows WHERE kind = 'create' AND user_id = i.user_id AND ts <= i.ts) AS has_room,
        EXISTS (FROM sessions WHERE user_id = i.target_id AND connect_ts <= i.ts AND i.ts < gone_ts) AS reached,
        (SELECT min(ts) FROM joins
         WHERE kind = 'answer' AND user_id = i.target_id AND room_id = i.room_id AND ts >= i.ts) AS answer_ts
    FROM room_rows i WHERE kind = 'invite'
)
SELECT seq, room_id, user_id AS inviter_id, target_id,
       CASE WHEN coalesce(room_id, '') = '' OR NOT has_room THEN 'no_room' WHEN target_id = user_id THEN 'self'
            WHEN NOT reached THEN 'undelivered'
            WHEN answer_ts IS NULL THEN 'not_accepted' ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', answer_ts, NULL) AS accepted_ts
FROM invites
"""

ROOM_CREATE_AUDIT = f"""
WITH {ROOMS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1 AS allowed FROM joins)
SELECT seq, room_id, user_id, allowed, lag(user_id) OVER (PARTITION BY room_id ORDER BY ts, seq) AS previous_leader_id,
       coalesce(previous_leader_id <> user_id, false) AS takeover
FROM numbered WHERE kind = 'create'
"""

RIDER_GROUPS = f"""
WITH RECURSIVE {ROOMS},
entries AS (SELECT DISTINCT user_id, room_id FROM joins),
links AS (SELECT DISTINCT a.room_id AS one, b.room_id AS other FROM entries a JOIN entries b USING (user_id)),
reach(one, other) AS (FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other),
parties AS (
    SELECT one AS room_id, min(user_id) AS group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT other) AS group_rooms
    FROM reach JOIN entries ON entries.room_id = other GROUP BY one
)
SELECT DISTINCT user_id, group_id, group_users, group_rooms FROM entries JOIN parties USING (room_id)
"""
