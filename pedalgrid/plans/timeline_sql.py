"""DuckDB SQL fragments, mostly CTEs, for the cleaned logs and bike timelines."""

VALID_POSITION = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
CELL = "floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon"

REQUESTS = f"requests AS (SELECT DISTINCT * FROM bike_requests WHERE user_id IS NOT NULL AND {VALID_POSITION})"

TIMELINE = f"""
bike_rows AS (
    SELECT * FROM (
        SELECT seq, ts, bike_id, lat, lon, user_id, false AS notice FROM bike_locations
        UNION
        SELECT seq, ts, bike_id, lat, lon, user_id, true FROM match_notices
    ) WHERE bike_id IS NOT NULL AND {VALID_POSITION}
),
timeline AS (
    SELECT *, lag(r) OVER bike AS before, lead(r) OVER bike AS after, row_number() OVER bike AS place
    FROM bike_rows r WINDOW bike AS (PARTITION BY bike_id ORDER BY ts, notice, seq)
),
stays AS (
    SELECT bike_id, lat, lon, {CELL}, ts AS since, coalesce(after.ts, TIMESTAMP '9999-01-01') AS until
    FROM timeline WHERE NOT notice
),
the_end AS (SELECT max(ts) FROM bike_rows)"""


def distance(left: str, right: str) -> str:
    """Return SQL for the Euclidean distance in degrees between two rows or structs with ``lat`` and ``lon``."""
    lat_diff = f"({left}.lat - {right}.lat)"
    lon_diff = f"({left}.lon - {right}.lon)"
    return f"sqrt({lat_diff} * {lat_diff} + {lon_diff} * {lon_diff})"


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"
