"""DuckDB SQL queries that reproduce the final results of :mod:`pedalgrid.streaming.fleet`."""

from pedalgrid.plans.timeline_sql import CELL, TIMELINE

BIKE_ALERTS_STREAM = f"""
WITH {TIMELINE}
SELECT bike_id, if(notice, 'overdue', 'silent') AS alert, seq, lat, lon,
       ts + if(notice, INTERVAL 2 HOUR, INTERVAL 24 HOUR) AS due_ts, after.ts AS cleared_ts
FROM timeline WHERE coalesce(after.ts, (FROM the_end)) > due_ts
"""


def _is_free_in_cell(row: str) -> str:
    same_cell = f"floor({row}.lat * 100) = floor(lat * 100) AND floor({row}.lon * 100) = floor(lon * 100)"
    return f"coalesce(NOT {row}.notice AND {same_cell}, false)"


CELL_SUPPLY_STREAM = f"""
WITH {TIMELINE}
SELECT {CELL}, count(*) FILTER (NOT {_is_free_in_cell("before")}) AS arrivals,
       count(*) FILTER (after IS NOT NULL AND NOT {_is_free_in_cell("after")}) AS departures,
       count(*) FILTER (after IS NULL) AS free_bikes
FROM timeline WHERE NOT notice GROUP BY ALL
"""
