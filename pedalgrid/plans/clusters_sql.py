"""DuckDB SQL equivalent of :mod:`pedalgrid.plans.clusters`, using a brute-force comparison of all bike pairs."""

from pedalgrid.plans.timeline_sql import TIMELINE, distance

BIKE_CLUSTERS = f"""
WITH RECURSIVE {TIMELINE},
free AS (SELECT bike_id, lat, lon FROM timeline WHERE after IS NULL AND NOT notice),
links AS (SELECT a.bike_id, b.bike_id AS other FROM free a JOIN free b ON {distance("a", "b")} <= 0.001),
reach(bike_id, other) AS (FROM links UNION SELECT r.bike_id, l.other FROM reach r JOIN links l ON l.bike_id = r.other)
SELECT bike_id, lat, lon, min(other) AS cluster_id, count(*) AS cluster_size
FROM free JOIN reach USING (bike_id) GROUP BY ALL
"""
