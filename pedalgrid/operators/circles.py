"""Count the events within a radius of each probe, without joining the probe to every matching event.

Events are aggregated into square grid cells. A cell fully inside a circle contributes its count, and a cell on the
boundary is subdivided until it has few enough events for a brute-force distance check.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import geo
from pedalgrid.operators.ordered import with_window_measures, running_count
from pedalgrid.operators.skew import salted_join
from pedalgrid.sources.folders import materialize

BRUTE_FORCE_THRESHOLD = 256
_SUBDIVISION_FACTOR = 8
_MAX_CELLS_PER_DEGREE = 2**50
_CELL_COLUMNS = ["row", "col"]


def count_nearby_since(
    probes: DataFrame,
    events: DataFrame,
    radius: float,
    few: int = BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Count the ``events`` within ``radius`` degrees of each ``probe_id`` and at or after its ``ts``.

    Both inputs are materialized tables with ``lat``, ``lon`` and ``ts``; events also have ``seq``. Zero counts may be omitted.
    """
    # Scaling by powers of two is exact, so cells nest exactly.
    scale, margin, counts = 2.0 ** -math.ceil(math.log2(radius)), radius * 1.001, []
    probe_cells = probes.select("probe_id", "lat", "lon", "ts")
    for name, axis in zip(_CELL_COLUMNS, ("lat", "lon")):
        bounds = (
            F.floor((F.col(axis) + offset) * scale) for offset in (-margin, margin)
        )
        probe_cells = probe_cells.withColumn(name, F.explode(F.sequence(*bounds)))
    while True:
        events = events.withColumns(
            {
                name: F.floor(F.col(axis) * scale)
                for name, axis in zip(_CELL_COLUMNS, ("lat", "lon"))
            }
        )
        probe_cells = materialize(
            _classify_cell_overlap(
                probe_cells,
                events,
                radius,
                few if scale < _MAX_CELLS_PER_DEGREE else math.inf,
            )
        )
        contained, sparse_boundary, dense_boundary = (
            probe_cells.filter(F.col("lies") == overlap)
            for overlap in ("inside", "rim", "crowded")
        )
        counts += [
            _count_in_contained_cells(contained, events),
            _count_by_brute_force(sparse_boundary, events, radius),
        ]
        if dense_boundary.isEmpty():
            return (
                reduce(DataFrame.union, counts)
                .groupBy("probe_id")
                .agg(F.sum("events").alias("events"))
            )
        events, probe_cells, scale = (
            materialize(_filter_to_visited_cells(events, dense_boundary)),
            dense_boundary,
            scale * _SUBDIVISION_FACTOR,
        )
        for name in _CELL_COLUMNS:
            probe_cells = probe_cells.withColumn(
                name,
                F.explode(
                    F.sequence(
                        F.col(name) * _SUBDIVISION_FACTOR,
                        (F.col(name) + 1) * _SUBDIVISION_FACTOR - 1,
                    )
                ),
            )


def _classify_cell_overlap(
    probe_cells: DataFrame, events: DataFrame, radius: float, few: float
) -> DataFrame:
    """Return the probe-cell pairs within ``radius``, with the cell's event count (``size``) and overlap type (``lies``)."""
    bounds_exprs = [
        "min(lat) AS south",
        "max(lat) AS north",
        "min(lon) AS west",
        "max(lon) AS east",
    ]
    cells = events.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("size"), *map(F.expr, bounds_exprs)
    )
    far_corner_offsets = F.expr("greatest(lat - south, north - lat)"), F.expr(
        "greatest(lon - west, east - lon)"
    )
    overlap = F.when(
        geo.distance(*far_corner_offsets, F.lit(0), F.lit(0)) <= radius, "inside"
    ).when(F.col("size") <= few, "rim")
    probe_cells = probe_cells.select("probe_id", "lat", "lon", "ts", *_CELL_COLUMNS)
    intersecting = salted_join(probe_cells, cells, _CELL_COLUMNS).filter(
        geo.to_box() <= radius
    )
    return intersecting.select(
        *probe_cells.columns, "size", overlap.otherwise("crowded").alias("lies")
    )


def _filter_to_visited_cells(events: DataFrame, probe_cells: DataFrame) -> DataFrame:
    return salted_join(
        events,
        probe_cells.select(*_CELL_COLUMNS).distinct(),
        _CELL_COLUMNS,
        "left_semi",
    )


def _count_in_contained_cells(probe_cells: DataFrame, events: DataFrame) -> DataFrame:
    """Return each cell's event count minus the events before the probe's timestamp."""
    combined = probe_cells.selectExpr(
        *_CELL_COLUMNS, "ts", "probe_id AS seq", "size", "false AS is_event"
    ).union(events.selectExpr(*_CELL_COLUMNS, "ts", "seq", "NULL", "true"))
    counted = with_window_measures(
        combined,
        _CELL_COLUMNS,
        ["ts", "is_event", "seq"],
        earlier=running_count(F.col("is_event")),
    )
    return counted.filter("NOT is_event").selectExpr(
        "seq AS probe_id", "size - earlier AS events"
    )


def _count_by_brute_force(
    probe_cells: DataFrame, events: DataFrame, radius: float
) -> DataFrame:
    candidates = _filter_to_visited_cells(events, probe_cells).select(
        *_CELL_COLUMNS, F.struct("ts", "lat", "lon").alias("event")
    )
    is_match = (F.col("event.ts") >= F.col("ts")) & (
        geo.distance("lat", "lon", "event.lat", "event.lon") <= radius
    )
    return (
        salted_join(probe_cells, candidates, _CELL_COLUMNS)
        .filter(is_match)
        .selectExpr("probe_id", "1L AS events")
    )
