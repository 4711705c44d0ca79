"""Spatial clustering of bikes: each cluster is a connected component of the neighbour graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.components import connected_components
from pedalgrid.operators.nearest import TILE_CAPACITY, nearest
from pedalgrid.operators.skew import salted_join
from pedalgrid.operators.tiles import Tiles
from pedalgrid.plans import timeline
from pedalgrid.sources.folders import materialize, materialize_all

NEIGHBOUR_RADIUS = 0.001
# Offsets of the grid cells that can contain a neighbour. Forward only, so each cell pair is generated once.
_FORWARD_OFFSETS = [
    (row, column)
    for row in range(3)
    for column in range(-2, 3)
    if (row, column) > (0, 0)
]
_DIRECTIONS = [
    (north, east) for north in (-1, 0, 1) for east in (-1, 0, 1) if north or east
]


def assign_clusters(bikes: DataFrame, radius: float = NEIGHBOUR_RADIUS) -> DataFrame:
    """Add ``cluster_id`` (the minimum bike id in the cluster) and ``cluster_size`` to each bike.

    To avoid a pairwise join, bikes are bucketed into grid cells small enough that all bikes in a cell are neighbours.
    Connected components are then computed over the cells.
    """
    cell_size = radius / 1.5
    bucketed = bikes.withColumns(
        {
            "row": F.floor(F.col("lat") / cell_size),
            "col": F.floor(F.col("lon") / cell_size),
        }
    )
    bucketed = materialize(
        bucketed.withColumn("square", F.concat_ws(":", "row", "col"))
    )
    labels = connected_components(_find_cell_edges(bucketed, radius)).toDF(
        "square", "heap"
    )
    labelled = salted_join(bucketed, labels, ["square"], "left")
    labelled = materialize(labelled.withColumn("heap", F.coalesce("heap", "square")))
    clusters = labelled.groupBy("heap").agg(
        F.min("bike_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(labelled, clusters, ["heap"]).select(
        *bikes.columns, "cluster_id", "cluster_size"
    )


def _find_cell_edges(bucketed: DataFrame, radius: float) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by two bikes within ``radius`` of each other.

    Each cell's extreme points in eight directions resolve nearly every pair: either two of the points are neighbours,
    or the bounding boxes are too far apart. The remaining pairs fall back to a nearest-neighbour search.
    """
    extreme_points = [
        F.max(
            F.struct(
                (F.col("lat") * north + F.col("lon") * east).alias("far"), "lat", "lon"
            )
        )
        for north, east in _DIRECTIONS
    ]
    cells = bucketed.groupBy("square", "row", "col").agg(
        F.array(*extreme_points).alias("rim")
    )
    nearby_cells = F.array(
        *(
            F.expr(f"named_struct('row', row + {north}, 'col', col + {east})")
            for north, east in _FORWARD_OFFSETS
        )
    )
    pairs = cells.select(
        F.col("square").alias("a"), F.col("rim").alias("own"), F.inline(nearby_cells)
    ).join(cells.withColumnRenamed("square", "b"), ["row", "col"])
    is_linked = F.exists(
        "own",
        lambda p: F.exists(
            "rim", lambda q: geo.distance(p.lat, p.lon, q.lat, q.lon) <= radius
        ),
    )
    bbox_gaps = [
        F.expr(
            f"greatest(array_min(own.{x}) - array_max(rim.{x}), array_min(rim.{x}) - array_max(own.{x}), 0)"
        )
        for x in ("lat", "lon")
    ]
    candidates = pairs.filter(geo.distance(*bbox_gaps, F.lit(0), F.lit(0)) <= radius)
    candidates = materialize(candidates.select("a", "b", is_linked.alias("linked")))
    edges = candidates.filter("linked").select("a", "b")
    unresolved = candidates.filter("NOT linked")
    if unresolved.isEmpty():
        return edges

    positions = bucketed.groupBy("square", "lat", "lon").agg(
        F.min("bike_id").alias("item_id")
    )
    targets = salted_join(
        positions, unresolved.selectExpr("b AS square"), ["square"], "left_semi"
    )
    items = targets.selectExpr(
        "*", "square AS zone", "0L AS since", f"{clock.MAX_MICROS} AS until"
    )
    sources = salted_join(
        positions, unresolved.selectExpr("a AS square", "b AS zone"), ["square"]
    )
    probes = sources.selectExpr(
        "*", "monotonically_increasing_id() AS probe_id", "0 AS tick", "1 AS wanted"
    )
    probes, items = materialize_all(probes, items)
    matched = probes.join(
        nearest(probes, Tiles.build(items, TILE_CAPACITY), radius),
        "probe_id",
        "left_semi",
    )
    return edges.union(matched.select("square", "zone"))


def bike_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the free bikes by proximity, with no limit on a cluster's extent or shape."""
    return assign_clusters(timeline.free_bikes(timeline.read(spark, data_dir)))
