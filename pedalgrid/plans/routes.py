"""Street network routing: group walking routes, walking distance to the nearest bike, and ride traffic per segment."""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.components import components_by_tile
from pedalgrid.operators.nearest import TILE_CAPACITY, nearest
from pedalgrid.operators.patches import paths_in_patches
from pedalgrid.operators.paths import nearest_origins, shortest_paths
from pedalgrid.operators.skew import prevent_broadcast, salted_join
from pedalgrid.operators.tiles import Tiles
from pedalgrid.plans import rides, rooms, timeline
from pedalgrid.sources import tables
from pedalgrid.sources.folders import run_concurrently, materialize

# Initial path length estimate in metres: about twice the straight-line distance, plus a fixed margin.
_METRES_PER_DEGREE, _DETOUR_M = 220_000, 1_000
# Maximum tiles searched per task, and the smaller patch around the source that is tried first in larger components.
_TILES_PER_PATCH, _FIRST_PATCH = 36, 9
_LEG_KEYS = ["node", "target"]
_PATH_COLUMNS = [*_LEG_KEYS, "distance", "segments", "nodes"]


@dataclass(frozen=True)
class Streets:
    """A street graph: tiled junctions and directed edges (``ways``) in the :mod:`pedalgrid.operators.paths` schema."""

    tiles: Tiles
    ways: DataFrame
    capacity: int

    @classmethod
    def build(
        cls, junctions: DataFrame, segments: DataFrame, one_way: Column, capacity: int
    ) -> "Streets":
        """Build the graph from positive-length segments that connect two distinct junctions with valid coordinates."""
        valid_junctions = junctions.filter(geo.is_valid_coordinate())
        valid_segments = segments.filter("length_m > 0 AND from_id <> to_id")
        for endpoint in ("from_id", "to_id"):
            valid_segments = valid_segments.join(
                valid_junctions.selectExpr(f"junction_id AS {endpoint}"),
                endpoint,
                "left_semi",
            )
        valid_segments = materialize(valid_segments)
        endpoint_ids = valid_segments.selectExpr(
            "explode(array(from_id, to_id)) AS junction_id"
        )
        connected_junctions = valid_junctions.join(
            endpoint_ids, "junction_id", "left_semi"
        )
        items = connected_junctions.selectExpr(
            "junction_id AS item_id", "lat", "lon", "'all' AS zone", "0L AS since"
        )
        tiles = Tiles.build(
            materialize(items.withColumn("until", F.lit(clock.MAX_MICROS))), capacity
        )
        tiles = replace(tiles, items=materialize(tiles.items))
        for endpoint in ("from", "to"):
            tile_lookup = tiles.items.selectExpr(
                f"item_id AS {endpoint}_id", f"tile AS {endpoint}_tile"
            )
            valid_segments = valid_segments.join(
                prevent_broadcast(tile_lookup), f"{endpoint}_id"
            )
        forward_edge = "from_id, from_tile, to_id, to_tile, true"
        reverse_edge = "to_id, to_tile, from_id, from_tile, false"
        edges = (
            valid_segments.selectExpr(
                "*",
                f"stack(2, {forward_edge}, {reverse_edge}) AS (node, tile, onto, onto_tile, forward)",
            )
            .filter(F.col("forward") | ~one_way.eqNullSafe(True))
            .selectExpr(
                "tile",
                "node",
                "onto",
                "onto_tile",
                "length_m AS length",
                "segment_id AS segment",
                "forward",
            )
        )
        return cls(tiles, materialize(edges), capacity)

    def junctions(self) -> DataFrame:
        return self.tiles.items.selectExpr("item_id AS node", "lat", "lon", "tile")

    def snap(self, points: DataFrame) -> DataFrame:
        """Snap each distinct ``lat``, ``lon`` to the nearest ``node`` at any distance, breaking ties by lowest id."""
        probes = points.select("lat", "lon").dropna().distinct()
        probes = materialize(
            probes.withColumn("probe_id", F.monotonically_increasing_id())
        )
        matches = nearest(
            probes.selectExpr("*", "'all' AS zone", "0 AS tick", "1 AS wanted"),
            self.tiles,
        )
        return materialize(
            probes.join(matches, "probe_id").selectExpr("lat", "lon", "item_id AS node")
        )

    def route(self, trips: DataFrame) -> DataFrame:
        """Add each trip's shortest path from ``from_lat``, ``from_lon`` to ``to_lat``, ``to_lon``.

        The path runs from junction ``from_node`` to ``to_node``. Its ``distance`` (metres), ``segments`` and ``nodes``
        (both in reverse order) are null if no path exists. Each distinct junction pair is searched only once.
        """
        trips = materialize(trips)
        snapped, components = run_concurrently(
            lambda: self.snap(
                trips.selectExpr(
                    "stack(2, from_lat, from_lon, to_lat, to_lon) AS (lat, lon)"
                )
            ),
            self._networks,
        )
        for endpoint in ("from", "to"):
            node_lookup = snapped.toDF(
                *(f"{endpoint}_{name}" for name in snapped.columns)
            )
            trips = materialize(
                salted_join(trips, node_lookup, node_lookup.columns[:2], "left")
            )

        # Skip pairs in different connected components, since searching them would traverse an entire component.
        legs = (
            trips.selectExpr("from_node AS node", "to_node AS target")
            .distinct()
            .join(components, "node")
        )
        legs = legs.join(
            components.selectExpr("node AS target", "component"),
            ["target", "component"],
            "left_semi",
        )
        paths = self._shortest(materialize(legs), components).withColumnsRenamed(
            {"node": "from_node", "target": "to_node"}
        )
        return salted_join(trips, paths, ["from_node", "to_node"], "left")

    def _networks(self) -> DataFrame:
        """Return each junction's ``tile`` and ``component``, with ``whole`` true if the component fits in one patch."""
        components = components_by_tile(
            self.ways.selectExpr("xxhash64(tile) AS tile", "node AS a", "onto AS b")
        )
        components = materialize(
            components.join(self.junctions().select("node", "tile"), "node")
        )
        large_components = (
            components.groupBy("component")
            .count()
            .filter(F.col("count") > _TILES_PER_PATCH * self.capacity)
        )
        with_counts = components.join(
            F.broadcast(materialize(large_components)), "component", "left"
        )
        return with_counts.selectExpr(
            "node", "tile", "component", "count IS NULL AS whole"
        )

    def _shortest(self, legs: DataFrame, components: DataFrame) -> DataFrame:
        """The shortest way of each leg that has one. Only those that fit no patch are passed from tile to tile."""
        node_patches = prevent_broadcast(
            components.filter("whole").selectExpr("node", "component AS patch")
        )
        edges = self.ways.join(node_patches, "node").selectExpr(
            "*", "true AS starts_inside", "true AS ends_inside"
        )
        results = [
            paths_in_patches(
                edges, legs.filter("whole").selectExpr(*_LEG_KEYS, "component AS patch")
            )
        ]
        legs = legs.filter("NOT whole").select(*_LEG_KEYS, "tile")
        for width in (_FIRST_PATCH, _TILES_PER_PATCH):
            if legs.isEmpty():
                break
            results.append(
                paths_in_patches(
                    self._ways_around(legs, width),
                    legs.withColumnRenamed("tile", "patch"),
                )
            )
            legs = materialize(
                legs.join(results[-1].filter("NOT certain"), _LEG_KEYS, "left_semi")
            )
        else:
            results += [] if legs.isEmpty() else [self._across_tiles(legs)]
        return reduce(
            DataFrame.union, (paths.select(*_PATH_COLUMNS) for paths in results)
        ).filter("distance IS NOT NULL")

    def _ways_around(self, legs: DataFrame, width: int) -> DataFrame:
        """Build one patch per source tile, containing the edges of the ``width`` tiles nearest to its centre."""
        tile_centres = (
            self.junctions()
            .groupBy("tile")
            .agg(F.median("lat").alias("lat"), F.median("lon").alias("lon"))
        )
        probes = tile_centres.join(
            legs.select("tile").distinct(), "tile"
        ).withColumnRenamed("tile", "patch")
        probes = probes.selectExpr(
            "*", "'all' AS zone", "0L AS tick", f"{width} AS width"
        )
        patch_tiles = self.tiles.nearest(probes.withColumn("reach", F.lit(math.inf)))
        patch_tiles = materialize(
            patch_tiles.selectExpr("patch", "explode(tiles) AS member")
        )
        edges_by_tile = self.ways.selectExpr(
            "*", "explode(array_distinct(array(tile, onto_tile))) AS member"
        )
        inside_flags = (
            "tile = member AS starts_inside",
            "onto_tile = member AS ends_inside",
        )
        return edges_by_tile.join(patch_tiles, "member").selectExpr("*", *inside_flags)

    def _across_tiles(self, legs: DataFrame) -> DataFrame:
        for endpoint in _LEG_KEYS:
            legs = legs.join(
                self.junctions()
                .drop("tile")
                .toDF(endpoint, f"{endpoint}_lat", f"{endpoint}_lon"),
                endpoint,
            )
        estimated_length = (
            geo.distance("node_lat", "node_lon", "target_lat", "target_lon")
            * _METRES_PER_DEGREE
            + _DETOUR_M
        )
        searches = materialize(
            legs.withColumns(
                {"search": F.monotonically_increasing_id(), "guess": estimated_length}
            )
        )
        return shortest_paths(self.ways, searches).join(
            searches.select("search", *_LEG_KEYS), "search"
        )


def read_streets(
    spark: SparkSession, data_dir: str, on_foot: bool, capacity: int = TILE_CAPACITY
) -> Streets:
    """Load the walking graph (walkable segments, both directions) or the cycling graph (one-way restrictions apply)."""
    junctions, segments = (
        tables.read(spark, data_dir, f"street_{name}")
        for name in ("junctions", "segments")
    )
    if on_foot:
        return Streets.build(
            junctions, segments.filter("walkable"), F.lit(False), capacity
        )
    return Streets.build(junctions, segments, F.col("one_way"), capacity)


def find_walking_routes(trips: DataFrame, streets: Streets) -> DataFrame:
    """Find the shortest walking route, of any length, for each trip from :func:`pedalgrid.plans.rooms.build_trips`.

    A route runs from the junction nearest the traveller to the one nearest the destination (``end_lat``, ``end_lon``).
    ``path`` is a JSON array of coordinates. ``status`` is ``routed``, ``no_start`` if the traveller has no
    position, or ``no_route`` if the two junctions are not connected.
    """
    routed = materialize(streets.route(trips).drop("segments"))
    leg_keys = ["from_node", "to_node"]
    junctions = streets.junctions().drop("tile")
    paths = (
        routed.dropDuplicates(leg_keys)
        .selectExpr(*leg_keys, "posexplode(reverse(nodes)) AS (step, node)")
        .join(junctions, "node")
        .groupBy(*leg_keys)
        .agg(
            F.expr(
                "to_json(sort_array(collect_list(struct(step, array(lat, lon) AS point))).point) AS path"
            )
        )
    )
    enriched = routed.join(
        junctions.toDF("to_node", "end_lat", "end_lon"), "to_node", "left"
    ).join(paths, leg_keys, "left")
    status = "CASE WHEN from_lat IS NULL THEN 'no_start' WHEN path IS NULL THEN 'no_route' ELSE 'routed' END AS status"
    return enriched.selectExpr(
        "seq",
        "user_id",
        "room_id",
        status,
        "distance AS length_m",
        "end_lat",
        "end_lon",
        "path",
    )


def group_walking_routes(
    spark: SparkSession, data_dir: str, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Find each traveller's walking route along streets to the group's destination, with its path and end point."""
    logs = [
        tables.read(spark, data_dir, name)
        for name in ("room_events", "presence_events")
    ]
    trips, streets = run_concurrently(
        lambda: rooms.build_trips(*logs),
        lambda: read_streets(spark, data_dir, True, capacity),
    )
    return find_walking_routes(trips, streets)


def street_bike_coverage(
    spark: SparkSession, data_dir: str, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Compute the walking distance from every junction to the nearest free bike, or null if none is reachable.

    Each free bike is snapped to its nearest junction. Distance ties are broken by lowest bike id.
    """
    streets, bikes = run_concurrently(
        lambda: read_streets(spark, data_dir, True, capacity),
        lambda: materialize(timeline.free_bikes(timeline.read(spark, data_dir))),
    )
    bikes_by_node = salted_join(bikes, streets.snap(bikes), ["lat", "lon"]).groupBy(
        "node"
    )
    stock = bikes_by_node.agg(
        F.count("*").alias("bikes_here"), F.min("bike_id").alias("origin")
    )
    junctions = materialize(
        streets.junctions().join(stock, "node", "left").fillna({"bikes_here": 0})
    )
    nearest_bikes = nearest_origins(streets.ways, junctions.filter("bikes_here > 0"))
    return (
        junctions.drop("origin")
        .join(nearest_bikes, "node", "left")
        .selectExpr(
            "node AS junction_id",
            "lat",
            "lon",
            "bikes_here",
            "distance AS walk_m",
            "origin AS bike_id",
        )
    )


def ride_street_load(
    spark: SparkSession, data_dir: str, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Estimate bike traffic per street segment by assigning every returned ride to its shortest path.

    Returns one row per traversed segment, with ride counts in each direction and the number of distinct riders.
    """
    endpoint_exprs = (
        "start_lat AS from_lat",
        "start_lon AS from_lon",
        "end_lat AS to_lat",
        "end_lon AS to_lon",
    )
    streets, trips = run_concurrently(
        lambda: read_streets(spark, data_dir, False, capacity),
        lambda: materialize(
            rides.get_returned_rides(timeline.read(spark, data_dir)).selectExpr(
                "user_id", *endpoint_exprs
            )
        ),
    )
    steps = streets.route(trips).selectExpr(
        "user_id", "nodes", "posexplode(segments) AS (step, segment)"
    )
    traffic = (
        steps.selectExpr(
            "user_id", "segment", "nodes[step + 1] < nodes[step] AS rising"
        )
        .groupBy("segment")
        .agg(
            F.count_if("rising").alias("up"),
            F.count("*").alias("rides"),
            F.count_distinct("user_id").alias("riders"),
        )
    )
    forward_count = "if(node < onto, up, rides - up)"
    return traffic.join(
        prevent_broadcast(streets.ways.filter("forward")), "segment"
    ).selectExpr(
        "segment AS segment_id",
        f"{forward_count} AS rides_forward",
        f"rides - {forward_count} AS rides_backward",
        "riders",
    )
