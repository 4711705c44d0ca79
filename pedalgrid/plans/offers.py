"""Find bikes near riders without changing the inventory."""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.assignment import assign
from pedalgrid.operators.components import connected_components
from pedalgrid.operators.grouped import Arrays, per_group_pair, take
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES
from pedalgrid.operators.nearest import TILE_CAPACITY, nearest
from pedalgrid.operators.ordered import with_window_measures, as_of_join, running_count
from pedalgrid.operators.skew import salted_join
from pedalgrid.operators.tiles import Tiles
from pedalgrid.operators.transport import solve_min_cost_transport
from pedalgrid.plans import inventory, rooms, timeline
from pedalgrid.plans.matching import Matcher
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize, materialize_all

OFFERS_PER_REQUEST = 3
ANSWER_WINDOW_S = 60
SMALL_PARTY_SIZE = 128
_BIKE_COLUMN_RENAMES = {
    "probe_id": "seq",
    "item_id": "bike_id",
    "item_lat": "bike_lat",
    "item_lon": "bike_lon",
}
_EXTRA_CANDIDATES = 32
_OPTIMALITY_GAP = 0.005


def _stays_to_items(free_intervals: DataFrame, zone: Column | None = None) -> DataFrame:
    return free_intervals.withColumns(
        {"zone": F.lit("all") if zone is None else zone, "item_id": F.col("bike_id")}
    )


def find_nearest_stays(
    query_points: DataFrame,
    free_intervals: DataFrame,
    tick: Column,
    k: Column | int = 1,
) -> DataFrame:
    """Return the ``k`` nearest bikes that are free at ``tick`` for each query point (``seq``, ``lat``, ``lon``)."""
    probes = query_points.withColumns(
        {
            "probe_id": F.col("seq"),
            "zone": F.lit("all"),
            "tick": tick,
            "wanted": F.lit(k),
        }
    )
    return nearest(
        probes, Tiles.build(_stays_to_items(free_intervals), TILE_CAPACITY)
    ).withColumnsRenamed(_BIKE_COLUMN_RENAMES)


def nearest_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's nearest bike by latest position, with no distance limit and without reserving it."""
    bikes = inventory.get_latest_positions(
        tables.read(spark, data_dir, "bike_locations")
    )
    free_intervals = bikes.withColumns(
        {"since": F.lit(0).cast("bigint"), "until": F.lit(clock.MAX_MICROS)}
    )
    # Deduplicate by location so that requests from the same point, such as a kiosk, share one search.
    requests = tables.requests(spark, data_dir)
    spots, free_intervals = materialize_all(
        requests.groupBy("lat", "lon").agg(F.min("seq").alias("seq")), free_intervals
    )
    nearest_bikes = (
        find_nearest_stays(spots, free_intervals, F.lit(0))
        .join(spots, "seq")
        .drop("seq")
    )
    offers = salted_join(requests, nearest_bikes, ["lat", "lon"], "left")
    return offers.select(
        "seq", "user_id", "bike_id", "bike_lat", "bike_lon", "distance"
    )


def nearest_free_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer each rider the three nearest bikes that were free at request time."""
    free_intervals = timeline.build_free_intervals(timeline.read(spark, data_dir))
    requests, free_intervals = materialize_all(
        tables.requests(spark, data_dir), free_intervals
    )
    offers = find_nearest_stays(
        requests, free_intervals, clock.to_epoch_micros("ts"), OFFERS_PER_REQUEST
    )
    return offers.select("seq", "choice", "bike_id", "bike_lat", "bike_lon", "distance")


def match_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each match's walking distance with the distance to the nearest bike free just before the notice."""
    bike_events = timeline.read(spark, data_dir)
    notices = tables.once(
        bike_events.filter(timeline.is_notice() & F.col("user_id").isNotNull()),
        "user_id",
        "lat",
        "lon",
    )
    requests = tables.requests(spark, data_dir).withColumn(
        "request", F.struct("seq", "ts", "lat", "lon")
    )
    matches = (
        as_of_join(notices, requests, ["user_id"], "request")
        .filter(clock.seconds_between("request.ts", "ts") <= ANSWER_WINDOW_S)
        .select(
            "seq",
            "ts",
            "request.lat",
            "request.lon",
            F.col("request.seq").alias("request_seq"),
            geo.distance("request.lat", "request.lon", "lat", "lon").alias("distance"),
        )
    )
    matches, free_intervals = materialize_all(
        matches, timeline.build_free_intervals(bike_events)
    )
    nearest_bikes = find_nearest_stays(
        matches, free_intervals, clock.to_epoch_micros("ts") - 1
    )
    nearest_bikes = nearest_bikes.selectExpr(
        "seq", "bike_id AS nearest_bike_id", "distance AS nearest_distance"
    )
    return matches.select("seq", "request_seq", "distance").join(
        nearest_bikes, "seq", "left"
    )


def assign_party_offers(
    travellers: DataFrame,
    free_intervals: DataFrame,
    small_party: int = SMALL_PARTY_SIZE,
) -> DataFrame:
    """Assign a distinct bike to each ``user_id`` of a party (``seq``) departing at ``ts``, independently per party.

    The n-th traveller's bike is among their n nearest, so a small party needs only one fold over its candidates.
    The candidate count is quadratic in party size, so each large party goes through the matcher as a separate market.
    """
    travellers, free_intervals = materialize_all(travellers, free_intervals)
    party_sizes = travellers.groupBy("seq").agg(F.count("*").alias("people"))
    ranked = with_window_measures(
        salted_join(travellers, party_sizes, ["seq"]),
        ["seq"],
        ["user_id"],
        place=running_count(),
    )
    queue = Matcher(order=("ts", "seq", "user_id"), tick_length=1).queue(ranked)
    small_queue = queue.filter(F.col("people") <= small_party)
    large_queue = queue.filter(F.col("people") > small_party)

    candidates = find_nearest_stays(
        small_queue.withColumn("seq", F.col("turn")),
        free_intervals,
        F.col("tick"),
        F.col("place"),
    )
    greedy_assignment_expr = """aggregate(options, slice(options, 1, 0), (chosen, option) -> if(
        size(chosen) = option.place - 1 AND NOT array_contains(chosen.bike_id, option.bike_id),
        concat(chosen, array(option)), chosen))"""
    small_offers = (
        candidates.withColumnRenamed("seq", "turn")
        .join(small_queue, "turn")
        .groupBy("seq")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("place", "choice", "turn", "bike_id", "distance")
                )
            ).alias("options")
        )
        .selectExpr(f"inline({greedy_assignment_expr})")
        .select("turn", "bike_id", "distance")
    )
    large_offers = assign(
        large_queue.withColumns(
            {"zone": F.lit("all"), "market": F.col("seq").cast("string")}
        ),
        _stays_to_items(free_intervals),
    )
    offers = small_offers.union(large_offers.select("turn", "item_id", "distance"))
    return queue.join(offers, "turn", "left").select(
        "seq", "user_id", "bike_id", "distance"
    )


def group_bike_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer a distinct nearby free bike to every traveller on a room's group trip."""
    trips = rooms.build_trips(
        tables.read(spark, data_dir, "room_events"),
        tables.read(spark, data_dir, "presence_events"),
    )
    travellers = trips.selectExpr(
        "seq", "ts", "user_id", "from_lat AS lat", "from_lon AS lon"
    ).filter("lat IS NOT NULL")
    return assign_party_offers(
        travellers, timeline.build_free_intervals(timeline.read(spark, data_dir))
    )


def match_min_total_distance(
    requests: DataFrame, free_intervals: DataFrame, spare: int = _EXTRA_CANDIDATES
) -> DataFrame:
    """Match each batch's requests to the bikes free in their region just before the batch, minimizing total distance.

    Requests are aggregated by location (spot). Each batch and region is solved using only each spot's nearest bikes:
    one per request plus ``spare`` extra candidates. If the dual prices show that other bikes could still improve the
    total by over 0.5%, it is solved again with more candidates. This stopping rule applies to each batch independently.
    """
    problem_keys = ["batch_id", "zone"]
    spot_keys = ["batch_id", "zone", "lat", "lon"]
    batched = requests.withColumns(
        {"batch_id": clock.batch_id(), "zone": geo.region_name()}
    )
    batched, free_intervals = materialize_all(
        with_window_measures(batched, spot_keys, ["seq"], choice=running_count()),
        free_intervals,
    )
    spots = batched.groupBy(*spot_keys).agg(
        F.min("seq").alias("probe_id"), F.count("*").alias("people")
    )
    spots = salted_join(
        spots,
        batched.groupBy(*problem_keys).agg(F.count("*").alias("everyone")),
        problem_keys,
    )
    spots = materialize(
        spots.withColumn("tick", F.col("batch_id") * clock.BATCH_INTERVAL - 1)
    )
    tiles = Tiles.build(
        _stays_to_items(free_intervals, geo.region_name()), TILE_CAPACITY
    )

    assignment_dfs, unsolved = [], spots
    while True:
        unsolved = unsolved.withColumn(
            "wanted", F.least("everyone", F.col("people") + spare)
        )
        candidates = materialize(nearest(unsolved, tiles).join(unsolved, "probe_id"))
        solved = _solve_contested_components(candidates.filter("people < everyone"))
        tentative_assignments = solved.filter("choice > 0").union(
            candidates.filter("people = everyone").select(*solved.columns)
        )
        retry_problems = materialize(
            spots.join(solved.filter("choice = 0"), "probe_id")
            .select(*problem_keys)
            .distinct()
        )
        unsolved = spots.join(retry_problems, problem_keys)
        assignment_dfs.append(
            tentative_assignments.join(unsolved, "probe_id", "left_anti")
        )
        if retry_problems.isEmpty():
            break
        spare *= 8
    assignments = reduce(DataFrame.union, assignment_dfs).join(
        spots.select(*spot_keys, "probe_id"), "probe_id"
    )
    matches = batched.join(assignments, [*spot_keys, "choice"], "left")
    return matches.select(
        "seq", "batch_id", *geo.region(), F.col("item_id").alias("bike_id"), "distance"
    )


def _solve_contested_components(candidates: DataFrame) -> DataFrame:
    """Run :func:`_assign_bikes_to_spots` on each connected component of spots that share candidate bikes."""
    component_keys = ["batch_id", "zone", "part"]
    bike_keys = ["batch_id", "item_id"]
    edges = salted_join(
        candidates,
        candidates.groupBy(*bike_keys).agg(F.min("probe_id").alias("b")),
        bike_keys,
    )
    labels = connected_components(edges.selectExpr("probe_id AS a", "b")).toDF(
        "probe_id", "part"
    )
    labelled = materialize(
        candidates.join(labels, "probe_id", "left").withColumn(
            "part", F.coalesce("part", "probe_id")
        )
    )
    has_enough_candidates = F.expr(
        "count(*) < max(wanted) OR max(wanted) = max(everyone)"
    )
    spots = labelled.groupBy(*component_keys, "probe_id", "lat", "lon", "people").agg(
        F.when(has_enough_candidates, math.inf)
        .otherwise(F.max("distance"))
        .alias("sight")
    )
    bikes = labelled.select(
        *component_keys, "item_id", "item_lat", "item_lon"
    ).distinct()
    schema = "probe_id bigint, choice bigint, item_id bigint, distance double"
    return materialize(
        per_group_pair(spots, bikes, component_keys, _assign_bikes_to_spots, schema)
    )


def _assign_bikes_to_spots(spots: Arrays, bikes: Arrays) -> Arrays:
    """Return the bikes assigned to each spot, numbered by ``choice`` from 1.

    If more candidate bikes are needed, return every spot with ``choice`` 0 instead.
    """
    spots = take(spots, np.argsort(spots["probe_id"]))
    bikes = take(bikes, np.argsort(bikes["item_id"]))
    spot_coords = np.c_[spots["lat"], spots["lon"]]
    bike_coords = np.c_[bikes["item_lat"], bikes["item_lon"]]
    bike_capacities = np.ones(len(bike_coords), dtype=np.int64)
    if spots["people"].sum() <= len(bike_coords):
        flows, dual_prices = solve_min_cost_transport(
            spot_coords, spots["people"], bike_coords, bike_capacities
        )
        gap_bound = (
            spots["people"] * np.maximum(dual_prices - spots["sight"], 0.0)
        ).sum()
    elif np.isinf(spots["sight"]).all():
        flows = solve_min_cost_transport(
            bike_coords, bike_capacities, spot_coords, spots["people"]
        )[0][:, [1, 0]]
        gap_bound = 0.0
    else:
        flows = np.zeros((0, 2), dtype=np.int64)
        gap_bound = np.inf
    spot_idx, bike_idx = flows[np.lexsort((flows[:, 1], flows[:, 0])), :2].T
    distance = EUCLIDEAN_DEGREES.between(
        *spot_coords[spot_idx].T, *bike_coords[bike_idx].T
    )
    if gap_bound > _OPTIMALITY_GAP * distance.sum():
        zeros = np.zeros(len(spot_coords), dtype=np.int64)
        return {
            "probe_id": spots["probe_id"],
            "choice": zeros,
            "item_id": zeros,
            "distance": zeros,
        }
    choice = np.arange(len(spot_idx)) - np.searchsorted(spot_idx, spot_idx) + 1
    return {
        "probe_id": spots["probe_id"][spot_idx],
        "choice": choice,
        "item_id": bikes["item_id"][bike_idx],
        "distance": distance,
    }


def match_optimal_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each batch's requests at minimum total walking distance, as a benchmark for first come, first served."""
    return match_min_total_distance(
        tables.requests(spark, data_dir),
        timeline.build_free_intervals(timeline.read(spark, data_dir)),
    )
