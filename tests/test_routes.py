"""Compare street routing jobs against a full-graph search, using small tiles so paths cross many tile boundaries."""

import heapq
import json
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from pedalgrid.plans import rooms, routes
from pedalgrid.plans.fleet_sql import BIKE_STATUS
from pedalgrid.plans.rides_sql import RIDES
from tests import loops
from tests.support import Dataset, assert_rows_equal, make_df, collect_rows


class StreetMap:
    def __init__(self, data, on_foot: bool):
        coords = {
            row["junction_id"]: [row["lat"], row["lon"]]
            for row in data.table("street_junctions")
        }
        self.places, self.exits = {}, defaultdict(list)
        for row in data.table("street_segments"):
            endpoints = row["from_id"], row["to_id"]
            has_valid_endpoints = endpoints[0] != endpoints[1] and all(
                node in coords and loops.is_valid_coordinate(*coords[node])
                for node in endpoints
            )
            if (
                has_valid_endpoints
                and (row["length_m"] or 0) > 0
                and (row["walkable"] or not on_foot)
            ):
                self.places |= {node: coords[node] for node in endpoints}
                self.exits[endpoints[0]].append((endpoints[1], row))
                if on_foot or not row["one_way"]:
                    self.exits[endpoints[1]].append((endpoints[0], row))
        self._ids = sorted(self.places)
        self._axes = (
            np.array([self.places[node] for node in self._ids]).reshape(-1, 2).T
        )
        self.tile_capacity = len(self._ids) // 4 + 1

    @cache
    def nearest(self, lat: float, lon: float) -> int:
        return self._ids[loops.degrees({"lat": lat, "lon": lon}, *self._axes).argmin()]

    @cache
    def way(self, start: int, end: int) -> list[tuple[int, dict]] | None:
        """Return the shortest path as (junction, incoming segment) pairs after `start`, or None if unreachable."""
        frontier = [(0, 0, start, None, None)]
        predecessors = {}
        while frontier and end not in predecessors:
            distance, _, node, *step = heapq.heappop(frontier)
            if predecessors.setdefault(node, step) is step:
                for neighbour, row in self.exits[node]:
                    heapq.heappush(
                        frontier,
                        (
                            distance + row["length_m"],
                            row["segment_id"],
                            neighbour,
                            node,
                            row,
                        ),
                    )
        steps = []
        while end in predecessors and end != start:
            steps.insert(0, (end, predecessors[end][1]))
            end = predecessors[end][0]
        return steps if end == start else None


def test_walking_routes_are_shortest_paths_at_any_distance(data, plain_plans):
    streets = StreetMap(data, on_foot=True)
    expected = []
    for trip in data.run(rooms.group_travel):
        end = streets.nearest(trip["to_lat"], trip["to_lon"])
        trip |= dict(zip(["end_lat", "end_lon"], streets.places[end])) | {
            "length_m": None,
            "path": None,
        }
        if trip["from_lat"] is None:
            expected.append(trip | {"status": "no_start"})
        elif (
            steps := streets.way(
                start := streets.nearest(trip["from_lat"], trip["from_lon"]), end
            )
        ) is None:
            expected.append(trip | {"status": "no_route"})
        else:
            path = [streets.places[start], *(streets.places[node] for node, _ in steps)]
            length = sum(row["length_m"] for _, row in steps)
            expected.append(
                trip | {"status": "routed", "length_m": length, "path": path}
            )
    result = data.run(routes.group_walking_routes, capacity=streets.tile_capacity)
    assert_rows_equal(
        [row | {"path": row["path"] and json.loads(row["path"])} for row in result],
        expected,
    )


def _make_street_grid(spark, folder, num_rows: int, num_cols: int) -> Dataset:
    """Build a synthetic street grid with some one-way segments and only two segment lengths, so many paths tie."""
    rng = random.Random(0)
    num_nodes = num_rows * num_cols
    junctions = [
        {"junction_id": n, "lat": n // num_cols / 1000, "lon": n % num_cols / 1000}
        for n in range(num_nodes)
    ]
    edges = [(n, n + 1) for n in range(num_nodes) if (n + 1) % num_cols] + [
        (n - num_cols, n) for n in range(num_cols, num_nodes)
    ]
    segments = [
        {
            "segment_id": segment_id,
            "length_m": rng.choice([100, 200]),
            "walkable": True,
            "one_way": rng.random() < 0.2,
        }
        | dict(zip(["from_id", "to_id"], rng.sample(edge, 2)))
        for segment_id, edge in enumerate(rng.sample(edges, len(edges)))
    ]
    return Dataset.build(
        spark, folder, street_junctions=junctions, street_segments=segments
    )


def _assert_routed(data, legs, on_foot: bool, capacity: int):
    streets, expected = StreetMap(data, on_foot), []
    endpoint_cols = ["from_lat", "from_lon", "to_lat", "to_lon"]
    trips = [
        dict(zip(endpoint_cols, streets.places[start] + streets.places[end]))
        for start, end in legs
    ]
    for start, end in legs:
        steps, path = streets.way(start, end), (None, None, None)
        if steps is not None:
            nodes = [node for node, _ in steps[::-1]]
            segments = [row["segment_id"] for _, row in steps[::-1]]
            path = sum(row["length_m"] for _, row in steps), segments, [*nodes, start]
        expected.append((start, end, *path))
    trips_df = make_df(
        data.spark, trips, ", ".join(f"{name} double" for name in endpoint_cols)
    )
    routed_df = routes.read_streets(data.spark, data.folder, on_foot, capacity).route(
        trips_df
    )
    result = collect_rows(
        routed_df.select("from_node", "to_node", "distance", "segments", "nodes")
    )
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


def test_local_walking_routes_avoid_tile_by_tile_fallback(
    spark, tmp_path, plain_plans, monkeypatch
):
    monkeypatch.setattr(
        routes,
        "shortest_paths",
        lambda *_: pytest.fail("a walk was passed from tile to tile"),
    )
    legs = [(start, end) for start in range(0, 144, 13) for end in range(0, 144, 5)]
    _assert_routed(
        _make_street_grid(spark, tmp_path, 12, 12), legs, on_foot=True, capacity=20
    )


def test_some_rides_use_fallback_when_network_exceeds_patch_size(
    spark, tmp_path, plain_plans, monkeypatch
):
    fallback_counts = []
    original_search = routes.shortest_paths
    monkeypatch.setattr(routes, "_FIRST_PATCH", 2)
    monkeypatch.setattr(routes, "_TILES_PER_PATCH", 3)
    monkeypatch.setattr(
        routes,
        "shortest_paths",
        lambda *args: fallback_counts.append(args[1].count()) or original_search(*args),
    )
    legs = [(start, start + step) for start in range(0, 130, 3) for step in (0, 1, 13)]
    _assert_routed(
        _make_street_grid(spark, tmp_path, 12, 12), legs, on_foot=False, capacity=40
    )
    assert 0 < sum(fallback_counts) < len(legs) / 2


def test_coverage_returns_nearest_bike_by_street_distance(data):
    streets = StreetMap(data, on_foot=True)
    nearest_by_node = {}
    free_bikes = [row for row in data.sql(BIKE_STATUS) if row["status"] == "free"]
    frontier = sorted(
        (0, row["bike_id"], streets.nearest(row["lat"], row["lon"]))
        for row in free_bikes
    )
    bike_counts = Counter(node for *_, node in frontier)
    while frontier:
        distance, bike_id, node = heapq.heappop(frontier)
        if node not in nearest_by_node:
            nearest_by_node[node] = {"walk_m": distance, "bike_id": bike_id}
            for neighbour, row in streets.exits[node]:
                heapq.heappush(
                    frontier, (distance + row["length_m"], bike_id, neighbour)
                )
    unreachable = {"walk_m": None, "bike_id": None}
    expected = [
        {"junction_id": node, "lat": lat, "lon": lon, "bikes_here": bike_counts[node]}
        | nearest_by_node.get(node, unreachable)
        for node, (lat, lon) in streets.places.items()
    ]
    assert_rows_equal(
        data.run(routes.street_bike_coverage, capacity=streets.tile_capacity), expected
    )


def test_street_load_counts_rides_along_shortest_paths(data):
    streets = StreetMap(data, on_foot=False)
    rides_by_segment = defaultdict(list)
    for ride in data.sql(f"FROM ({RIDES}) WHERE outcome = 'returned'"):
        endpoints = (
            streets.nearest(ride[f"{prefix}_lat"], ride[f"{prefix}_lon"])
            for prefix in ("start", "end")
        )
        for node, row in streets.way(*endpoints) or []:
            rides_by_segment[row["segment_id"]].append(
                (node == row["to_id"], ride["user_id"])
            )
    expected = [
        {
            "segment_id": segment_id,
            "rides_forward": num_forward,
            "rides_backward": len(rides) - num_forward,
            "riders": len(riders),
        }
        for segment_id, rides in rides_by_segment.items()
        for num_forward, riders in [
            (
                sum(is_forward for is_forward, _ in rides),
                {user_id for _, user_id in rides} - {None},
            )
        ]
    ]
    assert_rows_equal(
        data.run(routes.ride_street_load, capacity=streets.tile_capacity), expected
    )


def test_street_graph_is_not_broadcast_for_path_search(
    spark, tmp_path, plain_plans, monkeypatch
):
    captured_dfs = []
    original_search = routes.paths_in_patches
    monkeypatch.setattr(
        routes,
        "paths_in_patches",
        lambda edges_df, legs_df: captured_dfs.append(edges_df)
        or original_search(edges_df, legs_df),
    )
    _assert_routed(
        _make_street_grid(spark, tmp_path, 4, 4),
        [(0, 15), (15, 0), (3, 12)],
        on_foot=False,
        capacity=20,
    )
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [node" in plan and "BroadcastHashJoin [node" not in plan
