"""Shortest paths in a graph partitioned into tiles of bounded size.

``ways`` are directed edges: ``tile``, ``node``, ``onto``, ``onto_tile``, a positive ``length`` and an id, ``segment``.
Each task runs Dijkstra's algorithm on one tile's edges and emits updates for nodes in adjacent tiles. Every boundary
crossing takes one iteration, so path length is unlimited and no task loads more than one tile.
"""

import heapq
import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.operators.grouped import Arrays, per_group_pair
from pedalgrid.operators.skew import first_per_key, is_small, salted_join
from pedalgrid.sources.folders import materialize

_SEARCHES_PER_TASK = 1_000
_EXPANSION_FACTOR = 16
_LABEL_SCHEMA = (
    "tile string, node bigint, distance bigint, origin bigint, fresh boolean"
)
_PARTIAL_PATH_SCHEMA = (
    "search bigint, target bigint, bound double, tile string, node bigint, distance bigint, "
    "segments array<bigint>, nodes array<bigint>, state int"
)
# A partial path's state controls how the next iteration handles it. Between equal paths, the lower state takes precedence.
_CUT_SHORT, _FOLLOWED, _FRESH = range(3)


def nearest_origins(ways: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its ``distance`` for each reachable ``node``, breaking ties by smallest origin.

    ``origins`` has ``tile``, ``node`` and ``origin``, with one row per node. Labels only improve, so updates are appended.
    """
    updates = [
        materialize(
            origins.selectExpr(
                "tile", "node", "0L AS distance", "origin", "true AS fresh"
            )
        )
    ]
    while not (
        active_tiles := updates[-1].filter("fresh").select("tile").distinct()
    ).isEmpty():
        previous_labels = (
            labels.withColumn("fresh", F.lit(False)) for labels in updates[:-1]
        )
        all_labels = reduce(DataFrame.union, previous_labels, updates[-1])
        active_inputs = (
            df.join(active_tiles, "tile", "left_semi")
            for df in (all_labels, _flag_cross_tile_edges(ways))
        )
        updates.append(
            materialize(
                per_group_pair(
                    *active_inputs, ["tile"], _propagate_origin_labels, _LABEL_SCHEMA
                )
            )
        )
    best_labels = first_per_key(
        reduce(DataFrame.union, updates), ["node"], ["distance", "origin"]
    )
    return best_labels.select("node", "distance", "origin")


def shortest_paths(ways: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the shortest path's ``distance``, ``segments`` and ``nodes`` for each ``search`` with a reachable target.

    ``searches`` is a materialized DataFrame with ``tile``, ``node``, ``target`` and ``guess``, a distance estimate that
    bounds the search and is increased if too low. Segments and nodes are listed from target to source. Ties are broken
    by the smallest last segment, then the second to last, and so on.
    """
    initial_exprs = (
        "0L AS distance",
        "CAST(array() AS array<bigint>) AS segments",
        "array(node) AS nodes",
    )
    paths = searches.selectExpr(
        "search", "target", "double(guess) AS bound", "tile", "node", *initial_exprs
    )
    paths = paths.withColumn("state", F.lit(_FRESH))
    search_window = Window.partitionBy("search")
    at_target = F.col("node") == F.col("target")
    results = []
    while True:
        is_pending = F.max(F.col("state") != _FOLLOWED).over(
            Window.partitionBy("search", "tile")
        )
        extended = _extend_paths(
            paths.withColumn("pending", is_pending).filter("pending").drop("pending"),
            ways,
        )
        merged = (
            paths.withColumn("state", F.lit(_FOLLOWED))
            .union(extended)
            .repartition("search")
        )
        best_distance = F.min(F.when(at_target, F.col("distance"))).over(search_window)
        # Stop extending a partial path once it can no longer match or improve on the best complete path.
        can_prune = (F.col("distance") >= best_distance) | (
            (F.col("state") == _CUT_SHORT) & (F.col("bound") >= best_distance)
        )
        paths = materialize(
            first_per_key(merged, ["search", "node"], ["distance", "segments", "state"])
            .withColumn("state", F.when(can_prune, _FOLLOWED).otherwise(F.col("state")))
            .withColumn(
                "bound", F.coalesce(best_distance, F.col("bound") * _EXPANSION_FACTOR)
            )
            .withColumn("open", F.max(F.col("state") != _FOLLOWED).over(search_window))
        )
        results.append(
            paths.filter(~F.col("open") & at_target).select(
                "search", "distance", "segments", "nodes"
            )
        )
        paths = paths.filter("open").drop("open")
        if paths.isEmpty():
            return reduce(DataFrame.union, results)


def _extend_paths(trails: DataFrame, ways: DataFrame) -> DataFrame:
    """Extend the partial paths in ``trails`` through their tiles, sharding tiles with many searches across tasks."""
    trails = trails if is_small(trails) else materialize(trails)
    shard_counts = trails.groupBy("tile").agg(
        F.ceil(F.count("*") / _SEARCHES_PER_TASK).alias("shares")
    )
    sharded_paths = salted_join(trails, shard_counts, ["tile"]).selectExpr(
        "*", "tile AS home", "pmod(hash(search), shares) AS share"
    )
    replicated_edges = (
        _flag_cross_tile_edges(ways)
        .join(shard_counts, "tile")
        .withColumn("share", F.expr("explode(sequence(0L, shares - 1))"))
    )
    return per_group_pair(
        sharded_paths,
        replicated_edges,
        ["tile", "share"],
        _extend_trails,
        _PARTIAL_PATH_SCHEMA,
    )


def _flag_cross_tile_edges(ways: DataFrame) -> DataFrame:
    return ways.selectExpr(
        "tile",
        "node",
        "onto",
        "onto_tile",
        "length",
        "segment",
        "tile <> onto_tile AS crosses",
    )


def _iter_rows(arrays: Arrays, *columns: str):
    return zip(*(arrays[name].tolist() for name in columns))


def _build_adjacency(ways: Arrays) -> tuple[dict, dict]:
    """Return a tile's adjacency list and a mapping from each neighbouring external node to its tile."""
    adjacency = defaultdict(list)
    for node, *edge in _iter_rows(ways, "node", "onto", "length", "segment"):
        adjacency[node].append(edge)
    return adjacency, dict(
        zip(ways["onto"][ways["crosses"]].tolist(), ways["onto_tile"][ways["crosses"]])
    )


def _propagate_origin_labels(labels: Arrays, ways: Arrays) -> dict:
    (adjacency, external_nodes), best_labels, unreached, improved = (
        _build_adjacency(ways),
        {},
        (math.inf, 0),
        {},
    )
    frontier = [
        label
        for is_fresh, *label in _iter_rows(
            labels, "fresh", "distance", "origin", "node"
        )
        if is_fresh
    ]
    for distance, origin, node in _iter_rows(labels, "distance", "origin", "node"):
        best_labels[node] = min(best_labels.get(node, unreached), (distance, origin))
    heapq.heapify(frontier)
    while frontier:
        distance, origin, node = heapq.heappop(frontier)
        for neighbour, length, _ in (
            adjacency[node] if best_labels[node] == (distance, origin) else ()
        ):
            if (label := (distance + length, origin)) < best_labels.get(
                neighbour, unreached
            ):
                best_labels[neighbour] = improved[neighbour] = label
                heapq.heappush(frontier, [*label, neighbour])
    tile_by_node = dict(_iter_rows(ways, "onto", "onto_tile"))
    return _rows_to_columns(
        _LABEL_SCHEMA,
        [
            (tile_by_node[node], node, *label, node in external_nodes)
            for node, label in improved.items()
        ],
    )


def _extend_trails(trails: Arrays, ways: Arrays) -> dict:
    (adjacency, external_nodes), paths_by_search, results = (
        _build_adjacency(ways),
        defaultdict(dict),
        [],
    )
    for *search, node, distance, segments, nodes in _iter_rows(
        trails, "search", "target", "bound", "node", "distance", "segments", "nodes"
    ):
        paths_by_search[tuple(search)][node] = (
            distance,
            segments.tolist(),
            nodes.tolist(),
        )
    for (search, target, bound), initial_paths in paths_by_search.items():
        for node, path, state in _search_shortest_paths(
            adjacency, external_nodes, initial_paths, target, bound
        ):
            results.append(
                (
                    search,
                    target,
                    bound,
                    external_nodes.get(node, trails["home"][0]),
                    node,
                    *path,
                    state,
                )
            )
    return _rows_to_columns(_PARTIAL_PATH_SCHEMA, results)


def _search_shortest_paths(
    adjacency: dict,
    external_nodes: dict,
    initial_paths: dict,
    target: int,
    bound: float,
):
    """Run Dijkstra's algorithm within a tile, yielding paths to the target and to any closer external nodes.

    If the search exceeds ``bound``, yield the initial paths as ``_CUT_SHORT`` so they can be retried.
    """
    best_labels = {
        node: (distance, *segments[:1])
        for node, (distance, segments, _) in initial_paths.items()
    }
    frontier = sorted((label[0], node) for node, label in best_labels.items())
    predecessors = {}

    def reconstruct_path(node: int) -> tuple:
        distance = best_labels[node][0]
        segments = []
        nodes = []
        while node in predecessors:
            segments.append(best_labels[node][1])
            nodes.append(node)
            node = predecessors[node]
        return (
            distance,
            segments + initial_paths[node][1],
            nodes + initial_paths[node][2],
        )

    while frontier:
        distance, node = heapq.heappop(frontier)
        if distance > best_labels[node][0]:
            continue
        if distance > bound:
            yield from (
                (start, path, _CUT_SHORT) for start, path in initial_paths.items()
            )
            return
        if node == target or node in external_nodes:
            yield node, reconstruct_path(node), _FRESH
            if node == target:
                return
        for neighbour, length, segment in adjacency[node]:
            label, previous_label = (distance + length, segment), best_labels.get(
                neighbour, (math.inf,)
            )
            if label < previous_label:
                best_labels[neighbour], predecessors[neighbour] = label, node
                if label[0] < previous_label[0]:
                    heapq.heappush(frontier, (label[0], neighbour))


def _rows_to_columns(schema: str, rows: list[tuple]) -> dict:
    return {
        name: [row[idx] for row in rows] for idx, name in enumerate(schema.split()[::2])
    }
