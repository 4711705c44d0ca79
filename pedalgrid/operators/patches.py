"""Single-pass shortest paths within a patch, a subgraph of bounded size.

The ``ways`` of a ``patch`` are directed edges as in :mod:`pedalgrid.operators.paths`: every edge that starts or ends in
it, flagged by ``starts_inside`` and ``ends_inside``. Each task handles one patch and a bounded shard of its searches,
which it runs in vectorized batches. Searches with the same source node share one traversal.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.grouped import Arrays, per_group_pair, take
from pedalgrid.operators.skew import is_small, salted_join
from pedalgrid.sources.folders import materialize

_SEARCHES_PER_TASK = 20_000
_LABELS_PER_BATCH = 2**22
_UNREACHED = 2**61
_PATH_SCHEMA = "node bigint, target bigint, certain boolean, distance bigint, segments array<bigint>, nodes array<bigint>"


def paths_in_patches(ways: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the shortest path from ``node`` to ``target`` within each search's ``patch``; ``searches`` must be materialized.

    A result is ``certain`` if no path that leaves the patch can be as short. It then has the same ``distance``,
    ``segments`` and ``nodes`` as :func:`pedalgrid.operators.paths.shortest_paths`, or a null distance if no path exists.
    """
    shard_counts = materialize(
        searches.groupBy("patch").agg(
            F.ceil(F.count("*") / _SEARCHES_PER_TASK).alias("shares")
        )
    )
    sharded_searches, replicated_edges = (
        (
            df.join(F.broadcast(shard_counts), "patch")
            if is_small(shard_counts)
            else salted_join(df, shard_counts, ["patch"])
        )
        for df in (searches, ways)
    )
    sharded_searches = sharded_searches.selectExpr(
        "patch", "pmod(xxhash64(node), shares) AS share", "node", "target"
    )
    edge_cols = "node", "onto", "length", "segment", "starts_inside", "ends_inside"
    replicated_edges = replicated_edges.selectExpr(
        "patch", "explode(sequence(0L, shares - 1)) AS share", *edge_cols
    )
    return materialize(
        per_group_pair(
            sharded_searches,
            replicated_edges,
            ["patch", "share"],
            _search_patch,
            _PATH_SCHEMA,
        )
    )


@dataclass(frozen=True)
class _Steps:
    """Edges in compressed sparse row (CSR) layout, sorted by source node index and then by segment."""

    first: np.ndarray
    degree: np.ndarray
    onto: np.ndarray
    length: np.ndarray
    segment: np.ndarray

    @classmethod
    def of(
        cls, num_nodes: int, src: np.ndarray, dst: np.ndarray, ways: Arrays
    ) -> "_Steps":
        order = np.lexsort((ways["segment"], src))
        degree = np.bincount(src, minlength=num_nodes)
        length = ways["length"].astype(np.int64)
        return cls(
            degree.cumsum() - degree,
            degree,
            dst[order],
            length[order],
            ways["segment"][order],
        )

    @cached_property
    def stride(self) -> int:
        return 2 * int(np.median(self.length)) if len(self.length) else 0

    def out_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each outgoing edge of ``nodes``, its source's position in ``nodes`` and its edge index."""
        degree = self.degree[nodes]
        node_pos = np.repeat(np.arange(len(nodes)), degree)
        return node_pos, (self.first[nodes] - degree.cumsum() + degree)[
            node_pos
        ] + np.arange(len(node_pos))


def _search_patch(searches: Arrays, ways: Arrays) -> dict:
    searches = take(searches, np.argsort(searches["node"]))
    node_ids = np.unique(
        np.concatenate(
            [ways["node"][ways["starts_inside"]], ways["onto"][ways["ends_inside"]]]
        )
    )
    # Two virtual nodes represent everything outside the patch: a source for incoming edges and a sink for outgoing edges.
    virtual_source = len(node_ids)
    virtual_sink = len(node_ids) + 1
    num_nodes = len(node_ids) + 2

    def to_indices(nodes: np.ndarray, default: int) -> np.ndarray:
        idx = node_ids.searchsorted(nodes)
        return np.where(
            (idx < len(node_ids)) & (np.append(node_ids, 0)[idx] == nodes), idx, default
        )

    src = to_indices(ways["node"], virtual_source)
    dst = to_indices(ways["onto"], virtual_sink)
    graph = _Steps.of(num_nodes, src, dst, ways)
    reverse_graph = _Steps.of(num_nodes, dst, src, ways)
    start = to_indices(searches["node"], virtual_sink)
    target = to_indices(searches["target"], virtual_source)
    detour_bound = np.minimum(
        _single_source_distances(reverse_graph, virtual_sink, start)
        + _single_source_distances(graph, virtual_source, target),
        _UNREACHED,
    )

    distance = np.full(len(start), _UNREACHED)
    hops = [np.empty((3, 0), np.int64)]
    in_patch_idx = np.flatnonzero((start < virtual_source) & (target < virtual_source))
    sources, source_idx = np.unique(start[in_patch_idx], return_inverse=True)
    batch_size = max(_LABELS_PER_BATCH // num_nodes, 1)
    for offset in range(0, len(sources), batch_size):
        batch = slice(*source_idx.searchsorted([offset, offset + batch_size]))
        search_idx = in_patch_idx[batch]
        target_idx = (source_idx[batch] - offset) * num_nodes + target[search_idx]
        labels = _shortest_distances(
            graph, sources[offset : offset + batch_size], target_idx
        )
        distance[search_idx] = labels[target_idx]
        is_optimal = distance[search_idx] < detour_bound[search_idx]
        hops += _backtrack_paths(
            reverse_graph, labels, search_idx[is_optimal], target_idx[is_optimal]
        )

    hop_search_idx, nodes, segments = np.concatenate(hops, axis=1)
    order = np.argsort(hop_search_idx, kind="stable")
    node_counts = np.bincount(hop_search_idx, minlength=len(start))
    return searches | {
        "certain": (distance < detour_bound) | (detour_bound == _UNREACHED),
        "distance": pa.array(distance, mask=distance >= detour_bound),
        "segments": _to_list_array(
            np.delete(segments[order], node_counts.cumsum()[node_counts > 0] - 1),
            np.maximum(node_counts - 1, 0),
        ),
        "nodes": _to_list_array(node_ids[nodes[order]], node_counts),
    }


def _single_source_distances(
    graph: _Steps, source: int, targets: np.ndarray
) -> np.ndarray:
    return _shortest_distances(graph, np.array([source]), targets)[targets]


def _shortest_distances(
    graph: _Steps, sources: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Return a flattened source-by-node matrix of distance labels, exact up to each source's farthest target.

    ``target_idx`` holds indices into the labels, at least one per source and ordered by source. Uses delta-stepping
    (Meyer and Sanders, 2003): all frontier nodes within ``graph.stride`` of the minimum distance are expanded together.
    """
    num_nodes = len(graph.degree)
    labels = np.full(len(sources) * num_nodes, _UNREACHED)
    target_offsets = (target_idx // num_nodes).searchsorted(range(len(sources)))
    frontier = np.arange(len(sources)) * num_nodes + sources
    distance = np.zeros(len(sources), np.int64)
    labels[frontier] = 0
    while len(frontier):
        in_bucket = distance <= distance.min() + graph.stride
        current = in_bucket.nonzero()[0]
        deferred = (~in_bucket).nonzero()[0]
        bucket = frontier[current]
        bucket_distance = distance[current]
        source_idx = bucket // num_nodes
        max_target_distance = np.maximum.reduceat(labels[target_idx], target_offsets)
        active = (
            (bucket_distance == labels[bucket])
            & (bucket_distance < max_target_distance[source_idx])
        ).nonzero()[0]
        label_offset = source_idx[active] * num_nodes
        node_pos, edge_idx = graph.out_of(bucket[active] - label_offset)
        neighbour_idx = label_offset[node_pos] + graph.onto[edge_idx]
        new_distance = bucket_distance[active][node_pos] + graph.length[edge_idx]
        improved = (new_distance < labels[neighbour_idx]).nonzero()[0]
        neighbour_idx = neighbour_idx[improved]
        new_distance = new_distance[improved]
        # Deduplicate new frontier entries: write a unique marker per update and keep the one that remains in each label.
        labels[neighbour_idx] = markers = np.arange(len(neighbour_idx)) + _UNREACHED
        updated_idx = neighbour_idx[labels[neighbour_idx] == markers]
        np.minimum.at(labels, neighbour_idx, new_distance)
        frontier = np.concatenate([frontier[deferred], updated_idx])
        distance = np.concatenate([distance[deferred], labels[updated_idx]])
    return labels


def _backtrack_paths(
    reverse_graph: _Steps,
    labels: np.ndarray,
    search_idx: np.ndarray,
    label_idx: np.ndarray,
) -> list[np.ndarray]:
    """Backtrack from the targets, returning an array of search indices, nodes and incoming segments for each hop.

    Ties between shortest paths to a node are broken by the smallest incoming segment id.
    """
    hops = []
    while len(search_idx):
        node = label_idx % len(reverse_graph.degree)
        distance = labels[label_idx]
        node_pos, edge_idx = reverse_graph.out_of(node)
        predecessor_idx = (label_idx - node)[node_pos] + reverse_graph.onto[edge_idx]
        tight_edges = np.flatnonzero(
            labels[predecessor_idx] + reverse_graph.length[edge_idx]
            == distance[node_pos]
        )
        best_edges = tight_edges[np.diff(node_pos[tight_edges], prepend=-1) > 0]
        hops.append(np.stack([search_idx, node, np.zeros_like(node)]))
        hops[-1][2, node_pos[best_edges]] = reverse_graph.segment[edge_idx[best_edges]]
        search_idx = search_idx[node_pos[best_edges]]
        label_idx = predecessor_idx[best_edges]
    return hops


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values
    )
