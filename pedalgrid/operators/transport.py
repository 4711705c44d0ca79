"""Minimum-cost transportation solver for two sets of points, for use inside a task."""

import numpy as np


def solve_min_cost_transport(
    sources: np.ndarray,
    supply: np.ndarray,
    sinks: np.ndarray,
    capacity: np.ndarray,
    gap: float = 0.0,
):
    """Assign all supply to sinks, minimizing total Euclidean distance. Total capacity must cover total supply.

    Points are rows of two coordinates. ``gap`` is the allowed relative optimality gap. Returns the rows
    (source, sink, units) and each source's dual price: an additional sink could lower the optimal cost only if its
    distance to some source were less than that source's price.

    Uses the transportation simplex (Dantzig, 1951). Distances are computed on demand, so memory is linear.
    """
    # A zero-cost dummy source fills the spare capacity. Amounts are scaled and perturbed to avoid degenerate pivots.
    dummy_source = len(sources)
    first_sink = len(sources) + 1
    scale = 2 * first_sink + 1
    amounts = np.append(supply, capacity.sum() - supply.sum())
    scaled_capacity = capacity * scale
    scaled_capacity[-1] += first_sink

    def compute_distances(source: int) -> np.ndarray:
        if source == dummy_source:
            return np.zeros(len(sinks))
        return np.sqrt(
            (sinks[:, 0] - sources[source, 0]) ** 2
            + (sinks[:, 1] - sources[source, 1]) ** 2
        )

    basis = _TransportBasis(
        first_sink,
        len(sinks),
        _build_greedy_plan(amounts * scale + 1, scaled_capacity, compute_distances),
    )
    source_prices = basis.potential[:first_sink]
    sink_prices = basis.potential[first_sink:]
    while True:
        improved = False
        for source in range(first_sink):
            savings = source_prices[source] - sink_prices - compute_distances(source)
            sink = int(savings.argmax())
            if savings[sink] > 1e-10:
                basis.open_route(source, first_sink + sink, savings[sink])
                improved = True
        total_cost = amounts @ source_prices - capacity @ sink_prices
        possible_savings = (
            amounts[i] * (source_prices[i] - sink_prices - compute_distances(i)).max()
            for i in range(first_sink)
        )
        if not improved or (
            gap and total_cost <= (1 + gap) * (total_cost - sum(possible_savings))
        ):
            break
    flows = [
        (source, sink - first_sink, (units + first_sink) // scale)
        for source, sink, units in basis.routes()
    ]
    shipments = [flow for flow in flows if flow[0] != dummy_source and flow[2]]
    return (
        np.array(shipments, dtype=np.int64).reshape(-1, 3),
        source_prices[:dummy_source],
    )


def _build_greedy_plan(supply: np.ndarray, capacity: np.ndarray, compute_distances):
    """Yield an initial solution as (source, sink, units, distance), filling each source's nearest available sinks."""
    for source, remaining in enumerate(supply.tolist()):
        distances = compute_distances(source)
        while remaining:
            sink = int(np.where(capacity > 0, distances, np.inf).argmin())
            units = min(remaining, int(capacity[sink]))
            remaining, capacity[sink] = remaining - units, capacity[sink] - units
            yield source, sink, units, distances[sink]


class _TransportBasis:
    """The simplex basis: a spanning tree of routes, with sources numbered before sinks and the last source as root.

    ``units`` is the flow between a node and its parent. The potentials of a route's endpoints differ by its length.
    """

    def __init__(self, first_sink: int, sink_count: int, routes):
        nodes = range(first_sink + sink_count)
        self.first_sink = first_sink
        self.potential = np.zeros(len(nodes))
        self.parent = [-1 for _ in nodes]
        self.units = [0 for _ in nodes]
        self.children = [set() for _ in nodes]
        adjacency = [[] for _ in nodes]
        for source, sink, units, distance in routes:
            adjacency[source].append((first_sink + sink, units, -distance))
            adjacency[first_sink + sink].append((source, units, distance))
        queue = [first_sink - 1]
        for node in queue:
            for child, units, potential_delta in adjacency[node]:
                if child != self.parent[node]:
                    self._attach(child, node, units)
                    self.potential[child] = self.potential[node] + potential_delta
                    queue.append(child)

    def routes(self) -> list[tuple[int, int, int]]:
        return [
            (*sorted((node, parent)), self.units[node])
            for node, parent in enumerate(self.parent)
            if parent >= 0
        ]

    def open_route(self, source: int, sink: int, saving: float) -> None:
        """Pivot a route into the basis, pushing flow around the cycle it creates until another route's flow is zero."""
        paths = [self._way_to_root(source), self._way_to_root(sink)]
        while all(paths) and paths[0][-1] == paths[1][-1]:
            del paths[0][-1], paths[1][-1]
        leaving = min(paths[0][::2] + paths[1][::2], key=self.units.__getitem__)
        flow = self.units[leaving]
        for path in paths:
            for i, node in enumerate(path):
                self.units[node] += flow if i % 2 else -flow

        # Reattach the subtree below the leaving route through the entering route.
        path, parent, potential_delta = (
            (paths[0], sink, -saving)
            if leaving < self.first_sink
            else (paths[1], source, saving)
        )
        for node in path[: path.index(leaving) + 1]:
            self.children[self.parent[node]].remove(node)
            previous_flow = self.units[node]
            self._attach(node, parent, flow)
            parent, flow = node, previous_flow
        subtree = [path[0]]
        for node in subtree:
            subtree.extend(self.children[node])
        self.potential[subtree] += potential_delta

    def _attach(self, node: int, parent: int, units: int) -> None:
        self.parent[node], self.units[node] = parent, units
        self.children[parent].add(node)

    def _way_to_root(self, node: int) -> list[int]:
        path = []
        while node >= 0:
            path.append(node)
            node = self.parent[node]
        return path
