"""Cluster adjacent tiles into towns, and partition the history of a large town into time periods.

Where items are scarce, requests search many tiles, and more of them the denser a town is. Spatial partitioning then
replicates each item more and more. An item's lifetime doesn't depend on density, however, so partitioning by time only
duplicates the items that span a period boundary. Towns and periods never affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pedalgrid.operators.boxes import nearest_boxes
from pedalgrid.operators.grouped import Arrays, take
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES

EVERYWHERE = -1
_NEIGHBOUR_COUNT = 9
# The centroids of two adjacent tiles of equal size are about 2.5 times their spread apart.
_MAX_GAP_IN_SPREADS = 4
_PERIODS_PER_POOL = 4


@dataclass(frozen=True)
class Towns:
    """Each tile's town id (the index of the town's first tile), and the number of ``tiles`` and ``periods`` per town id.

    A town's periods have equal ``length`` and begin at the tick ``start``; the first and last are open-ended. The
    entry at ``EVERYWHERE`` covers the whole map.
    """

    of_tile: np.ndarray
    tiles: np.ndarray
    periods: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def none(cls, boxes: Arrays) -> "Towns":
        """Make each tile its own town, with a single period covering its whole history."""
        ones = np.ones(len(boxes["size"]) + 1, np.int64)
        return cls(np.arange(len(boxes["size"])), ones, ones, ones, ones)

    @classmethod
    def of(cls, boxes: Arrays, pool_size: int) -> "Towns":
        """Cluster tiles with item turnover into towns expected to have fewer than ``pool_size`` items per period."""
        if not len(sizes := boxes["size"]):
            return cls.none(boxes)
        time_span = boxes["last_arrival"].max() - boxes["earliest"].min() + 1
        concurrency = sizes * np.minimum(
            boxes["mean_life"] / time_span + boxes["lasting_share"], 1
        )
        adjacent_pairs = _find_adjacent_pairs(
            boxes, np.flatnonzero(2 * concurrency <= sizes)
        )
        enclave_pairs = _find_enclave_pairs(
            boxes, _merge_components(adjacent_pairs, concurrency, pool_size / 2)
        )
        town_ids = _merge_components(
            np.concatenate([adjacent_pairs, *enclave_pairs]), concurrency, pool_size / 2
        )

        def aggregate_by_town(
            ufunc: np.ufunc, values: np.ndarray, initial: int = 0
        ) -> np.ndarray:
            result = np.full(len(town_ids) + 1, initial, values.dtype)
            ufunc.at(result, town_ids, values)
            result[EVERYWHERE] = ufunc.reduce(values)
            return result

        start = aggregate_by_town(
            np.minimum, boxes["earliest"], boxes["earliest"].max()
        )
        end = aggregate_by_town(
            np.maximum, boxes["last_arrival"], boxes["last_arrival"].min()
        )
        items_per_period = np.maximum(
            aggregate_by_town(np.add, concurrency), pool_size / _PERIODS_PER_POOL
        )
        periods = np.maximum(
            np.ceil(aggregate_by_town(np.add, sizes) / items_per_period), 1
        ).astype(np.int64)
        return cls(
            town_ids,
            aggregate_by_town(np.add, np.ones_like(sizes)),
            periods,
            start,
            abs(end - start) // periods + 1,
        )


def _find_adjacent_pairs(boxes: Arrays, candidates: np.ndarray) -> np.ndarray:
    """Return the pairs of candidate tiles that are adjacent within a zone, closest first."""
    centroids = {
        "lat": boxes["mean_lat"],
        "lon": boxes["mean_lon"],
        "reach": np.full(len(boxes["size"]), np.inf),
    }
    centroids["tick"] = (
        boxes["earliest"] + (boxes["last_arrival"] - boxes["earliest"]) // 2
    )
    pairs = [np.empty((2, 0), np.int64)]
    for rows in (
        pd.Series(candidates).groupby(boxes["zone"][candidates]).indices.values()
    ):
        if len(tiles := candidates[rows]) > 1:
            neighbours, box_distances = nearest_boxes(
                take(centroids, tiles),
                boxes,
                tiles,
                _NEIGHBOUR_COUNT,
                EUCLIDEAN_DEGREES,
            )
            pairs.append(
                np.stack(
                    [
                        tiles[(box_distances < np.inf).nonzero()[0]],
                        neighbours[box_distances < np.inf],
                    ]
                )
            )
    left, right = pairs = np.concatenate(pairs, axis=1)
    distances = EUCLIDEAN_DEGREES.between(
        centroids["lat"][left],
        centroids["lon"][left],
        centroids["lat"][right],
        centroids["lon"][right],
    )
    # For two dissimilar tiles, neither a rack's tiny spread nor the huge spread of outliers is a useful distance scale.
    spread = np.hypot(boxes["spread_lat"], boxes["spread_lon"])
    median_spread = np.quantile(
        spread, 0.5, weights=boxes["size"], method="inverted_cdf"
    )
    adjacent = np.flatnonzero(
        distances
        <= _MAX_GAP_IN_SPREADS * np.clip(median_spread, *np.sort(spread[pairs], axis=0))
    )
    return pairs.T[adjacent[np.argsort(distances[adjacent], kind="stable")]]


def _find_enclave_pairs(boxes: Arrays, town_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Pair each large town with the other tiles in and around it, such as rack tiles adjacent only to each other."""
    sizes = boxes["size"]
    for town_id in np.flatnonzero(np.bincount(town_ids) > _NEIGHBOUR_COUNT):
        members = np.flatnonzero(town_ids == town_id)
        is_nearby = town_ids != town_id
        for coords in boxes["mean_lat"], boxes["mean_lon"]:
            low, high = np.quantile(
                coords[members],
                [0.02, 0.98],
                weights=sizes[members],
                method="inverted_cdf",
            )
            is_nearby &= abs(coords - (low + high) / 2) <= high - low
        enclaves = np.flatnonzero(is_nearby)
        enclaves = enclaves[boxes["zone"][enclaves] == boxes["zone"][town_id]]
        if sizes[enclaves].sum() <= 2 * sizes[members].sum():
            yield np.stack([np.full(len(enclaves), town_id), enclaves], axis=1)


def _merge_components(
    pairs: np.ndarray, weights: np.ndarray, max_weight: float
) -> np.ndarray:
    """Run union-find on ``pairs`` in order, capped at ``max_weight``; label each node with its component's lowest index."""
    parent = list(range(len(weights)))
    weights = weights.tolist()

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for pair in pairs.tolist():
        low_root, high_root = sorted(map(find_root, pair))
        if (
            low_root != high_root
            and weights[low_root] + weights[high_root] <= max_weight
        ):
            parent[high_root] = low_root
            weights[low_root] += weights[high_root]
    return np.array([find_root(node) for node in range(len(parent))])
