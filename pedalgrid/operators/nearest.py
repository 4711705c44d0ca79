"""Exact k-nearest-neighbour joins against items with validity intervals.

See :mod:`pedalgrid.operators.tiles` for items and probes. Each task compares a bounded shard of the probes routed to a
tile with that tile's items, so neither dense areas nor outlier probes produce oversized tasks.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.operators.grouped import Arrays, per_group_pair, take
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES
from pedalgrid.operators.tiles import Tiles
from pedalgrid.sources.folders import materialize

TILE_CAPACITY = 10_000
_VISITS_PER_TASK = 20_000
_EXPANSION_FACTOR = 16
_PROBES_PER_BATCH = 64
_PROBES_PER_TIME_SLICE = 1_024
_INITIAL_CANDIDATES = 128
_PROBE_COLUMNS = ["probe_id", "zone", "lat", "lon", "tick", "wanted"]
_NEIGHBOUR_SCHEMA = "probe_id bigint, wanted bigint, item_id bigint, item_lat double, item_lon double, distance double"


def nearest(
    probes: DataFrame, tiles: Tiles, max_distance: float = math.inf
) -> DataFrame:
    """Find each probe's ``wanted`` nearest items within ``max_distance``, breaking ties by smallest id.

    Returns ``probe_id``, ``choice`` (1-based rank), ``item_id``, ``item_lat``, ``item_lon`` and ``distance`` in degrees.
    Each probe searches its nearest tile first. Probes whose results may be incomplete are retried against more tiles,
    with the search radius capped by the neighbours already found.
    """
    by_distance = Window.partitionBy("probe_id").orderBy("distance", "item_id")
    pending = probes.select(*_PROBE_COLUMNS, F.lit(max_distance).alias("reach"))
    num_tiles = 1
    results = []
    while True:
        routed = materialize(
            tiles.nearest(pending.withColumn("width", F.lit(num_tiles)))
        )
        probe_tiles = routed.select(
            *_PROBE_COLUMNS, "reach", F.explode("tiles").alias("tile")
        )
        neighbours = (
            per_group_pair(
                *tiles.share_out(probe_tiles, _VISITS_PER_TASK),
                ["tile", "share"],
                _nearest_in_tile,
                _NEIGHBOUR_SCHEMA,
            )
            .withColumn("choice", F.row_number().over(by_distance))
            .filter("choice <= wanted")
        )
        partially_searched = routed.filter(F.col("horizon") < math.inf)
        if partially_searched.isEmpty():
            results.append(neighbours)
            break
        neighbours = materialize(neighbours)
        pending = materialize(
            partially_searched.join(
                neighbours.filter("choice = wanted").drop("wanted"), "probe_id", "left"
            )
            .filter(
                "distance IS NULL OR distance > horizon OR (distance = horizon AND item_id >= horizon_id)"
            )
            .select(*_PROBE_COLUMNS, F.coalesce("distance", "reach").alias("reach"))
        )
        results.append(neighbours.join(pending, "probe_id", "left_anti"))
        if pending.isEmpty():
            break
        num_tiles *= _EXPANSION_FACTOR
    return reduce(DataFrame.unionByName, results).drop("wanted")


def _batch_nearby_probes(probes: Arrays) -> Iterator[Arrays]:
    """Yield small batches of nearby probes, splitting by time, then latitude, then longitude."""
    time_slice_ids = (
        np.searchsorted(np.sort(probes["tick"]), probes["tick"])
        // _PROBES_PER_TIME_SLICE
    )
    by_lat = np.lexsort((probes["lat"], time_slice_ids))
    for time_slice in np.split(
        by_lat, np.flatnonzero(np.diff(time_slice_ids[by_lat])) + 1
    ):
        for lat_band in np.array_split(
            time_slice, math.ceil(math.sqrt(len(time_slice) / _PROBES_PER_BATCH))
        ):
            by_lon = lat_band[np.argsort(probes["lon"][lat_band])]
            for batch_idx in np.array_split(
                by_lon, math.ceil(len(lat_band) / _PROBES_PER_BATCH)
            ):
                yield take(probes, batch_idx)


def _distance_matrix(probes: Arrays, items: Arrays) -> np.ndarray:
    """Return probe-to-item distances, with infinity where the item is inactive at the probe's tick or out of range."""
    tick = probes["tick"][:, None]
    max_distance = probes["reach"][:, None]
    distance = EUCLIDEAN_DEGREES.between(
        probes["lat"][:, None], probes["lon"][:, None], items["lat"], items["lon"]
    )
    distance[
        (items["since"] > tick) | (items["until"] <= tick) | (distance > max_distance)
    ] = np.inf
    return distance


def _prune_candidates(probes: Arrays, items: Arrays) -> Arrays:
    """Return the items that could be nearest neighbours of a batch of probes.

    The items closest to the batch's bounding box give an upper bound on every probe's search radius. An item farther
    than that from the box is also farther from every probe, so it can be pruned.
    """
    candidate_idx = np.flatnonzero(
        (items["since"] <= probes["tick"].max())
        & (items["until"] > probes["tick"].min())
    )
    max_k = probes["wanted"].max()
    if len(candidate_idx) > 2 * (max_k + _INITIAL_CANDIDATES):
        lat = items["lat"][candidate_idx]
        lon = items["lon"][candidate_idx]
        clipped_coords = lat.clip(probes["lat"].min(), probes["lat"].max()), lon.clip(
            probes["lon"].min(), probes["lon"].max()
        )
        box_distance = EUCLIDEAN_DEGREES.between(*clipped_coords, lat, lon)
        closest_idx = candidate_idx[
            np.argpartition(box_distance, max_k + _INITIAL_CANDIDATES)[
                : max_k + _INITIAL_CANDIDATES
            ]
        ]
        kth_distance = np.partition(
            _distance_matrix(probes, take(items, closest_idx)), max_k - 1
        )[:, max_k - 1]
        candidate_idx = candidate_idx[
            box_distance <= np.minimum(kth_distance, probes["reach"]).max()
        ]
    return take(items, candidate_idx)


def _nearest_in_tile(probes: Arrays, items: Arrays) -> Arrays:
    results = []
    for batch in _batch_nearby_probes(probes):
        candidates = _prune_candidates(batch, items)
        distance = _distance_matrix(batch, candidates)
        max_k = min(batch["wanted"].max(), distance.shape[1])
        kth_distance = (
            np.partition(distance, max_k - 1)[:, [max_k - 1]] if max_k else 0.0
        )
        probe_idx, item_idx = np.nonzero(
            (distance <= kth_distance) & (distance < np.inf)
        )
        item_idx = item_idx[
            np.lexsort(
                (
                    candidates["item_id"][item_idx],
                    distance[probe_idx, item_idx],
                    probe_idx,
                )
            )
        ]
        in_top_k = (
            np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx)
            < batch["wanted"][probe_idx]
        )
        probe_idx = probe_idx[in_top_k]
        item_idx = item_idx[in_top_k]
        results.append(
            {
                "probe_id": batch["probe_id"][probe_idx],
                "wanted": batch["wanted"][probe_idx],
                "item_id": candidates["item_id"][item_idx],
                "item_lat": candidates["lat"][item_idx],
                "item_lon": candidates["lon"][item_idx],
                "distance": distance[probe_idx, item_idx],
            }
        )
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
