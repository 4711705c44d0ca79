"""Vectorized nearest-candidate ranking for a batch of requests within a task.

``items`` must be sorted by ``lat``. An item is available to the requests whose index satisfies ``opens <= index < closes``.
"""

import math
from itertools import pairwise

import numpy as np

from pedalgrid.operators.grouped import Arrays
from pedalgrid.operators.metrics import EuclideanMetric

_MAX_CANDIDATES = 12
_BUCKETS_PER_REQUEST = 8
_MIN_BUCKET_SIZE = 16


def find_nearest_candidates(
    items: Arrays,
    requests: Arrays,
    request_indices: np.ndarray,
    metric: EuclideanMetric,
    max_distance: float,
) -> dict[int, list]:
    """Map each request index to its nearest available items, as ``(item index, distance)`` pairs.

    ``request_indices`` must be ascending, and ties are broken by smallest item id. Only the nearest spatial buckets are
    searched, so a list is truncated where an unsearched bucket could contain an equally close item. A list ends with
    the sentinel index -1 if it is known to include every available item within ``max_distance``.
    """
    active_idx = np.flatnonzero(
        (items["opens"] <= request_indices[-1]) & (items["closes"] > request_indices[0])
    )
    if not len(active_idx):
        return dict.fromkeys(request_indices.tolist(), [(-1, math.inf)])
    buckets = active_idx[_build_spatial_buckets(items["lon"][active_idx])]
    lat = requests["lat"][request_indices]
    lon = requests["lon"][request_indices]
    bucket_bounds = [
        agg(items[axis][buckets], 1)
        for axis in ("lat", "lon")
        for agg in (np.min, np.max)
    ]
    bucket_distances = metric.to_box(lat[:, None], lon[:, None], *bucket_bounds)
    nearest_buckets = np.argpartition(
        bucket_distances, min(_BUCKETS_PER_REQUEST, len(buckets) - 1)
    )[:, : _BUCKETS_PER_REQUEST + 1]
    searched_buckets = nearest_buckets[:, :_BUCKETS_PER_REQUEST]
    unsearched_bound = np.take_along_axis(
        bucket_distances, nearest_buckets[:, _BUCKETS_PER_REQUEST:], 1
    ).min(1, initial=np.inf)

    request_idx = request_indices[:, None, None]
    is_padding = np.diff(buckets, prepend=-1) == 0
    opens = items["opens"][buckets]
    closes = np.where(is_padding, 0, items["closes"][buckets])
    is_available = (
        (opens[searched_buckets] <= request_idx)
        & (closes[searched_buckets] > request_idx)
    ).reshape(len(request_indices), -1)
    pair_idx = np.flatnonzero(is_available)
    row_idx = pair_idx // is_available.shape[1]
    item_idx = buckets[searched_buckets].ravel()[pair_idx]
    distance = metric.between(
        lat[row_idx], lon[row_idx], items["lat"][item_idx], items["lon"][item_idx]
    )

    dense_distances = np.full(is_available.size, np.inf)
    max_rank = min(_MAX_CANDIDATES, is_available.shape[1]) - 1
    dense_distances[pair_idx] = distance
    radius = np.minimum(
        np.partition(dense_distances.reshape(is_available.shape), max_rank)[
            :, max_rank
        ],
        max_distance,
    )
    selected = np.flatnonzero(
        distance <= np.minimum(radius, np.nextafter(unsearched_bound, -1))[row_idx]
    )
    selected = selected[
        np.lexsort(
            (
                items["item_id"][item_idx[selected]],
                distance[selected],
                row_idx[selected],
            )
        )
    ]
    selected = selected[
        np.arange(len(selected)) - row_idx[selected].searchsorted(row_idx[selected])
        <= max_rank
    ]

    candidates = list(zip(item_idx[selected].tolist(), distance[selected].tolist()))
    offsets = row_idx[selected].searchsorted(np.arange(len(request_indices) + 1))
    complete_mask = (np.diff(offsets) <= max_rank) & (max_distance < unsearched_bound)
    request_ranges = zip(
        request_indices.tolist(), pairwise(offsets.tolist()), complete_mask.tolist()
    )
    return {
        request_idx: candidates[slice(*bounds)] + [(-1, math.inf)] * is_complete
        for request_idx, bounds, is_complete in request_ranges
    }


def _build_spatial_buckets(lon: np.ndarray) -> np.ndarray:
    """Bucket latitude-sorted items by latitude band and then by longitude.

    Returns a matrix of item indices with one row per bucket, padded by repeating the last index.
    """
    bucket_size = max(
        _MIN_BUCKET_SIZE, math.isqrt(2 * len(lon) // _BUCKETS_PER_REQUEST)
    )
    band_size = bucket_size * math.ceil(math.sqrt(len(lon) / bucket_size))
    lat_bands = np.minimum(
        np.arange(math.ceil(len(lon) / band_size) * band_size), len(lon) - 1
    ).reshape(-1, band_size)
    buckets = np.take_along_axis(
        lat_bands, np.argsort(lon[lat_bands], kind="stable"), 1
    ).ravel()
    buckets = buckets[np.diff(buckets, prepend=-1) != 0]
    return np.pad(buckets, (0, -len(buckets) % bucket_size), "edge").reshape(
        -1, bucket_size
    )
