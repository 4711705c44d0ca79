"""Task-local k-nearest-neighbour search over tile bounding boxes.

``boxes`` has one row per tile: its bounds ``south``, ``north``, ``west`` and ``east``, the tick range ``earliest`` to
``latest`` in which it has items, and its ``least_id``. ``probes`` have ``lat``, ``lon``, ``tick`` and ``reach``.
"""

import math

import numpy as np

from pedalgrid.operators.grouped import Arrays, take
from pedalgrid.operators.metrics import EuclideanMetric

BOUNDS_COLUMNS = ["south", "north", "west", "east"]
_PAIRS_PER_BATCH = 2**14


def nearest_boxes(
    probes: Arrays,
    boxes: Arrays,
    box_indices: np.ndarray,
    k: int,
    metric: EuclideanMetric,
    max_wait: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each probe's ``k`` nearest boxes in ``box_indices``, breaking ties by lowest id.

    A box is eligible only if it is within ``reach`` and has items within ``max_wait`` ticks; unfilled result slots have
    infinite distance. Probes are bisected into small batches, and the candidate boxes are pruned at each split.
    """
    probes = {name: probes[name] for name in ("lat", "lon", "tick", "reach")}
    box_indices = box_indices[np.argsort(boxes["least_id"][box_indices], kind="stable")]
    boxes = {
        name: boxes[name][box_indices]
        for name in (*BOUNDS_COLUMNS, "earliest", "latest")
    } | {"number": box_indices}
    probe_count = len(probes["tick"])
    nearest_indices = np.zeros((probe_count, k), np.int32)
    nearest_distances = np.full((probe_count, k), np.inf)
    if not probe_count or not len(box_indices):
        return nearest_indices, nearest_distances

    def update_nearest(rows: np.ndarray, candidates: Arrays) -> None:
        batch = take(probes, rows[:, None])
        distances = metric.to_box(
            batch["lat"], batch["lon"], *(candidates[edge] for edge in BOUNDS_COLUMNS)
        )
        is_unavailable = (candidates["earliest"] > batch["tick"] + max_wait) | (
            candidates["latest"] < batch["tick"]
        )
        distances[is_unavailable | (distances > batch["reach"])] = np.inf
        top_k = np.argsort(distances, kind="stable")[:, :k]
        nearest_indices[rows, : top_k.shape[1]] = candidates["number"][top_k]
        nearest_distances[rows, : top_k.shape[1]] = np.take_along_axis(
            distances, top_k, 1
        )

    stack = [(np.arange(probe_count), boxes, np.inf)]
    recheck_rows = []
    while stack:
        rows, candidates, pruned_bound = stack.pop()
        batch = take(probes, rows)
        if len(rows) == 1 or len(rows) * len(candidates["number"]) <= _PAIRS_PER_BATCH:
            update_nearest(rows, candidates)
            recheck_rows.append(
                rows[
                    (pruned_bound < np.inf)
                    & (
                        np.minimum(nearest_distances[rows, -1], batch["reach"])
                        >= pruned_bound
                    )
                ]
            )
            continue
        split_coords = max(batch["lat"], batch["lon"], key=np.ptp)
        for half in np.array_split(np.argsort(split_coords), 2):
            child_candidates, child_bound = _find_candidate_boxes(
                take(batch, half), candidates, k, metric, max_wait
            )
            stack.append((rows[half], child_candidates, min(pruned_bound, child_bound)))
    # These probes' search radius reaches the pruning bound, so a pruned box may be in their top k. Recheck all boxes.
    recheck_rows = np.concatenate(recheck_rows)
    batch_size = math.ceil(_PAIRS_PER_BATCH / len(box_indices))
    for start in range(0, len(recheck_rows), batch_size):
        update_nearest(recheck_rows[start : start + batch_size], boxes)
    return nearest_indices, nearest_distances


def _find_candidate_boxes(
    probes: Arrays, boxes: Arrays, k: int, metric: EuclideanMetric, max_wait: int
) -> tuple[Arrays, float]:
    """Return the probes' likely nearest boxes, and a lower bound on the distance from any probe to a pruned box."""
    first_tick = probes["tick"].min()
    last_tick = probes["tick"].max() + max_wait
    boxes = take(
        boxes, (boxes["earliest"] <= last_tick) & (boxes["latest"] >= first_tick)
    )
    centre = [(probes[axis].min() + probes[axis].max()) / 2 for axis in ("lat", "lon")]
    radius = metric.between(*centre, probes["lat"], probes["lon"]).max() * (1 + 1e-6)
    distances = metric.to_box(*centre, *(boxes[edge] for edge in BOUNDS_COLUMNS)) * (
        1 - 1e-6
    )
    overlap_ticks = (
        np.minimum(boxes["latest"], last_tick)
        - np.maximum(boxes["earliest"], first_tick)
        + 1.0
    )
    by_distance = np.argsort(distances)
    surplus_distances = distances[by_distance][
        np.cumsum(overlap_ticks[by_distance]) > 2 * k * (last_tick - first_tick + 1.0)
    ]
    is_candidate = (
        distances
        <= min(surplus_distances.min(initial=np.inf) + radius, probes["reach"].max())
        + radius
    )
    return (
        take(boxes, is_candidate),
        distances[~is_candidate].min(initial=np.inf) - radius,
    )
