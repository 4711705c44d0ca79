"""Compare the pruned nearest-neighbour search within a tile against a brute-force search."""

import numpy as np
import pytest

from pedalgrid.operators import nearest
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES


def _generate_positions(rng: np.random.Generator, count: int) -> dict[str, np.ndarray]:
    """Generate positions on a coarse grid to force distance ties; a third coincide and a few are outliers."""
    scale = rng.choice([0, 1, 50], count, p=[0.33, 0.66, 0.01])
    return {axis: (rng.normal(size=count) * scale).round(1) for axis in ("lat", "lon")}


@pytest.mark.parametrize("ticks", [1, 40])
@pytest.mark.parametrize("reach", [np.inf, 0.1])
@pytest.mark.parametrize("most", [1, 200])
def test_pruned_search_matches_brute_force(ticks, reach, most):
    rng = np.random.default_rng(1)
    num_probes = 700
    num_items = 2_000
    since = rng.integers(ticks, size=num_items)
    until = since + rng.integers(1, 30, num_items)
    items = _generate_positions(rng, num_items) | {
        "item_id": rng.permutation(num_items),
        "since": since,
        "until": until,
    }
    probes = _generate_positions(rng, num_probes) | {
        "probe_id": np.arange(num_probes),
        "tick": rng.integers(ticks, size=num_probes),
    }
    probes |= {
        "wanted": rng.integers(1, most + 1, num_probes),
        "reach": np.full(num_probes, reach),
    }

    result = nearest._nearest_in_tile(probes, items)
    for probe_id, tick in enumerate(probes["tick"]):
        distance = EUCLIDEAN_DEGREES.between(
            probes["lat"][probe_id], probes["lon"][probe_id], items["lat"], items["lon"]
        )
        order = np.lexsort((items["item_id"], distance))
        top_k = order[((since <= tick) & (tick < until) & (distance <= reach))[order]][
            : probes["wanted"][probe_id]
        ]
        assert (
            result["item_id"][result["probe_id"] == probe_id].tolist()
            == items["item_id"][top_k].tolist()
        )
