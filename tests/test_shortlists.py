"""Tests for batched bike assignment on a synthetic grid with many distance ties."""

import math

import numpy as np
import pytest

from pedalgrid.operators import assignment
from pedalgrid.operators.assignment import AssignmentRule
from pedalgrid.operators.metrics import GREAT_CIRCLE_METRES


@pytest.mark.parametrize("bikes", [1, 17, 700, 20_000])
@pytest.mark.parametrize(
    "rule",
    [
        AssignmentRule(),
        AssignmentRule(reach=1 / 512),
        AssignmentRule(metric=GREAT_CIRCLE_METRES, reach=500.0),
    ],
)
def test_batched_ranking_matches_per_request_search(monkeypatch, rule, bikes):
    rng = np.random.default_rng(bikes)
    num_requests = 1_500
    pool, requests = (
        {axis: rng.integers(0, 40, size) / 1024 for axis in ("lat", "lon")}
        for size in (bikes, num_requests)
    )
    since = rng.integers(-50, 100, bikes)
    pool |= {
        "site": np.zeros(bikes, int),
        "item_id": rng.permutation(bikes),
        "since": since,
        "until": since + 50,
    }
    pool = assignment._deduplicate_pool(pool)
    requests |= {
        "probe_id": np.arange(num_requests),
        "tick": np.arange(num_requests) // 15,
    }
    requests |= {
        "horizon": np.full(num_requests, math.inf),
        "horizon_id": np.zeros(num_requests),
    }
    choose_calls = []
    original_choose = assignment._choose
    monkeypatch.setattr(
        assignment,
        "_choose",
        lambda *args: choose_calls.append(1) or original_choose(*args),
    )
    assigned_indices, _ = assignment._assign_sequentially(rule, requests, pool)

    is_free = np.ones(bikes, bool)
    for assigned_idx, lat, lon, tick in zip(
        assigned_indices, requests["lat"], requests["lon"], requests["tick"]
    ):
        distance = rule.metric.between(lat, lon, pool["lat"], pool["lon"])
        candidates = np.flatnonzero(
            is_free
            & (pool["since"] <= tick)
            & (pool["until"] > tick)
            & (distance <= rule.reach)
        )
        nearest = candidates[
            distance[candidates] == distance[candidates].min(initial=math.inf)
        ]
        assert assigned_idx == (
            nearest[pool["item_id"][nearest].argmin()] if len(nearest) else -1
        )
        is_free[assigned_idx] &= assigned_idx < 0
    assert bikes < num_requests or len(choose_calls) < num_requests / 10
