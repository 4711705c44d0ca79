"""Tests for matching in a dense synthetic town where bike availability changes over time."""

import numpy as np
import pytest

from pedalgrid.operators import assignment
from pedalgrid.operators.assignment import AssignmentRule, SizeLimits, assign
from pedalgrid.sources.folders import materialize


def _make_town_inputs(spark):
    """Build requests clustered in the town centre and 300 bikes that report a new location every ten ticks."""
    lat, lon = (f"pmod(xxhash64(id, '{axis}'), 1000) / 1e5" for axis in ("lat", "lon"))
    interval_exprs = (
        "id % 300 AS item_id",
        "id div 300 * 10 + id % 10 AS since",
        "since + 10 AS until",
    )
    items_df = spark.range(12_000).selectExpr(
        "'all' AS zone", f"{lat} AS lat", f"{lon} AS lon", *interval_exprs
    )
    request_exprs = "'all' AS market", "id AS turn", "id div 10 AS tick"
    central_coord_exprs = f"{lon} / 2 + 0.0025D AS lat", f"{lat} / 2 + 0.0025D AS lon"
    return materialize(
        spark.range(4_000).selectExpr(
            "'all' AS zone", *central_coord_exprs, *request_exprs
        )
    ), materialize(items_df)


def _match_sequentially(requests_df, items_df, rule: AssignmentRule) -> dict[int, int]:
    intervals = {
        name: values.to_numpy() for name, values in items_df.toPandas().items()
    }
    is_free = np.ones(len(intervals["lat"]), bool)
    matches = {}
    for request in requests_df.orderBy("turn").collect():
        distance = rule.metric.between(
            request.lat, request.lon, intervals["lat"], intervals["lon"]
        )
        in_window = (intervals["since"] <= request.tick + rule.patience) & (
            intervals["until"] > request.tick
        )
        if len(
            candidates := np.flatnonzero(is_free & in_window & (distance <= rule.reach))
        ):
            available_at = np.maximum(intervals["since"][candidates], request.tick)
            best_idx = candidates[
                np.lexsort(
                    (
                        intervals["item_id"][candidates],
                        distance[candidates],
                        available_at,
                    )
                )[0]
            ]
            is_free[best_idx], matches[request.turn] = (
                False,
                intervals["item_id"][best_idx],
            )
    return matches


@pytest.mark.parametrize(
    "rule", [AssignmentRule(), AssignmentRule(reach=0.001, patience=3)]
)
def test_dense_town_is_partitioned_by_time_with_bounded_bike_replication(
    spark, as_micro_batches, monkeypatch, rule
):
    pools = []
    original_per_group_pair = assignment.per_group_pair
    monkeypatch.setattr(
        assignment,
        "per_group_pair",
        lambda *args: pools.append(args[1]) or original_per_group_pair(*args),
    )
    requests_df, items_df = _make_town_inputs(spark)
    result_df = assign(
        requests_df, items_df, rule, SizeLimits(tile=3_000, block=1_000, pool=10_000)
    )
    assert dict(result_df.select("turn", "item_id").collect()) == _match_sequentially(
        requests_df, items_df, rule
    )
    assert pools[0].count() <= 1.2 * items_df.count()
    assert sum(pool.count() for pool in pools) <= 3 * items_df.count()
