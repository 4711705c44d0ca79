"""Test that sketches, stationary distributions and optimization results stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from pedalgrid.models import hubs, rebalancing
from pedalgrid.plans import audits, rides, supply
from pedalgrid.plans.rides_sql import RIDE_FLOWS, RIDES
from pedalgrid.plans.timeline_sql import CELL, REQUESTS, TIMELINE
from tests import loops
from tests.support import Dataset, at


def test_distinct_riders(data):
    exact_counts = data.sql(
        f"""WITH {REQUESTS} SELECT floor(lat)::INT AS a, floor(lon)::INT AS b, ts::DATE AS d, count(*) AS requests,
        count(DISTINCT user_id) AS riders FROM requests GROUP BY GROUPING SETS ((a, b, d), (a, b), (d), ())
        HAVING count(*) > 0"""
    )
    result = data.run(supply.distinct_riders_approx)
    estimates = {
        (row["region_lat"], row["region_lon"], row["request_date"]): row
        for row in result
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["a"], expected["b"], expected["d"]]
        assert (
            row["grain"]
            == [["region_day", "region"], ["day", "all"]][expected["a"] is None][
                expected["d"] is None
            ]
        )
        assert row["requests"] == expected["requests"]
        assert row["riders"] >= 1 and abs(row["riders"] - expected["riders"]) <= max(
            2, 0.05 * expected["riders"]
        )


def test_ride_quantiles(data):
    completed_rides = data.sql(
        f"FROM ({RIDES}) WHERE outcome = 'returned' ORDER BY duration_s"
    )
    groups = loops.group_by(
        completed_rides,
        lambda ride: (
            math.floor(ride["start_lat"]),
            math.floor(ride["start_lon"]),
            ride["start_ts"].hour,
        ),
    )
    result = data.run(rides.ride_quantiles_approx)
    assert len(result) == len(groups)
    for row in result:
        durations = [
            ride["duration_s"]
            for ride in groups[row["region_lat"], row["region_lon"], row["hour_of_day"]]
        ]
        count = len(durations)
        assert row["rides"] == count
        for column, quantile in [("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)]:
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert durations[min_rank - 1] <= row[column] <= durations[max_rank - 1]


def test_detects_heavy_hitter_bikes(data):
    report_counts = Counter(
        (r["ts"].date(), r["bike_id"])
        for r in data.table("bike_locations")
        if r["bike_id"] is not None
    )
    daily_totals = Counter(day for day, _ in report_counts.elements())
    heavy_hitters = {
        (row["report_date"], row["bike_id"]): row
        for row in data.run(audits.chatty_bikes_approx)
    }
    assert heavy_hitters.keys() >= {
        key
        for key, count in report_counts.items()
        if count > 0.02 * daily_totals[key[0]]
    }
    for (day, bike_id), row in heavy_hitters.items():
        assert row["day_rows"] == daily_totals[day] <= 100 * report_counts[day, bike_id]
        assert (
            abs(row["reports"] - report_counts[day, bike_id])
            <= 0.005 * daily_totals[day]
        )


def test_drift_shares_match_stationary_distribution(data):
    result = data.run(rides.bike_drift_rank)
    cell_index = {(row["cell_lat"], row["cell_lon"]): i for i, row in enumerate(result)}
    counts = np.zeros((len(result), len(result)))
    for flow in data.sql(RIDE_FLOWS):
        start, end = (
            cell_index[flow[f"{side}_cell_lat"], flow[f"{side}_cell_lon"]]
            for side in ("from", "to")
        )
        counts[start, end] = flow["rides"]
    transition_matrix = 0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / max(
        len(result), 1
    )
    assert [row["share"] for row in result] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 256).diagonal(), rel=1e-3
    )
    assert [(row["rides_out"], row["rides_in"]) for row in result] == list(
        zip(counts.sum(axis=1), counts.sum(axis=0))
    )


@pytest.mark.parametrize("gap", [0.0, rebalancing.OPTIMALITY_GAP])
def test_rebalancing_meets_targets_with_minimum_distance(data, gap):
    def count_by_cell(source):
        rows = data.sql(f"WITH {TIMELINE}, {REQUESTS} SELECT {CELL} FROM {source}")
        return Counter((row["cell_lat"], row["cell_lon"]) for row in rows)

    def get_region(cell):
        return cell[0] // 100, cell[1] // 100

    bikes = count_by_cell("timeline WHERE after IS NULL AND NOT notice")
    demand = count_by_cell("requests")
    moves = [
        tuple(row.values()) for row in data.run(rebalancing.rebalancing_plan, gap=gap)
    ]
    assert all(
        move[4] > 0 and get_region(move[:2]) == get_region(move[2:4]) for move in moves
    )
    for region, cells in loops.group_by(sorted(bikes | demand), get_region).items():
        fleet_size, total_demand = sum(bikes[cell] for cell in cells), sum(
            demand[cell] for cell in cells
        )
        region_moves = [
            move for move in moves if get_region(move) == region for _ in range(move[4])
        ]
        if not total_demand:
            assert not region_moves
            continue
        target = Counter(
            {cell: fleet_size * demand[cell] // total_demand for cell in cells}
        )
        target.update(
            sorted(cells, key=lambda cell: -(fleet_size * demand[cell] % total_demand))[
                : fleet_size - target.total()
            ]
        )
        stock = Counter({cell: bikes[cell] for cell in cells})
        assert Counter(move[:2] for move in region_moves) == stock - target
        assert Counter(move[2:4] for move in region_moves) == target - stock
        if region_moves:
            cost_matrix = np.array(
                [
                    [math.dist(a, b) for a in (stock - target).elements()]
                    for b in (target - stock).elements()
                ]
            )
            total_distance = sum(
                math.dist(move[:2], move[2:4]) for move in region_moves
            )
            assert total_distance == pytest.approx(
                loops.min_assignment_cost(cost_matrix), rel=gap or None
            )


def _assert_hubs_converged(data):
    requests_by_region = loops.group_by(
        loops.get_valid_rows(data, "bike_requests", "user_id"), loops.region_of
    )
    hubs_by_region = loops.group_by(
        data.run(hubs.parking_hubs), lambda row: (row["region_lat"], row["region_lon"])
    )
    assert hubs_by_region.keys() == requests_by_region.keys()
    for region, requests in requests_by_region.items():
        region_hubs = sorted(
            hubs_by_region[region], key=lambda hub: (hub["hub_lat"], hub["hub_lon"])
        )
        points = np.array([[row["lat"], row["lon"]] for row in requests])
        centroids = np.array([[hub["hub_lat"], hub["hub_lon"]] for hub in region_hubs])
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert [hub["hub_no"] for hub in region_hubs] == list(
            range(1, min(8, len(np.unique(points + 0.0, axis=0))) + 1)
        )
        for i, hub in enumerate(region_hubs):
            in_cluster = squared_distances.argmin(axis=1) == i
            assert hub["requests"] == in_cluster.sum() > 0
            assert hub["cost"] == pytest.approx(squared_distances[in_cluster, i].sum())
            assert math.dist(points[in_cluster].mean(axis=0), centroids[i]) <= 0.001
        assert (
            len(region_hubs) < 8
            or squared_distances.min(axis=1).sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )


def test_parking_hubs(data):
    _assert_hubs_converged(data)


def test_parking_hubs_with_tightly_clustered_requests(spark, tmp_path):
    points = [
        (44.5001 + row * 1e-6, 1.5001 + column * 1e-6)
        for row in range(12)
        for column in range(12)
    ]
    requests = [
        {"seq": n, "ts": at(n), "user_id": "kim", "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    _assert_hubs_converged(Dataset.build(spark, tmp_path, bike_requests=requests))
