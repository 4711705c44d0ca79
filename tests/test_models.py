"""Test that models beat simple baselines on holdout days and return valid predictions on edge-case data."""

import math
from collections import Counter
from datetime import datetime, time, timedelta
from statistics import mean, median

from pedalgrid.models import demand, pickup, trackers, trips
from pedalgrid.plans.rides_sql import RIDES
from pedalgrid.plans.timeline_sql import TIMELINE
from tests import loops
from tests.support import Dataset, assert_rows_equal, at

_END_TS_SQL = f"(WITH {TIMELINE} FROM the_end)"
_CUTOFF_DATE_SQL = f"({_END_TS_SQL}::DATE - 6)"


def _split_train_test_rides(data):
    returned_sql = f"FROM ({RIDES}) WHERE outcome = 'returned'"
    return data.sql(f"{returned_sql} AND end_ts < {_CUTOFF_DATE_SQL}"), data.sql(
        f"{returned_sql} AND start_ts >= {_CUTOFF_DATE_SQL}"
    )


def _get_return_labels(data, time_filter):
    return data.sql(
        f"""WITH {TIMELINE} SELECT seq, EXISTS (
            FROM bike_rows WHERE notice AND bike_id = r.bike_id AND ts BETWEEN r.ts AND r.ts + INTERVAL 6 HOUR
        ) AS taken FROM bike_rows r WHERE NOT notice AND user_id IS NOT NULL AND bike_id <> 0 AND {time_filter}"""
    )


def _get_end_cell(ride):
    return math.floor(ride["end_lat"] * 100), math.floor(ride["end_lon"] * 100)


def _drop_column(rows, column):
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def test_predictions_cover_exactly_the_holdout_rows(data):
    _, test_rides = _split_train_test_rides(data)
    durations = data.run(trips.ride_duration_model)
    assert_rows_equal(_drop_column(durations, "predicted_s"), test_rides)
    assert all(0 <= row["predicted_s"] < math.inf for row in durations)

    rides_with_cells = [
        ride | dict(zip(["end_cell_lat", "end_cell_lon"], _get_end_cell(ride)))
        for ride in test_rides
    ]
    assert_rows_equal(
        _drop_column(data.run(trips.ride_destination_model), "guesses"),
        rides_with_cells,
    )

    pickups = data.run(pickup.bike_pickup_model)
    assert_rows_equal(
        _drop_column(pickups, "probability"),
        _get_return_labels(
            data, f"ts BETWEEN {_CUTOFF_DATE_SQL} AND {_END_TS_SQL} - INTERVAL 6 HOUR"
        ),
    )
    assert all(0 <= row["probability"] <= 1 for row in pickups)
    assert all(
        0 <= row["forecast"] < math.inf for row in data.run(demand.demand_forecast)
    )

    scores = sorted(
        data.run(trackers.tracker_fault_scores),
        key=lambda row: (-row["score"], row["bike_id"]),
    )
    assert [row["repair_rank"] for row in scores] == list(range(1, len(scores) + 1))


def test_demand_forecast_beats_constant_rate_baseline(month):
    requests = loops.get_valid_rows(month, "bike_requests", "user_id")
    first_day, last_day = (
        datetime.combine(agg(row["ts"] for row in requests), time())
        for agg in (min, max)
    )
    cutoff = last_day - timedelta(days=6)
    train_counts = Counter(
        loops.region_of(row) for row in requests if row["ts"] < cutoff
    )
    actual = Counter(
        (*loops.region_of(row), row["ts"].replace(minute=0, second=0, microsecond=0))
        for row in requests
    )
    result = month.run(demand.demand_forecast)
    expected_keys = {
        (*region, cutoff + timedelta(hours=hour))
        for region in train_counts
        for hour in range(168)
    }
    assert sorted(tuple(row.values())[:4] for row in result) == sorted(
        (*key, actual[key]) for key in expected_keys
    )
    baseline = [
        train_counts[row["region_lat"], row["region_lon"]]
        / ((cutoff - first_day) / timedelta(hours=1))
        for row in result
    ]
    error = sum(abs(row["forecast"] - row["actual"]) for row in result)
    assert error <= 0.9 * sum(
        abs(rate - row["actual"]) for rate, row in zip(baseline, result)
    )
    assert abs(sum(row["forecast"] for row in result) / sum(baseline) - 1) <= 0.25


def test_duration_model_beats_median_baseline(month):
    baseline = median(ride["duration_s"] for ride in _split_train_test_rides(month)[0])
    result = month.run(trips.ride_duration_model)
    error = median(abs(row["predicted_s"] - row["duration_s"]) for row in result)
    assert error <= 0.6 * median(abs(baseline - row["duration_s"]) for row in result)


def test_destination_model_beats_regional_popularity_baseline(month):
    def get_start_region(ride):
        return math.floor(ride["start_lat"]), math.floor(ride["start_lon"])

    train_rides, test_rides = _split_train_test_rides(month)
    top_cells = {
        region: dict(Counter(sorted(map(_get_end_cell, region_rides))).most_common(3))
        for region, region_rides in loops.group_by(
            train_rides, get_start_region
        ).items()
    }
    hits = 0
    for row in month.run(trips.ride_destination_model):
        predicted_cells = row["guesses"].split(",")
        assert len(set(predicted_cells)) == len(predicted_cells) <= 3
        hits += f"{row['end_cell_lat']}:{row['end_cell_lon']}" in predicted_cells
    assert hits >= 1.1 * sum(
        _get_end_cell(ride) in top_cells.get(get_start_region(ride), ())
        for ride in test_rides
    )


def test_pickup_model_beats_base_rate(month):
    base_rate = mean(
        row["taken"] for row in _get_return_labels(month, f"ts < {_CUTOFF_DATE_SQL}")
    )
    result = month.run(pickup.bike_pickup_model)
    brier_score = mean((row["probability"] - row["taken"]) ** 2 for row in result)
    assert brier_score <= 0.97 * mean((base_rate - row["taken"]) ** 2 for row in result)


def test_injected_tracker_faults_rank_first(spark, tmp_path):
    injected_faults = {1: "flooding", 2: "silences", 3: "clock", 4: "position"}
    reports = []
    for bike_id in range(40):
        fault = injected_faults.get(bike_id)
        for minute in range(0, 14_400, 10 if fault == "flooding" else 340 + bike_id):
            if fault == "silences" and 2_000 < minute < 9_000:
                continue
            sent_ts = at(0) if fault == "clock" else at(60 * minute - 1)
            lat = 44.0 + (len(reports) % 2 if fault == "position" else 0)
            report = {
                "ts": at(60 * minute),
                "bike_id": bike_id,
                "lat": lat,
                "lon": 1.0,
                "sent_ts": sent_ts,
            }
            reports.append(report | {"seq": len(reports)})
    scores = Dataset.build(spark, tmp_path, bike_locations=reports).run(
        trackers.tracker_fault_scores
    )
    assert len(scores) == 40
    flagged = [row for row in scores if row["repair_rank"] <= 4 or row["main_fault"]]
    assert {row["bike_id"]: row["main_fault"] for row in flagged} == injected_faults
