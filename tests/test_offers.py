"""Tests for group travel, group bike offers and optimal batch matching."""

import random
from datetime import timedelta

import numpy as np
import pytest

from pedalgrid.plans import offers, rooms, timeline
from pedalgrid.plans.fleet import idle_bikes
from pedalgrid.plans.fleet_sql import IDLE_BIKES
from pedalgrid.plans.rooms_sql import ROOMS
from pedalgrid.sources import tables
from tests import loops
from tests.support import Dataset, assert_rows_equal, at, make_df, collect_rows


def _expected_trips(data) -> list[dict]:
    joins = loops.group_by(
        data.sql(f"WITH {ROOMS} FROM joins"), lambda row: row["room_id"]
    )
    logins = loops.group_by(
        data.sql(f"WITH {ROOMS} FROM logins ORDER BY place"), lambda row: row["user_id"]
    )
    events = data.sql(
        f"WITH {ROOMS} FROM led UNION ALL FROM room_rows WHERE kind = 'event' AND room_id = ''"
    )
    trips = []
    for event in events:
        payload, ts = loops.parse_json(event["payload"]), event["ts"]
        destination = loops.pair(payload)
        if (
            event["event_type"] != "travel"
            or not loops.is_valid_coordinate(*destination)
            or {*map(type, payload[:2])} != {loops.RawJsonNumber}
        ):
            continue
        active_joins = (
            j
            for j in joins[event["room_id"]]
            if j["ts"] <= ts and (j["left_ts"] is None or j["left_ts"] > ts)
        )
        for user_id in {event["user_id"], *(join["user_id"] for join in active_joins)}:
            origins = [
                (None, None),
                *(
                    (row["login_lat"], row["login_lon"])
                    for row in logins[user_id]
                    if row["ts"] <= ts
                ),
            ]
            endpoints = dict(
                zip(
                    ["from_lat", "from_lon", "to_lat", "to_lon"],
                    [*origins[-1], *destination],
                )
            )
            trips.append(event | endpoints | {"user_id": user_id})
    return trips


def _get_travellers(data) -> list[dict]:
    trips_with_origin = (
        row for row in _expected_trips(data) if row["from_lat"] is not None
    )
    return [
        row | {"lat": row["from_lat"], "lon": row["from_lon"]}
        for row in trips_with_origin
    ]


def _expected_offers(data, travellers) -> list[dict]:
    travellers_by_ts = loops.group_by(travellers, lambda row: row["ts"])
    expected = []
    for ts, fleet in loops.replay_fleet_states(data, travellers_by_ts):
        for party in loops.group_by(
            travellers_by_ts[ts], lambda row: row["seq"]
        ).values():
            free_snapshot = fleet.free.copy()
            for row in sorted(party, key=lambda row: row["user_id"]):
                expected.append(row | (fleet.take_nearest(row) or loops.NO_BIKE_RESULT))
            fleet.free = free_snapshot
    return expected


def test_group_travel(data):
    assert_rows_equal(data.run(rooms.group_travel), _expected_trips(data))


def test_each_traveller_gets_nearest_available_bike(data):
    assert_rows_equal(
        data.run(offers.group_bike_offers),
        _expected_offers(data, _get_travellers(data)),
    )


def test_offers_are_independent_of_party_size_threshold(data):
    travellers = _get_travellers(data)
    travellers_df = make_df(
        data.spark,
        travellers,
        "seq bigint, ts timestamp_ntz, user_id string, lat double, lon double",
    )
    intervals_df = timeline.build_free_intervals(timeline.read(data.spark, data.folder))
    assert_rows_equal(
        collect_rows(
            offers.assign_party_offers(travellers_df, intervals_df, small_party=2)
        ),
        _expected_offers(data, travellers),
    )


def _assert_min_total_walk(data, result):
    result_by_seq = {row["seq"]: row for row in result}
    requests = loops.get_valid_rows(data, "bike_requests", "user_id")
    assert len(result_by_seq) == len(result) == len(requests)
    requests_by_cutoff = loops.group_by(
        requests,
        lambda row: loops.EPOCH
        + timedelta(seconds=5 * loops.batch_of(row["ts"]), microseconds=-1),
    )
    for cutoff, fleet in loops.replay_fleet_states(data, requests_by_cutoff):
        for region, region_requests in loops.group_by(
            requests_by_cutoff[cutoff], loops.region_of
        ).items():
            cost = np.array(
                [fleet.distances(row, by_region=True) for row in region_requests]
            )
            assignments = [result_by_seq[row["seq"]] for row in region_requests]
            matches = {
                a["bike_id"]: (request_idx, a["distance"])
                for request_idx, a in enumerate(assignments)
            }
            matches.pop(None, None)
            is_free = np.isfinite(cost[0])
            assert {(a["region_lat"], a["region_lon"]) for a in assignments} == {region}
            assert (
                len(matches)
                == sum(a["bike_id"] is not None for a in assignments)
                == min(len(region_requests), is_free.sum())
            )
            for bike_id, (request_idx, distance) in matches.items():
                assert distance == pytest.approx(
                    cost[request_idx, fleet.ids.index(bike_id)]
                )
            assert (
                sum(distance for _, distance in matches.values())
                <= 1.01 * loops.min_assignment_cost(cost[:, is_free]) + 1e-12
            )


def test_optimal_batches(data):
    _assert_min_total_walk(data, data.run(offers.match_optimal_batches))


def test_optimal_batches_with_partitioning_and_few_candidates(data):
    intervals_df = timeline.build_free_intervals(timeline.read(data.spark, data.folder))
    requests_df = tables.requests(data.spark, data.folder)
    _assert_min_total_walk(
        data,
        collect_rows(
            offers.match_min_total_distance(requests_df, intervals_df, spare=1)
        ),
    )


def test_single_dense_hotspot(spark, tmp_path):
    rng = random.Random(0)

    def make_hotspot_row(seq: int, second: float) -> dict:
        lat_offset, lon_offset = (rng.gauss(0, 0.003) * (seq % 3 > 0) for _ in range(2))
        return {
            "seq": seq,
            "ts": at(second),
            "bike_id": seq,
            "user_id": "kim",
            "lat": 44.5 + lat_offset,
            "lon": 0.5 + lon_offset,
        }

    bikes = [
        make_hotspot_row(seq, rng.choice([0, 0, 50, 200_000])) for seq in range(240)
    ]
    simultaneous_requests = [make_hotspot_row(seq, 100) for seq in range(90)]
    data = Dataset.build(
        spark,
        tmp_path / "crowd",
        bike_locations=bikes,
        bike_requests=simultaneous_requests,
    )
    _assert_min_total_walk(data, data.run(offers.match_optimal_batches))
    high_volume_requests = [
        make_hotspot_row(seq, rng.randrange(100)) for seq in range(30_000)
    ]
    data = Dataset.build(
        spark,
        tmp_path / "throng",
        bike_locations=bikes,
        bike_requests=high_volume_requests,
    )
    assert_rows_equal(data.run(idle_bikes), data.sql(IDLE_BIKES))
