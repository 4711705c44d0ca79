"""Test every batch and streaming matcher variant against a sequential reference implementation."""

import json
from collections import Counter

import numpy as np
import pytest

from pedalgrid.operators.assignment import SizeLimits
from pedalgrid.plans import inventory, matching
from pedalgrid.sources import files, tables
from pedalgrid.sources.topics import BROKER_ORDER, FolderTopics
from pedalgrid.streaming import matching as live
from tests import loops
from tests.support import Dataset, assert_rows_equal, at, collect_rows


def _get_valid_logs(data):
    return loops.get_valid_rows(
        data, "bike_locations", "bike_id"
    ), loops.get_valid_rows(data, "bike_requests", "user_id")


def _match_records(data, records, order):
    saved_bikes = loops.get_saved_inventory(data).values()
    return loops.match(
        loops.filter_valid_records(records, "location"),
        loops.filter_valid_records(records, "request"),
        order,
        saved_bikes,
    )


def _assert_published(payloads, match_results):
    published_counts = Counter(
        (m["user_id"], int(m["bike_id"]), *m["bike_coordinate"])
        for m in map(json.loads, payloads)
    )
    matched = (row for row in match_results if row["status"] == "matched")
    assert published_counts == Counter(
        (row["user_id"], row["bike_id"], row["bike_lat"], row["bike_lon"])
        for row in matched
    )


def test_worked_example(spark, tmp_path):
    def make_location(seq, second, bike_id, lat):
        return {
            "seq": seq,
            "ts": at(second),
            "bike_id": bike_id,
            "lat": lat,
            "lon": 2.0,
        }

    # Bikes 8 and 3 share a location. Bike 3 reports after the first request but in the same batch, and is returned later.
    locations = [
        make_location(1, 0, 8, 1.0),
        make_location(2, 4, 3, 1.0),
        make_location(3, 1, 5, 3.0),
        make_location(4, 20, 3, 9.0),
    ]
    rider = {"user_id": "kim", "lat": 1.5, "lon": 2.0}
    requests = [
        rider | {"seq": seq, "ts": at(second)}
        for seq, second in enumerate([2, 3, 6, 7, 21])
    ]
    result = Dataset.build(
        spark, tmp_path, bike_locations=locations, bike_requests=requests
    ).run(matching.match_replay)
    assignments = [
        (row["bike_id"], row["distance"])
        for row in sorted(result, key=lambda row: row["seq"])
    ]
    assert assignments == [(3, 0.5), (8, 0.5), (5, 1.5), (None, None), (3, 7.5)]


def test_replay_results_and_final_inventory(data, tmp_path):
    match_results, fleet = loops.match(*_get_valid_logs(data))
    assert_rows_equal(
        data.run(matching.match_replay, output=str(tmp_path)), match_results
    )
    final_inventory = collect_rows(data.spark.read.parquet(f"{tmp_path}/inventory"))
    assert_rows_equal(
        final_inventory, [bike for bike in fleet.bikes() if bike["is_free"]]
    )


def test_single_batch(data):
    assert_rows_equal(
        data.run(matching.match_single_batch),
        loops.match(*_get_valid_logs(data), tick=lambda ts: 0)[0],
    )


def test_clears_backlog_in_stages_with_small_blocks(data, plain_plans):
    bikes_df = inventory.get_latest_positions(
        tables.read(data.spark, data.folder, "bike_locations")
    )
    limits = SizeLimits(block=bikes_df.count() // 3 + 1)
    result_df = matching.clear_backlog(
        bikes_df, tables.requests(data.spark, data.folder), limits
    )
    assert_rows_equal(
        collect_rows(result_df.select("seq", *matching.ANSWER_COLUMNS)),
        loops.match(*_get_valid_logs(data), tick=lambda ts: 0)[0],
    )


def test_replay_by_region(data):
    match_results, _ = loops.match(*_get_valid_logs(data), by_region=True)
    expected = [
        row | dict(zip(["region_lat", "region_lon"], loops.region_of(row)))
        for row in match_results
    ]
    assert_rows_equal(data.run(matching.match_replay_regions), expected)


def test_walk_limit(data):
    match_results, _ = loops.match(
        *_get_valid_logs(data), measure=loops.metres, reach=500
    )
    assert_rows_equal(
        data.run(matching.match_walk_limit),
        [row | {"distance_m": row["distance"]} for row in match_results],
    )


def test_matching_with_waiting(data):
    assert_rows_equal(
        data.run(matching.match_with_waiting),
        loops.match(*_get_valid_logs(data), patience=60, reach=0.01)[0],
    )


def test_approximate_replay_assigns_free_bikes_within_distance_tolerance(data):
    locations, requests = _get_valid_logs(data)
    results_by_seq = {row["seq"]: row for row in data.run(matching.match_replay_approx)}
    assert len(results_by_seq) == len(requests)
    fleet = loops.FleetState(row["bike_id"] for row in locations)
    for row in sorted(
        locations + requests,
        key=lambda row: (
            loops.batch_of(row["ts"]),
            "bike_id" not in row,
            row["ts"],
            row["seq"],
        ),
    ):
        if "bike_id" in row:
            fleet.put(row)
        elif not fleet.free.any():
            assert results_by_seq[row["seq"]]["bike_id"] is None
        else:
            distances = fleet.distances(row)
            index = fleet.ids.index(results_by_seq[row["seq"]]["bike_id"])
            assert results_by_seq[row["seq"]]["distance"] == pytest.approx(
                distances[index]
            )
            assert distances[index] <= 1.25 * np.min(distances) + 0.0005
            fleet.free[index] = False


def test_matching_from_files(data, tmp_path):
    match_results, fleet = _match_records(
        data, loops.decode_feed_records(data), ("ts", "file_id")
    )
    assert_rows_equal(
        data.run(matching.feed_file_matching, output=str(tmp_path)), match_results
    )
    _assert_published(
        (
            row["value"]
            for row in collect_rows(data.spark.read.text(f"{tmp_path}/matches"))
        ),
        match_results,
    )
    inventory_df = files.read_inventory(data.spark, f"{tmp_path}/inventory")
    assert_rows_equal(
        collect_rows(inventory_df.select("bike_id", "lat", "lon")),
        [bike for bike in fleet.bikes() if bike["is_free"]],
    )


def test_service_publishes_each_match_once(data, tmp_path):
    records = loops.decode_topic_records(data)
    match_results, _ = _match_records(data, records, BROKER_ORDER)
    assert_rows_equal(
        data.run(live.matching_service, output=str(tmp_path)), match_results
    )
    published = collect_rows(
        FolderTopics(data.spark, f"{tmp_path}/topics").read("bike-requested")
    )
    _assert_published((row["payload"] for row in published), match_results)
    quarantined = collect_rows(
        live.MatchingService(data.spark, str(tmp_path)).quarantine.read()
    )
    assert_rows_equal(
        quarantined,
        [row for row in records if row["reason"] and row["record"] != "match"],
    )


def test_recovery_matches_uninterrupted_run(data, tmp_path, plain_plans):
    match_results, fleet = _match_records(
        data, loops.decode_topic_records(data), BROKER_ORDER
    )
    match_counts = Counter(row["bike_id"] for row in match_results)
    expected = [
        bike | {"times_matched": match_counts[bike["bike_id"]]}
        for bike in fleet.bikes()
    ]
    assert_rows_equal(data.run(live.matching_recovery, output=str(tmp_path)), expected)
    published = collect_rows(
        FolderTopics(data.spark, f"{tmp_path}/topics").read("bike-requested")
    )
    _assert_published((row["payload"] for row in published), match_results)


def test_immediate_stream(data, plain_plans):
    assert_rows_equal(
        data.run(live.match_immediate_stream),
        loops.match(*_get_valid_logs(data), tick=lambda ts: ts, by_region=True)[0],
    )


def test_late_messages_are_processed_in_arrival_batch(data, tmp_path, plain_plans):
    arrivals_desc = sorted(
        data.table("topic_arrivals"),
        key=lambda row: (row["arrived_ts"], row["delivery_no"]),
    )[::-1]
    records = [
        row
        | loops.decode(
            loops.parse_json(row["payload"]), loops.RECORD_TYPE_BY_TOPIC[row["topic"]]
        )
        | {
            "ts": row["arrived_ts"],
            "late": loops.batch_of(row["ts"]) < loops.batch_of(row["arrived_ts"]),
        }
        for row in loops.once(arrivals_desc, "topic", "partition_no", "offset_no")
        if row["topic"] in loops.RECORD_TYPE_BY_TOPIC
    ]
    match_results, _ = _match_records(data, records, ("ts", "delivery_no"))
    assert_rows_equal(
        data.run(live.matching_late_messages, output=str(tmp_path)), match_results
    )
    published = collect_rows(
        FolderTopics(data.spark, f"{tmp_path}/topics").read("bike-requested")
    )
    _assert_published((row["payload"] for row in published), match_results)
