"""Test message decoding, publishing and inventory formats against Python's built-in JSON parser."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalgrid.functions import wire
from pedalgrid.plans import inventory, messages
from pedalgrid.sources import files
from pedalgrid.sources.topics import FolderTopics
from pedalgrid.streaming import ingest, views
from tests import loops
from tests.support import assert_rows_equal, make_df, collect_rows


def _count_published_payloads(spark, folder, topic) -> Counter:
    published = collect_rows(FolderTopics(spark, f"{folder}/topics").read(topic))
    assert len(loops.once(published, "partition_no", "offset_no")) == len(published)
    return Counter(row["payload"] for row in published)


@pytest.mark.parametrize(
    ("job", "record"),
    [
        (messages.location_parse, "location"),
        (messages.request_parse, "request"),
        (messages.match_parse, "match"),
    ],
)
def test_each_message_is_either_decoded_or_quarantined(data, job, record, tmp_path):
    records = [
        row for row in loops.decode_topic_records(data) if row["record"] == record
    ]
    expected = [
        row | {"bike_lat": row["lat"], "bike_lon": row["lon"]}
        for row in loops.filter_valid_records(records, record)
    ]
    assert_rows_equal(data.run(job, output=str(tmp_path)), expected)
    assert_rows_equal(
        collect_rows(data.spark.read.parquet(f"{tmp_path}/quarantine")),
        [row for row in records if row["reason"]],
    )


def test_rejected_messages_report_first_validation_error(data):
    assert_rows_equal(
        data.run(messages.message_rejects),
        [row for row in loops.decode_topic_records(data) if row["reason"]],
    )


def test_large_payload_is_fully_parsed(spark):
    # Synthetic payloads: one with a long, heavily escaped note before the fields, and a copy truncated inside the note.
    full_payload = json.dumps(
        {"note": '"\\\n' * 100_000, "id": 7, "latitude": 1.5, "longitude": 2.5}
    )
    df = make_df(
        spark,
        [{"payload": full_payload}, {"payload": full_payload[:-100]}],
        "payload string",
    )
    decoded = collect_rows(
        wire.decode(df, F.lit(wire.LOCATION)).select("bike_id", "lon", "reason")
    )
    assert [tuple(row.values()) for row in decoded] == [
        (7, 2.5, None),
        (None, None, "malformed"),
    ]


def test_negative_zero_is_valid_number_but_invalid_id(spark):
    # Synthetic payloads.
    payloads = [
        '{"id": -0, "coordinate": [1, 2]}',
        r'{"n": -0.5, "id": "a\": -0,", "coordinate": [-0 , 1e-0]}',
    ]
    df = make_df(
        spark, [{"payload": payload} for payload in payloads], "payload string"
    )
    decoded = collect_rows(
        wire.decode(df, F.lit(wire.REQUEST)).select("user_id", "lat", "lon", "reason")
    )
    assert [tuple(row.values()) for row in decoded] == [
        (None, 1, 2, "bad_id"),
        ('a": -0,', 0, 1, None),
    ]


def test_republished_matches_round_trip_exactly(data, tmp_path):
    notices = {
        row["seq"]: row
        for row in loops.get_valid_rows(data, "match_notices", "bike_id")
        if row["user_id"] is not None
    }
    result = data.run(messages.match_messages, output=str(tmp_path))
    assert sorted(row["seq"] for row in result) == sorted(notices)
    for row in result:
        notice, message = notices[row["seq"]], json.loads(
            row["message"], parse_float=Decimal
        )
        assert [float(value) for value in message.pop("bike_coordinate")] == [
            notice["lat"],
            notice["lon"],
        ]
        assert (
            loops.EPOCH + timedelta(microseconds=int(message.pop("timestamp") * 10**6))
            == notice["ts"]
        )
        assert message == {
            "user_id": notice["user_id"],
            "bike_id": str(notice["bike_id"]),
        }
    assert _count_published_payloads(data.spark, tmp_path, "bike-requested") == Counter(
        row["message"] for row in result
    )


def test_feed_records_are_numbered_in_send_order(data):
    file_records = [
        row | {"writer": "file", "seq": None, "source": row["file_id"]}
        for row in loops.decode_feed_records(data)
    ]
    ui_records = [
        row
        | row["decoded"]
        | {"writer": "ui", "file_id": None, "record_no": None, "source": row["seq"]}
        for row in loops.presses(data)
        if row["status"] == "published"
    ]
    expected = []
    for topic, record_type, id_column in [
        ("bikes-locations", "location", "bike_id"),
        ("bike-request", "request", "user_id"),
    ]:
        feed = loops.filter_valid_records(file_records + ui_records, record_type)
        feed.sort(key=lambda row: (row["ts"], row["writer"], row["source"]))
        for feed_no, row in enumerate(feed):
            expected.append(
                row
                | {
                    "topic": topic,
                    "feed_no": feed_no,
                    "send_ts": row["ts"],
                    "record_id": str(row[id_column]),
                }
            )
    assert_rows_equal(data.run(messages.feed_union), expected)


def test_location_files_are_published(data, tmp_path):
    result = data.run(ingest.location_file_ingest, output=str(tmp_path))
    assert _count_published_payloads(
        data.spark, tmp_path, "bikes-locations"
    ) == Counter(row["message"] for row in result)
    for row in result:
        assert json.loads(row.pop("message")) == {
            "id": row["bike_id"],
            "latitude": row["lat"],
            "longitude": row["lon"],
        }
    assert_rows_equal(
        result, loops.filter_valid_records(loops.decode_feed_records(data), "location")
    )


def test_request_file_ingest_is_idempotent(data, tmp_path):
    data.run(ingest.request_file_ingest, output=str(tmp_path))
    result = data.run(ingest.request_file_ingest, output=str(tmp_path))
    assert _count_published_payloads(data.spark, tmp_path, "bike-request") == Counter(
        row["message"] for row in result
    )
    for row in result:
        assert json.loads(row.pop("message")) == {
            "id": row["user_id"],
            "coordinate": [row["lat"], row["lon"]],
        }
    assert_rows_equal(
        result, loops.filter_valid_records(loops.decode_feed_records(data), "request")
    )


def test_gateway_publishes_only_valid_presses(data, tmp_path):
    presses = loops.presses(data)
    assert_rows_equal(data.run(ingest.ui_gateway, output=str(tmp_path)), presses)
    for topic in ("bikes-locations", "bike-request"):
        expected_payloads = Counter(
            row["payload"]
            for row in presses
            if (row["topic"], row["status"]) == (topic, "published")
        )
        assert (
            _count_published_payloads(data.spark, tmp_path, topic) == expected_payloads
        )
    quarantined = collect_rows(
        ingest.UiGateway(data.spark, str(tmp_path)).quarantine.read()
    )
    assert_rows_equal(
        quarantined, [row for row in presses if row["status"] != "published"]
    )


def test_inventory_load_uses_latest_entry_per_bike(data):
    assert_rows_equal(
        data.run(inventory.inventory_load),
        list(loops.get_saved_inventory(data).values()),
    )


def test_inventory_export_round_trips_latest_positions(data, tmp_path):
    reports = sorted(
        loops.get_valid_rows(data, "bike_locations", "bike_id"),
        key=lambda row: (row["ts"], row["seq"]),
    )
    bikes = loops.once(reports, "bike_id")
    bikes_by_region = loops.group_by(bikes, loops.region_of)
    result = data.run(inventory.inventory_export, output=str(tmp_path))
    assert len(result) == len(bikes_by_region)
    for row in result:
        positions = {
            bike["bike_id"]: [bike["lat"], bike["lon"]]
            for bike in bikes_by_region[row["region_lat"], row["region_lon"]]
        }
        assert json.loads(row["body"]) == {
            str(bike_id): position for bike_id, position in positions.items()
        }
        assert (row["bikes"], row["min_bike_id"], row["max_bike_id"]) == (
            len(positions),
            min(positions),
            max(positions),
        )
    exported_df = files.read_folder(data.spark.read, f"{tmp_path}/export")
    assert (
        exported_df.count()
        == len(list(tmp_path.glob("export/*/*/*.json")))
        == len(bikes_by_region)
    )
    assert_rows_equal(
        collect_rows(
            files.get_latest_inventory(
                files.parse_inventory_entries(exported_df)
            ).select("bike_id", "lat", "lon")
        ),
        bikes,
    )


def test_reconciliation_compares_saved_and_first_reported_positions(data):
    saved_inventory = loops.get_saved_inventory(data)
    null_position = {"lat": None, "lon": None}
    first_reports = {
        row["bike_id"]: row
        for row in reversed(
            loops.filter_valid_records(loops.decode_topic_records(data), "location")
        )
    }
    expected = []
    for bike_id in saved_inventory.keys() | first_reports.keys():
        saved, reported = saved_inventory.get(
            bike_id, null_position
        ), first_reports.get(bike_id, null_position)
        if null_position in (saved, reported):
            distance = None
            status = "not_saved" if saved is null_position else "never_reported"
        else:
            distance = loops.degrees(saved, reported["lat"], reported["lon"])
            status = "moved" if distance > 0.001 else "agrees"
        coordinates = {
            f"{prefix}_{axis}": position[axis]
            for prefix, position in [("saved", saved), ("reported", reported)]
            for axis in null_position
        }
        expected.append(
            {"bike_id": bike_id, "verdict": status, "distance": distance} | coordinates
        )
    assert_rows_equal(data.run(inventory.inventory_reconcile), expected)


def test_inventory_service_keeps_latest_location_per_bike(data):
    bikes = {
        bike_id: row | {"updated_ts": None, "updates": 0}
        for bike_id, row in loops.get_saved_inventory(data).items()
    }
    for row in loops.filter_valid_records(loops.decode_topic_records(data), "location"):
        updates = bikes.get(row["bike_id"], {"updates": 0})["updates"] + 1
        bikes[row["bike_id"]] = row | {"updated_ts": row["ts"], "updates": updates}
    assert_rows_equal(data.run(views.inventory_service), list(bikes.values()))


def test_availability_reflects_locations_and_matches(data, tmp_path):
    changes = [
        row
        for row in loops.decode_topic_records(data)
        if row["reason"] is None and row["record"] != "request"
    ]
    available_bikes = [
        row | {"reported_ts": row["ts"]}
        for row in loops.filter_valid_records(
            loops.once(changes, "bike_id"), "location"
        )
    ]
    assert_rows_equal(
        data.run(views.availability_service, output=str(tmp_path)), available_bikes
    )
    assert _count_published_payloads(
        data.spark, tmp_path, views.BIKE_FEED_TOPIC
    ) == Counter(row["payload"] for row in changes)
