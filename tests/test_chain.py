"""Test the services that connect the streaming pipeline against Python reference implementations."""

import json
from collections import Counter

from pedalgrid.sources.tables import SCHEMAS
from pedalgrid.sources.topics import BROKER_ORDER, read_folder_stream
from pedalgrid.streaming import chain, feeds, views
from tests import loops
from tests.support import assert_rows_equal, collect_rows
from tests.test_services import TIMELINE_TABLES, run_with_restarts


def _sort_by_broker_order(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: [row[name] for name in BROKER_ORDER])


def test_ride_pipeline_from_button_press_to_bike_return(data, tmp_path, plain_plans):
    presses = [
        row
        | {"sender": row["user_id"], "partition_no": 2**31, "offset_no": row["seq"]}
        | row["decoded"]
        for row in loops.presses(data)
        if row["status"] == "published"
    ]
    returns = loops.filter_valid_records(presses, "location")
    accepted = []
    throttled = []
    last_accepted_ts = {}
    for row in _sort_by_broker_order(loops.filter_valid_records(presses, "request")):
        if (
            row["user_id"] in last_accepted_ts
            and (row["ts"] - last_accepted_ts[row["user_id"]]).total_seconds() < 5
        ):
            throttled.append(row | loops.NO_BIKE_RESULT | {"status": "held_back"})
        else:
            accepted.append(row)
            last_accepted_ts[row["user_id"]] = row["ts"]
    locations = (
        loops.filter_valid_records(loops.decode_topic_records(data), "location")
        + returns
    )
    match_results, _ = loops.match(
        locations, accepted, BROKER_ORDER, loops.get_saved_inventory(data).values()
    )
    matched = [
        row | {"sender": row["user_id"]}
        for row in match_results
        if row["status"] == "matched"
    ]
    end_events = loops.group_by(matched + returns, lambda row: row["sender"])
    for row in match_results + throttled:
        end_times = [
            event["ts"]
            for event in end_events[row["user_id"]]
            if event["ts"] > row["ts"] and row["status"] == "matched"
        ]
        row["held_until"] = min(end_times, default=None)

    assert_rows_equal(
        data.run(chain.live_ride_chain, output=str(tmp_path)), match_results + throttled
    )
    active_holds = [
        row | {"held_since": row["ts"]}
        for row in match_results
        if row["status"] == "matched"
    ]
    active_holds = [row for row in active_holds if not row["held_until"]]
    assert_rows_equal(
        collect_rows(chain.RidePipeline(data.spark, str(tmp_path)).holdings.held()),
        active_holds,
    )
    assert_rows_equal(
        data.run(chain.live_ride_chain, output=str(tmp_path)), match_results + throttled
    )


def _expected_typed_logs(data) -> list[dict]:
    log_names = {"location": "locations", "request": "requests", "match": "notices"}
    rider_by_bike = {}
    rows = []
    for row in loops.decode_topic_records(data):
        if not row["reason"]:
            defaults = {
                "bike_id": None,
                "user_id": rider_by_bike.get(row.get("bike_id")),
            }
            rows.append(defaults | row | {"log_name": log_names[row["record"]]})
            rider_by_bike[row.get("bike_id")] = row.get("user_id")
    for log in loops.group_by(rows, lambda row: row["log_name"]).values():
        for seq, row in enumerate(_sort_by_broker_order(log), 1):
            row["seq"] = seq
    return rows


def test_decodes_topics_into_typed_logs(data):
    assert_rows_equal(data.run(feeds.topic_decode_service), _expected_typed_logs(data))


def test_view_consumes_logs_written_across_decoder_restarts(
    data, tmp_path, as_micro_batches
):
    decoder = run_with_restarts(data, tmp_path, feeds.TopicDecoder, ["topic_messages"])
    expected = _expected_typed_logs(data)
    for record_type, log in decoder.logs.items():
        assert_rows_equal(
            collect_rows(log.read().drop("sent_ts")),
            loops.filter_valid_records(expected, record_type),
        )
    view = views.HeldBikeService(data.spark, f"{tmp_path}/view")
    view.catch_up(
        *(
            read_folder_stream(data.spark, f"{decoder.folder}/{name}", SCHEMAS[name])
            for name in TIMELINE_TABLES
        )
    )
    latest_per_user = loops.once(
        [row for row in expected if row["record"] != "request" and row["user_id"]],
        "user_id",
    )
    assert_rows_equal(
        collect_rows(view.held().select("user_id", "bike_id")),
        loops.filter_valid_records(latest_per_user, "match"),
    )


def _expected_page_events(data) -> list[dict]:
    event_names = {"location": "bike-location", "match": "bike-requested"}
    events = [
        row
        | {
            "feed_key": f"bike:{row['bike_id']}",
            "event": event_names[row["record"]],
            "message": row["payload"],
        }
        for row in loops.decode_topic_records(data)
        if row["record"] in event_names and not row["reason"]
    ]
    event_names = {
        "connect": "user_connection",
        "login": "create_user",
        "disconnect": "user_disconnect",
    }
    presence_events = [
        row
        for row in loops.once(data.table("presence_events"))
        if row["kind"] in event_names
    ]
    for row in sorted(
        presence_events,
        key=lambda row: (row["ts"], list(event_names).index(row["kind"]), row["seq"]),
    ):
        profile = {
            "id": row["user_id"],
            "name": row["user_name"],
            "object": row["avatar"],
        }
        message = (
            json.dumps(profile | {"coordinate": row["coordinate"]})
            if row["kind"] == "login"
            else row["user_id"]
        )
        events.append(
            row
            | {
                "feed_key": f"user:{row['user_id']}",
                "event": event_names[row["kind"]],
                "message": message,
            }
        )
    event_counts = Counter()
    for row in events:
        event_counts[row["feed_key"]] += 1
        row["event_no"] = event_counts[row["feed_key"]]
    return events


def _normalize_message_json(events: list[dict]) -> list[dict]:
    return [
        (
            row | {"message": json.dumps(json.loads(row["message"]))}
            if row["event"] == "create_user"
            else row
        )
        for row in events
    ]


def test_page_feed(data):
    assert_rows_equal(
        _normalize_message_json(data.run(feeds.page_feed_service, topic="map")),
        _expected_page_events(data),
    )


def test_page_feed_preserves_order_across_restarts_and_deduplicates_redeliveries(
    data, tmp_path, as_micro_batches
):
    service = run_with_restarts(
        data, tmp_path, feeds.PageFeed, ["topic_messages", "presence_events"]
    )
    published_df = service.own_topics().read(feeds.PAGE_TOPIC)
    assert_rows_equal(
        _normalize_message_json(
            collect_rows(feeds.decode_page_events(published_df.union(published_df)))
        ),
        _expected_page_events(data),
    )
    for key_messages in loops.group_by(
        _sort_by_broker_order(collect_rows(published_df)), lambda row: row["key"]
    ).values():
        assert [json.loads(row["payload"])["event_no"] for row in key_messages] == list(
            range(1, len(key_messages) + 1)
        )
