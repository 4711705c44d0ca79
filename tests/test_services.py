"""Streaming services give the same results regardless of micro-batch boundaries, arrival order or restarts."""

import json
import random
import threading
import time
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pedalgrid.functions import clock
from pedalgrid.plans.matching import Matcher
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import MergedTable, VersionedLog
from pedalgrid.sources.tables import SCHEMAS
from pedalgrid.sources.topics import BROKER_ORDER, FolderTopics, read_folder_stream
from pedalgrid.streaming import (
    chat,
    chat_sql,
    fleet,
    fleet_sql,
    ingest,
    ingest_sql,
    matching,
)
from pedalgrid.streaming import requests, requests_sql, views, views_sql
from tests import loops
from tests.support import make_arrow_table, assert_rows_equal, at, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_micro_batches")


class MicroBatchFeeder:
    """File-backed input streams that a test appends to, one micro-batch at a time."""

    def __init__(self, spark, folder, *table_names):
        self.folder = folder
        self.names = table_names
        self.count = 0
        self.streams = [
            read_folder_stream(spark, f"{folder}/{name}", SCHEMAS[name])
            for name in table_names
        ]

    def add(self, rows: list[dict]) -> None:
        self.count += 1
        for name in self.names:
            table_rows = [row for row in rows if row.get("table", name) == name]
            pq.write_table(
                make_arrow_table(table_rows, SCHEMAS[name]),
                f"{self.folder}/{name}/{self.count}.parquet",
            )


def _split_into_batches(data, table_names, in_order: bool) -> list[list[dict]]:
    """Split all rows into three batches. Boundaries may separate duplicates or rows with the same timestamp."""
    rows = [row | {"table": name} for name in table_names for row in data.table(name)]
    random.Random(0).shuffle(rows)
    if in_order:
        rows.sort(key=lambda row: row["ts"])
    return [
        rows[start:end]
        for start, end in pairwise(
            [0, len(rows) * 15 // 100, len(rows) * 62 // 100, len(rows)]
        )
    ]


def run_with_restarts(data, folder, service_cls, table_names, in_order=True):
    """Process each batch with a new service instance, so only persisted state carries over."""
    feeder = MicroBatchFeeder(data.spark, folder, *table_names)
    for batch in _split_into_batches(data, table_names, in_order):
        feeder.add(batch)
        service_cls(data.spark, f"{folder}/state").catch_up(*feeder.streams)
    service = service_cls(data.spark, f"{folder}/state")
    service.finish()
    return service


TIMELINE_TABLES = ["bike_locations", "match_notices"]
ORDER_DEPENDENT_SERVICES = {
    chat.ChatBubbles: (
        ["chat_messages"],
        lambda s: s.bubbles.read(),
        chat_sql.CHAT_BUBBLES,
    ),
    chat.RoomConversations: (
        ["chat_messages"],
        lambda s: s.conversations(),
        chat_sql.ROOM_CONVERSATIONS_STREAM,
    ),
    fleet.BikeAlerts: (
        TIMELINE_TABLES,
        lambda s: s.alerts(),
        fleet_sql.BIKE_ALERTS_STREAM,
    ),
    fleet.CellSupply: (
        TIMELINE_TABLES,
        lambda s: s.cells(),
        fleet_sql.CELL_SUPPLY_STREAM,
    ),
    requests.RequestOutcomes: (
        ["bike_requests", "match_notices"],
        lambda s: s.outcomes.read(),
        requests_sql.REQUEST_OUTCOMES_STREAM,
    ),
}
ORDER_INDEPENDENT_SERVICES = {
    requests.DemandWindows: (
        ["bike_requests"],
        lambda s: s.windows(),
        requests_sql.DEMAND_WINDOWS_STREAM,
    ),
    requests.SurgeAlerts: (
        ["bike_requests"],
        lambda s: s.windows(),
        requests_sql.DEMAND_SURGE_STREAM,
    ),
    ingest.TopicArchive: (
        ["topic_messages"],
        lambda s: s.report(),
        ingest_sql.TOPIC_ARCHIVE,
    ),
    views.HeldBikeService: (
        TIMELINE_TABLES,
        lambda s: s.held(),
        views_sql.HELD_BIKE_SERVICE,
    ),
    views.PresenceService: (
        ["presence_events"],
        lambda s: s.users(),
        views_sql.PRESENCE_SERVICE,
    ),
    views.RoomService: (
        ["room_events", "presence_events"],
        lambda s: s.rooms(),
        views_sql.ROOM_SERVICE,
    ),
}


@pytest.mark.parametrize("kind", ORDER_DEPENDENT_SERVICES | ORDER_INDEPENDENT_SERVICES)
def test_results_are_independent_of_batch_boundaries_and_restarts(data, tmp_path, kind):
    table_names, read_result, query = (
        ORDER_DEPENDENT_SERVICES | ORDER_INDEPENDENT_SERVICES
    )[kind]
    service = run_with_restarts(
        data, tmp_path, kind, table_names, in_order=kind in ORDER_DEPENDENT_SERVICES
    )
    assert_rows_equal(collect_rows(read_result(service)), data.sql(query))


def test_matcher_waits_for_complete_batch(data, tmp_path):
    service = run_with_restarts(
        data, tmp_path, matching.MatchingService, ["topic_messages"]
    )
    records = loops.decode_topic_records(data)
    expected, _ = loops.match(
        loops.filter_valid_records(records, "location"),
        loops.filter_valid_records(records, "request"),
        BROKER_ORDER,
    )
    assert_rows_equal(
        collect_rows(service.answers.read().drop("tick", "origin", "stamp")), expected
    )


def test_inventory_deduplicates_redelivered_messages(data, tmp_path):
    service = run_with_restarts(
        data, tmp_path, views.InventoryService, ["topic_messages"], in_order=False
    )
    reports_per_bike = loops.group_by(
        loops.filter_valid_records(loops.decode_topic_records(data), "location"),
        lambda row: row["bike_id"],
    ).values()
    expected = [
        reports[-1] | {"updated_ts": reports[-1]["ts"], "updates": len(reports)}
        for reports in reports_per_bike
    ]
    assert_rows_equal(collect_rows(service.bikes()), expected)


def test_request_throttle(data, tmp_path):
    expected = sorted(
        loops.get_valid_rows(data, "bike_requests", "user_id"),
        key=lambda row: (row["ts"], row["seq"]),
    )
    last_passed = {}
    for row in expected:
        user_id = row["user_id"]
        row["passed"] = (
            user_id not in last_passed
            or (row["ts"] - last_passed[user_id]["ts"]).total_seconds() >= 5
        )
        last_passed[user_id] = row if row["passed"] else last_passed[user_id]
        row["passed_seq"] = last_passed[user_id]["seq"]
    assert_rows_equal(data.run(requests.request_dedup_stream), expected)
    service = run_with_restarts(data, tmp_path, requests.RequestGate, ["bike_requests"])
    assert_rows_equal(collect_rows(service.decisions.read().drop("origin")), expected)
    published = [
        json.loads(row["payload"]) | row
        for row in collect_rows(service.own_topics().read(requests.PASSED_TOPIC))
    ]
    passed = [
        (row["ts"], row["user_id"], [row["lat"], row["lon"]])
        for row in expected
        if row["passed"]
    ]
    assert sorted(
        (row["ts"], row["id"], row["coordinate"]) for row in published
    ) == sorted(passed)


def _make_chat_message(seq: int, second: float) -> dict:
    # Build a synthetic chat message.
    return {
        "seq": seq,
        "ts": at(second),
        "user_id": "kim",
        "user_name": "Kim",
        "message": "hello",
    }


def test_rows_within_delay_are_reordered_and_late_rows_are_processed_once(
    spark, tmp_path
):
    feeder = MicroBatchFeeder(spark, tmp_path, "chat_messages")
    service = chat.ChatBubbles(spark, f"{tmp_path}/state", delay=20 * clock.SECOND)
    for batch in [
        [_make_chat_message(1, 90), _make_chat_message(2, 100)],
        [_make_chat_message(3, 92), _make_chat_message(4, 10)],
        [_make_chat_message(4, 10), _make_chat_message(2, 100)],
    ]:
        feeder.add(batch)
        service.catch_up(*feeder.streams)
    service.finish()
    bubbles = sorted(
        (row["seq"], row["shown_until"]) for row in collect_rows(service.bubbles.read())
    )
    assert bubbles == [(1, at(92)), (2, at(105)), (3, at(97)), (4, at(15))]


@pytest.mark.parametrize(
    ("kind", "total"),
    [
        (
            chat.RoomConversations,
            "SELECT room_id, sum(messages)::BIGINT AS n FROM {rows} GROUP BY ALL",
        ),
        (
            fleet.CellSupply,
            "SELECT cell_lat, cell_lon, free_bikes FROM {rows} WHERE free_bikes <> 0",
        ),
        (requests.RequestOutcomes, "SELECT seq FROM {rows}"),
    ],
    ids=["messages", "free bikes", "requests"],
)
def test_out_of_order_rows_are_not_lost_or_duplicated(data, tmp_path, kind, total):
    table_names, read_result, query = ORDER_DEPENDENT_SERVICES[kind]
    totals_df = data.spark.sql(
        total,
        rows=read_result(
            run_with_restarts(data, tmp_path, kind, table_names, in_order=False)
        ),
    )
    assert_rows_equal(
        collect_rows(totals_df), data.sql(total.format(rows=f"({query})"))
    )


def _make_topic_message(partition: int, offset: int, second: float, **payload) -> dict:
    topic = "bike-request" if "coordinate" in payload else "bikes-locations"
    metadata = {"topic": topic, "partition_no": partition, "offset_no": offset}
    return metadata | {"ts": at(second), "payload": json.dumps(payload)}


def test_requests_are_answered_exactly_once_despite_partition_lag_and_clock_skew(
    spark, tmp_path
):
    def make_report(offset: int, second: float, bike_id: int, lat: float) -> dict:
        return _make_topic_message(
            0, offset, second, id=bike_id, latitude=lat, longitude=0
        )

    def make_request(offset: int, second: float, partition: int = 1) -> dict:
        return _make_topic_message(
            partition, offset, second, id=f"rider-{offset}", coordinate=[0, 0]
        )

    batches = [
        [
            *(make_report(bike_id, 5.001, bike_id, bike_id) for bike_id in range(1, 6)),
            make_report(6, 10.001, 6, 6),
            _make_topic_message(9, 0, 86_400),
        ],
        [
            make_request(1, 9.999),
            make_report(7, 0, 2, 50),
            make_request(2, 86_400, partition=9),
        ],
        [
            make_request(1, 9.999),
            make_request(3, 20),
            make_report(8, 21, 1, 0.5),
            make_request(4, 0),
        ],
    ]
    feeder = MicroBatchFeeder(spark, tmp_path, "topic_messages")
    for batch in batches:
        feeder.add(batch)
        (service := matching.MatchingService(spark, f"{tmp_path}/state")).catch_up(
            *feeder.streams
        )
    # Bike 2's stale report is ignored, and bike 1 becomes available again.
    answers = sorted(
        (row["offset_no"], row["bike_id"], row["distance"])
        for row in collect_rows(service.answers.read())
    )
    assert answers == [(1, 1, 1), (2, 3, 3), (3, 1, 0.5), (4, 2, 2)]
    published = {
        row["key"]: row["ts"]
        for row in collect_rows(service.own_topics().read("bike-requested"))
    }
    assert len(published) == 4 and published["bike-request/1#4"] == at(5.001)


def test_matcher_reads_only_bikes_near_requests(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    row_counts = []
    original_stays = Matcher.stays
    bikes = [
        {"bike_id": n, "lat": 44 + rng.random() / 2, "lon": rng.random() / 2}
        for n in range(5_000)
    ]
    feeder = MicroBatchFeeder(spark, tmp_path, "topic_messages")
    service = matching.MatchingService(spark, f"{tmp_path}/state")
    service.bytes_per_request, service.last_batch_from = 0, -clock.MAX_MICROS
    service.open_with(make_df(spark, bikes, "bike_id bigint, lat double, lon double"))
    monkeypatch.setattr(
        Matcher,
        "stays",
        lambda *args: row_counts.append(args[2].count()) or original_stays(*args),
    )

    location = [bikes[0]["lat"], bikes[0]["lon"]]
    batches = [
        [
            _make_topic_message(0, n, 0, id=n, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate([(10, 10), location])
        ],
        [
            _make_topic_message(0, n, 10, id="kim", coordinate=location)
            for n in range(3)
        ],
        [
            _make_topic_message(0, 3, 20, id="kim", coordinate=location),
            _make_topic_message(0, 4, 20, id="far", coordinate=[43.7, 0.2]),
        ],
    ]
    for batch in batches:
        feeder.add(batch)
        service.catch_up(*feeder.streams)
    records = [
        row
        | loops.decode(
            loops.parse_json(row["payload"]), loops.RECORD_TYPE_BY_TOPIC[row["topic"]]
        )
        for row in sum(batches, [])
    ]
    expected, _ = loops.match(
        loops.filter_valid_records(records, "location"),
        loops.filter_valid_records(records, "request"),
        BROKER_ORDER,
        bikes,
    )
    assert_rows_equal(
        collect_rows(service.answers.read().drop("tick", "origin", "stamp")), expected
    )
    assert len(row_counts) == 3 and max(row_counts[:2]) < 60 and row_counts[2] < 3_000


def test_republished_match_is_deduplicated(spark, tmp_path):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    service = views.AvailabilityService(spark, f"{tmp_path}/state")
    match = {"origin": "bike-request/1#4", "sent_ts": at(0)}
    match["payload"] = json.dumps(
        {"user_id": "kim", "bike_id": 7, "bike_coordinate": [1, 1]}
    )
    return_report = {"payload": json.dumps({"id": 7, "latitude": 2, "longitude": 2})}
    schema = "ts timestamp_ntz, payload string, origin string, sent_ts timestamp_ntz"
    messages = [
        ("bike-requested", match),
        ("bikes-locations", return_report),
        ("bike-requested", match),
    ]
    for step, (topic, row) in enumerate(messages):
        topics.publish(
            topic, make_df(spark, [row | {"ts": at(step)}], schema), "matcher", step
        )
        service.catch_up(topics.subscribe(["bike-requested", "bikes-locations"]))
    assert [(row["bike_id"], row["lat"]) for row in collect_rows(service.bikes())] == [
        (7, 2)
    ]


def test_file_reads_stay_bounded_over_many_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pedalgrid.streaming.service.MergedTable", partial(MergedTable, compact_every=3)
    )
    service = views.InventoryService(spark, str(tmp_path))
    files_per_batch = []
    original_read = VersionedLog.read

    def read_and_track_files(*args):
        files_per_batch[-1].extend((df := original_read(*args)).inputFiles())
        return df

    monkeypatch.setattr(VersionedLog, "read", read_and_track_files)
    reports = [
        _make_topic_message(0, step, step, id=step % 3, latitude=1, longitude=1)
        for step in range(19)
    ]
    prepared_df = materialize(
        service.prepare(make_df(spark, reports, SCHEMAS["topic_messages"]))
    )
    for step in range(19):
        files_per_batch.append([])
        service.process(prepared_df.filter(f"offset_no IN (0, {step})"), 2 * step + 1)
    file_counts = list(map(len, files_per_batch))
    assert max(file_counts[9:]) <= max(file_counts[:9]) + 2 and file_counts[-1] <= 3
    assert service.bikes().groupBy().sum("updates").first()[0] == 19
    assert not list(tmp_path.glob("quarantine/*"))
    assert all(
        pq.read_table(version_dir).num_rows
        for version_dir in tmp_path.rglob("version=*")
    )


def test_crash_between_output_and_state_commits_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    feeder = MicroBatchFeeder(spark, tmp_path, "chat_messages")
    original_commit = VersionedLog.commit

    def restart_service():
        return chat.ChatBubbles(spark, f"{tmp_path}/state")

    def fail_on_state_commit(log, *args):
        if log.path.endswith("carried"):
            raise OSError("disk gone")
        return original_commit(log, *args)

    feeder.add([_make_chat_message(1, 0), _make_chat_message(2, 50)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedLog, "commit", fail_on_state_commit)
        restart_service().catch_up(*feeder.streams)
    restart_service().catch_up(*feeder.streams)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedLog, "commit", fail_on_state_commit)
        restart_service().finish()
    feeder.add([_make_chat_message(3, 100)])
    restart_service().catch_up(*feeder.streams)
    restart_service().finish()
    restart_service().finish()
    assert sorted(
        row["seq"] for row in collect_rows(restart_service().bubbles.read())
    ) == [1, 2, 3]


def test_too_late_requests_are_quarantined_once(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, "bike_requests")
    service = requests.DemandWindows(spark, f"{tmp_path}/state")
    request = {"ts": at(9_000), "user_id": "kim", "lat": 1.0, "lon": 1.0}
    for _ in range(2):
        feeder.add(
            [
                request | {"seq": 1, "sent_ts": at(8_400)},
                request | {"seq": 2, "sent_ts": at(0)},
            ]
        )
        service.catch_up(*feeder.streams)
    assert [
        (row["window_start"], row["requests"])
        for row in collect_rows(service.windows())
    ] == [(at(8_400), 1)]
    assert [row["seq"] for row in collect_rows(service.too_late.read())] == [2]


def test_overdue_alert_is_raised_mid_stream_without_new_events_for_the_bike(
    spark, tmp_path
):
    feeder = MicroBatchFeeder(spark, tmp_path, *TIMELINE_TABLES)
    service = fleet.BikeAlerts(spark, f"{tmp_path}/state")
    for seq, table, second in [(1, "match_notices", 0), (2, "bike_locations", 7_201)]:
        feeder.add(
            [
                {
                    "table": table,
                    "seq": seq,
                    "ts": at(second),
                    "bike_id": seq,
                    "lat": 1.0,
                    "lon": 1.0,
                }
            ]
        )
        service.catch_up(*feeder.streams)
    alerts = [
        (row["bike_id"], row["alert"], row["due_ts"])
        for row in collect_rows(service.alerts())
    ]
    assert alerts == [(1, "overdue", at(7_200))]


def test_running_matcher_answers_request_in_same_micro_batch(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, "bike_locations", "bike_requests")
    feeder.add(
        [
            {
                "seq": 1,
                "ts": at(0),
                "bike_id": 7,
                "user_id": "kim",
                "lat": 1.0,
                "lon": 1.0,
            }
        ]
    )
    service = matching.ImmediateMatcher(spark, f"{tmp_path}/state")
    stop_event = threading.Event()
    service_thread = threading.Thread(
        target=service.run, args=feeder.streams, kwargs={"stop": stop_event}
    )
    service_thread.start()
    deadline = time.monotonic() + 120
    while (
        service_thread.is_alive()
        and service.answers.read().isEmpty()
        and time.monotonic() < deadline
    ):
        time.sleep(0.5)
    stop_event.set()
    service_thread.join()
    assert [row["bike_id"] for row in collect_rows(service.answers.read())] == [7]
    assert service.answers.numbers() == [1]
