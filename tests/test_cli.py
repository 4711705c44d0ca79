"""End-to-end CLI tests, from file ingestion through topics and matching to the availability view."""

import json
import os

import pytest

from pedalgrid import cli
from pedalgrid.sources.topics import FolderTopics, KafkaTopics, with_dedup_keys
from pedalgrid.streaming.views import AvailabilityService, InventoryService
from tests.support import at, collect_rows

pytestmark = pytest.mark.usefixtures("as_micro_batches")


def test_ingested_files_produce_matches_and_update_availability(spark, tmp_path):
    bodies = {
        "saved": {"1": [10.0, 10.0], "2": [50.0, 50.0]},
        "locations": {
            "bike-location": [
                {"id": bike_id, "latitude": 10.0 * bike_id, "longitude": 10.0}
                for bike_id in (2, 3)
            ]
        },
        "requests": {
            "bike-location": [
                {"id": 77, "coordinate": [19, 10]},
                {"id": "kim", "coordinate": [11, 10]},
            ]
        },
    }
    for name, body in bodies.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "upload.json").write_text(json.dumps(body, indent=2))
    topics_dir = f"{tmp_path}/topics"

    def run_cli(*args):
        cli.main([*args, "--state", f"{tmp_path}/state/{args[1]}", "--once"])

    for _ in range(2):
        run_cli(
            "ingest",
            "locations",
            f"{tmp_path}/locations",
            "bikes-locations",
            topics_dir,
        )
        run_cli("ingest", "requests", f"{tmp_path}/requests", "asks", topics_dir)
        run_cli(
            "match",
            "bikes-locations",
            "asks",
            "bike-requested",
            topics_dir,
            "--inventory",
            f"{tmp_path}/saved",
        )
    matches = [
        json.loads(row["payload"])
        for row in collect_rows(FolderTopics(spark, topics_dir).read("bike-requested"))
    ]
    assert sorted((match["user_id"], match["bike_id"]) for match in matches) == [
        ("77", "2"),
        ("kim", "1"),
    ]

    run_cli("serve", "availability", topics_dir)
    available_df = AvailabilityService(spark, f"{tmp_path}/state/availability").bikes()
    assert [row["bike_id"] for row in collect_rows(available_df)] == [3]


def test_most_recently_modified_file_takes_precedence(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, mtime, extra_bikes, lat in [
        ("small", 100, 0, 1.0),
        ("large", 200, 500, 2.0),
    ]:
        records = [
            {"id": bike_id, "latitude": lat, "longitude": 1.0}
            for bike_id in range(7, 8 + extra_bikes)
        ]
        (tmp_path / "inbox" / name).write_text(json.dumps({"bike-location": records}))
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    topics_dir = f"{tmp_path}/topics"
    common_flags = ["--once", "--state"]
    cli.main(
        [
            "ingest",
            "locations",
            f"{tmp_path}/inbox",
            "bikes-locations",
            topics_dir,
            *common_flags,
            f"{tmp_path}/ingest",
        ]
    )
    cli.main(["serve", "inventory", topics_dir, *common_flags, f"{tmp_path}/inventory"])
    assert (
        InventoryService(spark, f"{tmp_path}/inventory")
        .bikes()
        .filter("bike_id = 7")
        .first()["lat"]
        == 2.0
    )
    assert (
        FolderTopics(spark, topics_dir)
        .read("bikes-locations")
        .filter("key = '7'")
        .count()
        == 2
    )


def test_run_writes_report_to_output_folder(data, tmp_path):
    cli.main(["run", "bike_status", data.folder, str(tmp_path)])
    assert "holder_id" in data.spark.read.parquet(f"{tmp_path}/bike_status").columns


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())
    assert {
        "match_replay",
        "matching_service",
        "parking_hubs",
    } <= cli.discover_jobs().keys()


@pytest.mark.parametrize(
    "arguments",
    [
        "match a b c --state s",
        "match a b c source",
        "ingest locations in --state s",
        "run rides in out --only-date 2025-03-03",
    ],
)
def test_rejects_missing_or_misplaced_arguments(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code


def test_converts_kafka_records_to_topic_messages(spark):
    records_df = spark.sql(
        """SELECT 't' AS topic, 2 AS partition, 9L AS offset, TIMESTAMP '2025-03-27 00:00:01Z' AS timestamp,
        X'7B7DFF' AS value, binary(NULL) AS key, CAST(NULL AS array<struct<key: string, value: binary>>) AS headers"""
    )
    expected = {
        "topic": "t",
        "partition_no": 2,
        "offset_no": 9,
        "ts": at(1),
        "payload": "{}�",
    }
    expected |= dict.fromkeys(["key", "origin", "sender", "sent_ts"])
    assert collect_rows(KafkaTopics.from_records(records_df)) == [expected]


def test_resent_kafka_message_keeps_dedup_keys(spark):
    outgoing_df = spark.createDataFrame(
        [(at(5), "{}", "asks/2#9", "asks/2#9", at(1.000001))],
        "ts timestamp_ntz, payload string, key string, origin string, sent_ts timestamp_ntz",
    )
    records_df = KafkaTopics.to_records(outgoing_df)
    assert records_df.columns == ["key", "value", "headers"]
    duplicated_df = records_df.selectExpr(
        "*", "'t' AS topic", "0 AS partition", "explode(array(4L, 8L)) AS offset"
    )
    received_df = with_dedup_keys(
        KafkaTopics.from_records(
            duplicated_df.selectExpr("*", "timestamp_seconds(offset) AS timestamp")
        )
    )
    dedup_keys = collect_rows(received_df.select("key", "source", "number", "stamp"))
    assert (
        dedup_keys
        == [
            {
                "key": "asks/2#9",
                "source": "t asks/2",
                "number": 9,
                "stamp": at(1.000001),
            }
        ]
        * 2
    )
