"""Tests for table storage and for rerunning jobs against existing output."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from pedalgrid.operators.skew import last_per_key
from pedalgrid.plans import fleet, fleet_sql, inventory, inventory_sql, timeline
from pedalgrid.sources import files
from pedalgrid.sources.folders import FileSystem, materialize, scratch_scope
from pedalgrid.sources.stores import MergedTable, BatchOutput, VersionedLog
from pedalgrid.sources.tables import SCHEMAS
from pedalgrid.streaming import ingest, ingest_sql
from tests import loops
from tests.support import Dataset, assert_rows_equal, at, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_micro_batches")


def test_version_is_written_once_and_expired_only_by_its_writer(spark, tmp_path):
    first_writer, second_writer = (
        VersionedLog(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.commit(spark.range(3), 1)
    second_writer.commit(spark.range(9), 1)
    second_writer.commit(spark.range(5), 2)
    assert second_writer.read().count() == 8
    second_writer.expire(before=3)
    assert second_writer.numbers() == [1]


def test_merged_table_is_correct_after_compaction_and_replayed_upserts(spark, tmp_path):
    get_latest_records = partial(last_per_key, keys=["id"], order=["step"])
    table = MergedTable(
        spark, str(tmp_path), "id bigint, step int", get_latest_records, compact_every=2
    )
    for step in [0, 1, 2, 2, 3, 4, 5, 1]:
        table.upsert(
            spark.range(step, step + 2).selectExpr("id", f"{step} AS step"), step
        )
    assert {row["id"]: row["step"] for row in collect_rows(table.read())} == {
        n: min(n, 5) for n in range(7)
    }
    assert {row["id"]: row["step"] for row in collect_rows(table.read(before=5))} == {
        n: min(n, 4) for n in range(6)
    }
    assert sorted(os.listdir(tmp_path / "deltas")) == ["version=4", "version=5"]


def test_tiered_compaction_limits_file_count_and_rewrites(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        "id bigint",
        lambda df: df.distinct(),
        compact_every=2,
        tiers=2,
    )
    for step in range(19):
        table.upsert(spark.range(step, step + 2, numPartitions=1), step)
        assert len(table.unmerged().inputFiles()) <= 4
    assert [table.read(before).count() for before in (18, None)] == [19, 20]
    assert sorted(os.listdir(tmp_path / "snapshots")) == ["version=15", "version=7"]


def test_existing_table_is_never_overwritten(spark, tmp_path):
    BatchOutput(spark, str(tmp_path)).table("numbers", spark.range(3))
    with pytest.raises(AnalysisException):
        BatchOutput(spark, str(tmp_path)).table("numbers", spark.range(1))


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
        assert FileSystem(spark, path).exists(path)
    assert not FileSystem(spark, path).exists(path)


@pytest.mark.parametrize(
    "early", [f"ts <= TIMESTAMP_NTZ '{at(605)}'", "seq % 3 > 0 AND bike_id % 5 > 0"]
)
def test_incremental_history_load_matches_full_load(data, tmp_path, early):
    history = fleet.StatusHistory(data.spark, str(tmp_path))
    timeline_df = timeline.read(data.spark, data.folder)
    for predicate in [early, f"NOT ({early})", early]:
        history.load(timeline_df.filter(predicate))
    assert_rows_equal(
        collect_rows(history.read()), data.sql(fleet_sql.BIKE_STATUS_HISTORY)
    )


def test_daily_upserts_are_order_independent_and_idempotent(data, tmp_path):
    daily_batches = list(
        loops.group_by(
            data.table("bike_locations"), lambda row: row["ts"].date()
        ).values()
    )
    table = inventory.PositionTable(data.spark, str(tmp_path))
    for batch in (
        random.Random(1).sample(daily_batches, len(daily_batches)) + daily_batches[:1]
    ):
        table.upsert(make_df(data.spark, batch, SCHEMAS["bike_locations"]))
    assert_rows_equal(
        collect_rows(table.read()), data.sql(inventory_sql.INVENTORY_LATE_MERGE)
    )


def test_change_feed_rerun_is_idempotent(data, tmp_path):
    first, second = (
        data.run(inventory.inventory_change_feed, output=str(tmp_path))
        for _ in range(2)
    )
    assert_rows_equal(second, first)
    assert len(list(tmp_path.glob("history/*/version=*"))) == bool(first)


def test_change_feed_backfilled_by_date_matches_full_run(data, tmp_path):
    run_feed = partial(data.run, inventory.inventory_change_feed, output=str(tmp_path))
    days = {
        str(row["ts"].date())
        for name in ("bike_locations", "match_notices")
        for row in data.table(name)
    }
    backfilled_rows = [
        row for day in sorted(days, reverse=True) for row in run_feed(only_date=day)
    ]
    assert_rows_equal(backfilled_rows, data.sql(inventory_sql.INVENTORY_CHANGE_FEED))
    versions = set(tmp_path.glob("history/*/version=*"))
    assert_rows_equal(run_feed(), backfilled_rows)
    assert set(tmp_path.glob("history/*/version=*")) == versions


def test_change_feed_rebuilds_point_in_time_inventory(data):
    changes_df = inventory.compute_batch_changes(timeline.read(data.spark, data.folder))
    end_of_batch = at(604.999999)
    ((_, fleet_state),) = loops.replay_fleet_states(data, [end_of_batch])
    rebuilt = collect_rows(
        inventory.rebuild_inventory(changes_df, loops.batch_of(end_of_batch))
    )
    assert_rows_equal(
        rebuilt, [bike for bike in fleet_state.bikes() if bike["is_free"]]
    )


def _make_location_report(seq, day, lat):
    return {"seq": seq, "ts": at(86_400 * day), "bike_id": 1, "lat": lat, "lon": 0.0}


def test_change_feed_rerun_with_new_rows_matches_fresh_run(spark, tmp_path):
    reports = [
        _make_location_report(bike_id, 0, 1.0) | {"bike_id": bike_id}
        for bike_id in (1, 2, 3)
    ]
    initial_data = Dataset.build(spark, tmp_path / "before", bike_locations=reports)
    move_report = _make_location_report(9, 0, 2.0) | {"bike_id": 2}
    extended_data = Dataset.build(
        spark,
        tmp_path / "grown",
        bike_locations=[*reports, move_report],
        match_notices=reports[:1],
    )
    initial_data.run(inventory.inventory_change_feed, output=f"{tmp_path}/out")
    result = extended_data.run(
        inventory.inventory_change_feed, output=f"{tmp_path}/out"
    )
    assert_rows_equal(result, extended_data.sql(inventory_sql.INVENTORY_CHANGE_FEED))
    assert {row["bike_id"]: row["new_lat"] for row in result} == {2: 2.0, 3: 1.0}


def test_archive_rerun_with_new_rows_matches_fresh_run(data, tmp_path):
    initial_data = Dataset.build(
        data.spark,
        tmp_path / "before",
        topic_messages=data.table("topic_messages")[::2],
    )
    initial_data.run(ingest.topic_archive, output=f"{tmp_path}/out")
    assert_rows_equal(
        data.run(ingest.topic_archive, output=f"{tmp_path}/out"),
        data.sql(ingest_sql.TOPIC_ARCHIVE),
    )


def test_rerun_for_one_date_overwrites_only_that_snapshot(spark, tmp_path):
    initial_data = Dataset.build(
        spark,
        tmp_path / "before",
        bike_locations=[_make_location_report(n, n, 1.0) for n in range(3)],
    )
    corrected_data = Dataset.build(
        spark,
        tmp_path / "mended",
        bike_locations=[_make_location_report(n, n, 2.0) for n in range(3)],
        match_notices=[_make_location_report(0, 2, 2.0)],
    )
    initial_data.run(inventory.inventory_daily_snapshots, output=f"{tmp_path}/out")
    for day in ("2025-03-28", "2025-03-29"):
        result = corrected_data.run(
            inventory.inventory_daily_snapshots, output=f"{tmp_path}/out", only_date=day
        )
    assert {str(row["snapshot_date"]): row["lat"] for row in result} == {
        "2025-03-27": 1.0,
        "2025-03-28": 2.0,
    }
    assert_rows_equal(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/snapshots")), result
    )


def test_new_export_overwrites_previous_export(spark, tmp_path):
    for name, bike_id, lat in [("old", 1, 10.5), ("new", 2, 20.5)]:
        reports = [_make_location_report(0, 0, lat) | {"bike_id": bike_id}]
        dataset = Dataset.build(spark, tmp_path / name, bike_locations=reports)
        dataset.run(inventory.inventory_export, output=f"{tmp_path}/out")
    assert [
        row["bike_id"]
        for row in collect_rows(files.read_inventory(spark, f"{tmp_path}/out/export"))
    ] == [2]
    assert spark.read.json(f"{tmp_path}/out/export").columns == [
        "2",
        "region_lat",
        "region_lon",
    ]
