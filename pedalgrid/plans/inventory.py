"""Load, export, version and reconcile the bike inventory."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo, wire
from pedalgrid.operators.ordered import with_window_measures, previous
from pedalgrid.operators.skew import first_per_key, last_per_key, repartition_by_keys
from pedalgrid.plans import timeline
from pedalgrid.sources import files, tables
from pedalgrid.sources.folders import FileSystem, materialize
from pedalgrid.sources.stores import MergedTable, BatchOutput, promote_staged
from pedalgrid.sources.topics import BROKER_ORDER

# Maximum distance, in degrees, at which two positions are considered equal.
POSITION_TOLERANCE = 0.001
_SNAPSHOT_SCHEMA = "snapshot_date date, bike_id bigint, lat double, lon double, reported_ts timestamp_ntz"
_CHANGE_SCHEMA = (
    "batch_id bigint, bike_id bigint, change_type string, old_lat double, old_lon double, new_lat double, "
    "new_lon double, run_no int"
)
_POSITION_SCHEMA = (
    "bike_id bigint, by_sender struct<event_ts: timestamp_ntz, seq: bigint, lat: double, lon: double>, "
    "by_arrival struct<ts: timestamp_ntz, seq: bigint>"
)


def read_saved_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest inventory saved by the matcher."""
    inventory_files = repartition_by_keys(
        tables.read(spark, data_dir, "inventory_files"), "file_id"
    )
    return files.get_latest_inventory(files.parse_inventory_entries(inventory_files))


def get_latest_positions(locations: DataFrame) -> DataFrame:
    """Return the latest valid position reported by each bike."""
    valid_locations = tables.filter_valid_rows(locations, "bike_id").select(
        "bike_id", "ts", "seq", "lat", "lon"
    )
    return last_per_key(valid_locations, ["bike_id"], ["ts", "seq"]).select(
        "bike_id", "lat", "lon"
    )


def inventory_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the saved inventory files into one table, and quarantine the files and entries that can't be parsed."""
    entries = materialize(
        files.parse_inventory_entries(tables.read(spark, data_dir, "inventory_files"))
    )
    bikes = files.get_latest_inventory(entries)
    rejects = files.get_inventory_rejects(entries)
    return BatchOutput(spark, output).tables(inventory=bikes, quarantine=rejects)[
        "inventory"
    ]


def export(bikes: DataFrame, partition_cols: Sequence[str], path: str) -> DataFrame:
    """Write bikes in the saved inventory format, one file per ``partition_cols`` value, and return the file bodies.

    Writes are staged so that ``path`` never holds a partial export. The previous export moves to ``<path>_history``.
    """
    bodies = materialize(files.render_inventory_bodies(bikes, partition_cols))
    fs = FileSystem(bikes.sparkSession, path)
    staging = fs.claim(path.rsplit("/", 1)[0], "_staging")
    bodies.select("body", *partition_cols).write.partitionBy(*partition_cols).text(
        staging
    )
    for part_file in fs.glob(
        "/".join([staging, *("*=*" for _ in partition_cols), "part-*"])
    ):
        fs.move(part_file, f"{part_file.rsplit('/', 1)[0]}/inventory.json")
    promote_staged(fs, staging, path, f"{path}_history")
    return bodies


def inventory_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each bike's latest position in the saved inventory format, one file per region."""
    bikes = get_latest_positions(tables.read(spark, data_dir, "bike_locations")).select(
        "*", *geo.region()
    )
    return export(bikes, geo.REGION_COLUMNS, BatchOutput(spark, output).path("export"))


def compute_batch_changes(events: DataFrame) -> DataFrame:
    """Compute the net inserts, updates and deletes to the free-bike inventory for each five-second batch."""
    batched = events.drop("user_id").withColumn("batch_id", clock.batch_id())
    new_position = F.when(timeline.is_location(), F.struct("lat", "lon")).alias("new")
    latest_per_batch = last_per_key(batched, ["bike_id", "batch_id"], timeline.ORDER)
    batch_states = materialize(
        latest_per_batch.select("bike_id", "batch_id", new_position)
    )
    return (
        with_window_measures(
            batch_states, ["bike_id"], ["batch_id"], before=previous(F.struct("new"))
        )
        .withColumn("old", F.col("before.new"))
        .filter("NOT old <=> new")
        .selectExpr(
            "batch_id",
            "bike_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            *(
                f"{side}.{axis} AS {side}_{axis}"
                for side in ("old", "new")
                for axis in ("lat", "lon")
            ),
        )
    )


def rebuild_inventory(changes: DataFrame, batch_id: int) -> DataFrame:
    """Rebuild the free-bike inventory as of the end of ``batch_id`` from :func:`compute_batch_changes` output."""
    latest = last_per_key(
        changes.filter(F.col("batch_id") <= batch_id), ["bike_id"], ["batch_id"]
    )
    return latest.filter("change_type <> 'delete'").selectExpr(
        "bike_id", "new_lat AS lat", "new_lon AS lon"
    )


def _slice_timeline_for_date(events: DataFrame, day: date) -> tuple[DataFrame, Column]:
    """Return the events on ``day`` plus each bike's latest prior event, and a filter for that day's batches."""
    initial_state = timeline.last_rows(events.filter(F.col("ts") < day))
    day_events = events.filter(
        (F.col("ts") >= day) & (F.col("ts") < day + timedelta(days=1))
    )
    batches_per_day = clock.DAY // clock.BATCH_INTERVAL
    first_batch = (day - date(1970, 1, 1)).days * batches_per_day
    return initial_state.union(day_events), F.col("batch_id").between(
        first_batch, first_batch + batches_per_day - 1
    )


def inventory_change_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_date: str | None = None,
) -> DataFrame:
    """Append free-bike inventory changes to a change feed from which any past inventory can be rebuilt.

    Reruns are idempotent: stored changes aren't appended again. If late events have altered a batch, a correction is
    appended that supersedes or retracts the stored change.

    With ``only_date``, only that date's changes are computed, compared and returned. Earlier events are scanned, but
    not sorted, to find each bike's latest. A late event also alters its bike's next change, so backfill all dates from
    the event's date onwards.
    """
    events, batch_filter = timeline.read(spark, data_dir).drop("user_id"), F.lit(True)
    if only_date:
        events, batch_filter = _slice_timeline_for_date(
            events, date.fromisoformat(only_date)
        )
    changes = compute_batch_changes(events).filter(batch_filter)
    keep_latest = partial(last_per_key, keys=["batch_id", "bike_id"], order=["run_no"])
    history = MergedTable(
        spark, BatchOutput(spark, output).path("history"), _CHANGE_SCHEMA, keep_latest
    )

    def read_changes() -> DataFrame:
        return (
            history.read()
            .filter(batch_filter)
            .filter("change_type IS NOT NULL")
            .select(*changes.columns)
        )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "batch_id", "bike_id", F.struct(*changes.columns[2:]).alias(alias)
        )

    joined = pack_values(changes, "now").join(
        pack_values(read_changes(), "stored"), ["batch_id", "bike_id"], "full"
    )
    corrections = joined.filter("NOT now <=> stored").select(
        "batch_id", "bike_id", "now.*"
    )
    history.upsert(corrections.withColumn("run_no", F.lit(history.newest() + 1)))
    return read_changes()


def build_daily_snapshots(events: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of the free bikes for every date that has a timeline event."""
    dated = events.drop("user_id").withColumn("day", F.to_date("ts"))
    # Both the window partitions (one row per bike and date) and the broadcast are bounded by the number of dates.
    next_day = F.lead("day").over(Window.partitionBy("bike_id").orderBy("day"))
    return (
        last_per_key(dated, ["bike_id", "day"], timeline.ORDER)
        .withColumn(
            "through",
            F.coalesce(F.date_sub(next_day, 1), F.to_date(timeline.end(events))),
        )
        .filter(timeline.is_location())
        .selectExpr(
            "explode(sequence(day, through)) AS snapshot_date",
            "bike_id",
            "lat",
            "lon",
            "ts AS reported_ts",
        )
        .join(
            F.broadcast(dated.selectExpr("day AS snapshot_date").distinct()),
            "snapshot_date",
            "left_semi",
        )
    )


def inventory_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_date: str | None = None,
) -> DataFrame:
    """Write end-of-day snapshots of the free bikes; with ``only_date``, overwrite only that date's partition.

    ``snapshots`` holds the current version of each partition, and ``snapshots_history`` holds the replaced versions.
    """
    events = timeline.read(spark, data_dir)
    path = BatchOutput(spark, output).path("snapshots")
    if only_date:
        days = [date.fromisoformat(only_date)]
        snapshots = _build_snapshot(events, days[0])
    else:
        days = events.agg(F.collect_set(F.to_date("ts"))).first()[0]
        snapshots = build_daily_snapshots(events)
    fs = FileSystem(spark, path)
    staging = fs.claim(path, "_staging")
    snapshots.hint("rebalance", "snapshot_date").write.partitionBy(
        "snapshot_date"
    ).parquet(staging)
    for day in days:
        promote_staged(
            fs,
            *(
                f"{parent}/snapshot_date={day}"
                for parent in (staging, path, f"{path}_history")
            ),
        )
    fs.discard(staging)
    return spark.read.schema(_SNAPSHOT_SCHEMA).parquet(path).select(*snapshots.columns)


def _build_snapshot(events: DataFrame, day: date) -> DataFrame:
    history = events.filter(F.col("ts") < day + timedelta(days=1)).drop("user_id")
    free = timeline.last_rows(history).filter(
        timeline.is_location() & (F.to_date(timeline.end(history)) == day)
    )
    return free.select(
        F.lit(day).alias("snapshot_date"),
        "bike_id",
        "lat",
        "lon",
        F.col("ts").alias("reported_ts"),
    )


class PositionTable:
    """Each bike's latest position by event time. Upserts are idempotent and can be applied in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, _POSITION_SCHEMA, self._newest)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return df.groupBy("bike_id").agg(
            *(F.max(name).alias(name) for name in ("by_sender", "by_arrival"))
        )

    def upsert(self, locations: DataFrame) -> None:
        self._table.upsert(
            tables.filter_valid_rows(locations, "bike_id").select(
                "bike_id",
                F.struct(
                    clock.event_time().alias("event_ts"), "seq", "lat", "lon"
                ).alias("by_sender"),
                F.struct("ts", "seq").alias("by_arrival"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current positions; ``overruled`` flags bikes whose most recently received report was stale."""
        position_cols = [
            f"by_sender.{name}" for name in ("lat", "lon", "event_ts", "seq")
        ]
        return self._table.read().selectExpr(
            "bike_id", *position_cols, "by_sender.seq <> by_arrival.seq AS overruled"
        )


def inventory_late_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_date: str | None = None,
) -> DataFrame:
    """Upsert daily loads of reports by event time, so that a late, stale report can't overwrite a newer position."""
    locations = tables.read(spark, data_dir, "bike_locations")
    table = PositionTable(spark, BatchOutput(spark, output).path("positions"))
    if only_date:
        table.upsert(locations.filter(F.to_date("ts") == date.fromisoformat(only_date)))
    else:
        for load in timeline.split_backlog_and_last_day(locations):
            table.upsert(load)
    return table.read()


def inventory_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the saved inventory against each bike's first report to find missing, unknown and moved bikes."""
    messages = tables.topic_messages(spark, data_dir)
    reports = wire.filter_valid_records(
        wire.decode_topics(messages, {wire.LOCATION_TOPIC: wire.LOCATION})
    )
    first_reports = first_per_key(
        reports.select("bike_id", "lat", "lon", *BROKER_ORDER),
        ["bike_id"],
        BROKER_ORDER,
    )
    saved = read_saved_inventory(spark, data_dir).selectExpr(
        "bike_id", "lat AS saved_lat", "lon AS saved_lon"
    )
    reported = first_reports.selectExpr(
        "bike_id", "lat AS reported_lat", "lon AS reported_lon"
    )
    position_cols = ["saved_lat", "saved_lon", "reported_lat", "reported_lon"]
    distance = geo.distance(*position_cols)
    verdict = (
        F.when(F.col("saved_lat").isNull(), "not_saved")
        .when(F.col("reported_lat").isNull(), "never_reported")
        .when(distance > POSITION_TOLERANCE, "moved")
        .otherwise("agrees")
    )
    joined = saved.join(reported, "bike_id", "full")
    return joined.select(
        "bike_id", verdict.alias("verdict"), *position_cols, distance.alias("distance")
    )
