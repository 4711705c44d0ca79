"""Fleet jobs: current bike status, status history, utilization, idle bikes and map tiles."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.circles import count_nearby_since
from pedalgrid.operators.ordered import (
    with_window_measures,
    following,
    previous,
    running_sum,
)
from pedalgrid.operators.skew import last_per_key
from pedalgrid.plans import timeline
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize, materialize_all
from pedalgrid.sources.stores import MergedTable, BatchOutput, VersionedLog

IDLE_AFTER_S = 48 * 3600
NEARBY_RADIUS = 0.005
ZOOM_LEVELS = range(8, 17)
_STATE_COLUMNS = ["status", "lat", "lon", "holder_id"]
_HISTORY_SCHEMA = (
    "bike_id bigint, version_no bigint, status string, lat double, lon double, holder_id string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def with_state(events: DataFrame) -> DataFrame:
    """Add the bike's ``status`` and ``holder_id`` after each timeline event."""
    status = F.when(timeline.is_notice(), "in_use").otherwise("free")
    return events.withColumns(
        {"status": status, "holder_id": F.when(timeline.is_notice(), F.col("user_id"))}
    )


def bike_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's current status (free or in use), last known position and holder."""
    latest = with_state(timeline.last_rows(timeline.read(spark, data_dir)))
    return latest.select("bike_id", *_STATE_COLUMNS, F.col("ts").alias("last_ts"))


class StatusHistory:
    """SCD Type 2 history of bike states, built from loads that may overlap or arrive out of order.

    A late event can split an existing version, so every load is retained and a bike's versions are recomputed from its
    earliest new event onwards. Adding events never reduces the version count, so no deletes are needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        keep_latest = partial(
            last_per_key, keys=["bike_id", "version_no"], order=["load_no"]
        )
        self._versions = MergedTable(
            spark,
            f"{path}/versions",
            f"{_HISTORY_SCHEMA}, load_no int",
            keep_latest,
            tiers=1,
        )
        self._loads = VersionedLog(spark, f"{path}/loads", timeline.SCHEMA)

    def read(self) -> DataFrame:
        return self._versions.read().drop("load_no")

    def load(self, events: DataFrame) -> None:
        """Deduplicate events against earlier loads and merge them in, after completing any interrupted load."""
        existing = self._loads.read().filter(
            F.col("ts").between(*map(clock.from_micros, tables.get_time_range(events)))
        )
        self._loads.commit(events.join(existing, ["kind", "seq"], "left_anti"))
        for load_no in self._loads.numbers():
            if load_no > self._versions.newest():
                self._versions.upsert(
                    self._rebuilt(load_no).withColumn("load_no", F.lit(load_no)),
                    load_no,
                )

    def _rebuilt(self, load_no: int) -> DataFrame:
        load = self._loads.read([load_no])
        affected_bikes = materialize(
            load.groupBy("bike_id").agg(F.min("ts").alias("since"))
        )
        recent = self._loads.read(range(load_no)).filter(
            F.col("ts") >= clock.from_micros(tables.get_time_range(load)[0])
        )
        to_replay = (
            recent.join(affected_bikes, "bike_id").filter("ts >= since").drop("since")
        )
        stored = self._versions.read(keys=affected_bikes.select("bike_id")).join(
            affected_bikes, "bike_id"
        )
        # Seed each bike with its last version before the new events, weighted by version_no so numbering continues.
        seeds = last_per_key(
            stored.filter("valid_from < since"), ["bike_id"], ["version_no"]
        )
        seeds = seeds.selectExpr(
            "bike_id",
            *_STATE_COLUMNS,
            "valid_from AS ts",
            "-1 AS kind",
            "0L AS seq",
            "version_no",
        )

        def to_states(df: DataFrame) -> DataFrame:
            return with_state(df).selectExpr(
                "bike_id", *_STATE_COLUMNS, *timeline.ORDER, "1L AS weight"
            )

        state_rows = to_states(load).union(
            materialize(to_states(to_replay).union(seeds))
        )
        state = F.struct(*_STATE_COLUMNS)
        changes = timeline.follow(state_rows, before=previous(state)).filter(
            ~state.eqNullSafe(F.col("before"))
        )
        measures = {
            "version_no": running_sum(F.col("weight")),
            "valid_to": following(F.col("ts")),
        }
        versions = with_window_measures(
            materialize(changes.drop("before")), ["bike_id"], timeline.ORDER, **measures
        )
        return versions.withColumnRenamed("ts", "valid_from")


def bike_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each bike's states as validity intervals to support point-in-time lookups.

    Running on an existing history merges in missing events, however late, and closes the versions they supersede.
    """
    history = StatusHistory(spark, BatchOutput(spark, output).path("history"))
    for load in timeline.split_backlog_and_last_day(timeline.read(spark, data_dir)):
        history.load(load)
    return history.read()


def bike_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds in use, seconds free and match count per bike and day, up to the last logged event."""
    events = timeline.read(spark, data_dir).select("bike_id", *timeline.ORDER)
    daily_intervals = (
        timeline.follow(events, next_ts=following(F.col("ts")))
        .withColumn("next_ts", F.coalesce("next_ts", timeline.end(events)))
        .withColumn(
            "usage_date", F.explode(F.sequence(F.to_date("ts"), F.to_date("next_ts")))
        )
    )
    midnight = F.unix_date("usage_date").cast("bigint") * clock.DAY
    duration = F.least(
        clock.to_epoch_micros("next_ts"), midnight + clock.DAY
    ) - F.greatest(clock.to_epoch_micros("ts"), midnight)

    def sum_seconds(condition: Column) -> Column:
        return F.sum(F.when(condition, duration).otherwise(0)) / clock.SECOND

    return daily_intervals.groupBy("bike_id", "usage_date").agg(
        sum_seconds(timeline.is_notice()).alias("in_use_s"),
        sum_seconds(timeline.is_location()).alias("free_s"),
        F.count_if(
            timeline.is_notice() & (F.to_date("ts") == F.col("usage_date"))
        ).alias("matches"),
    )


def idle_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes that have been free for at least two days, with the count of nearby requests in that time."""
    events = timeline.read(spark, data_dir).drop("user_id")
    became_free = timeline.is_location() & ~F.col("before").eqNullSafe(
        timeline.LOCATION
    )
    idle = (
        timeline.follow(events, before=previous(F.col("kind")))
        .groupBy("bike_id")
        .agg(
            F.max(F.struct(*timeline.ORDER, "lat", "lon")).alias("last"),
            F.max(F.when(became_free, F.col("ts"))).alias("idle_since"),
        )
        .filter(timeline.is_location("last.kind"))
        .filter(
            clock.seconds_between("idle_since", timeline.end(events)) >= IDLE_AFTER_S
        )
        .select("bike_id", "last.lat", "last.lon", "idle_since")
    )
    idle, requests = materialize_all(
        idle, tables.requests(spark, data_dir).select("seq", "ts", "lat", "lon")
    )
    probes = idle.selectExpr("bike_id AS probe_id", "lat", "lon", "idle_since AS ts")
    nearby_counts = count_nearby_since(probes, requests, NEARBY_RADIUS).toDF(
        "bike_id", "requests_nearby"
    )
    return idle.join(nearby_counts, "bike_id", "left").fillna({"requests_nearby": 0})


def aggregate_map_tiles(bikes: DataFrame) -> DataFrame:
    """Aggregate bikes per Web Mercator tile at the maximum zoom level, then roll up to the coarser levels."""
    max_zoom = ZOOM_LEVELS[-1]
    grid_size = 2 ** ZOOM_LEVELS[-1]
    normalized = {
        "x": (F.col("lon") + 180) / 360,
        "y": (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2,
    }
    tile_indexes = [
        F.floor(
            F.least(F.greatest(coord * grid_size, F.lit(0)), F.lit(grid_size - 1))
        ).alias(axis)
        for axis, coord in normalized.items()
    ]
    tile_totals = bikes.groupBy(*tile_indexes).agg(
        F.count("*").alias("bikes"),
        F.sum("lat").alias("lat"),
        F.sum("lon").alias("lon"),
        F.min("bike_id").alias("least"),
    )
    return (
        tile_totals.withColumn("zoom", F.explode(F.lit(list(ZOOM_LEVELS))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}")
                for axis in normalized
            ),
        )
        .agg(
            F.sum("bikes").alias("bikes"),
            (F.sum("lat") / F.sum("bikes")).alias("mean_lat"),
            (F.sum("lon") / F.sum("bikes")).alias("mean_lon"),
            F.min("least").alias("min_bike_id"),
        )
    )


def free_bike_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the free bikes into map tiles at zoom levels 8 to 16, so that the UI can render a large fleet."""
    bikes = timeline.free_bikes(timeline.read(spark, data_dir))
    return BatchOutput(spark, output).table(
        "tiles", aggregate_map_tiles(bikes), ["zoom"]
    )
