"""Per-bike event timelines, the input to most fleet jobs.

A timeline holds a bike's location and match notice events, ordered by ``ts``, then kind (locations first), then
``seq``. A location marks the bike as free at that position; a notice marks it as in use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import (
    WindowMeasure,
    with_distinct_window_measures,
    following,
    previous,
)
from pedalgrid.operators.skew import last_per_key
from pedalgrid.sources import tables

LOCATION, NOTICE = 0, 1
ORDER = ["ts", "kind", "seq"]
SCHEMA = "seq bigint, ts timestamp_ntz, bike_id bigint, lat double, lon double, user_id string, kind int"


def is_location(kind_col: str = "kind") -> Column:
    return F.col(kind_col) == LOCATION


def is_notice(kind_col: str = "kind") -> Column:
    return F.col(kind_col) == NOTICE


def is_return() -> Column:
    """Check whether an event is a location sent by a rider rather than by the bike's tracker."""
    return is_location() & F.col("user_id").isNotNull()


def combine_logs(locations: DataFrame, notices: DataFrame) -> DataFrame:
    """Union the valid rows of both logs, batch or streaming. Redelivered events are not deduplicated."""
    columns = ["seq", "ts", "bike_id", "lat", "lon", "user_id"]
    events = locations.select(*columns, F.lit(LOCATION).alias("kind")).union(
        notices.select(*columns, F.lit(NOTICE))
    )
    return tables.filter_valid_rows(events, "bike_id")


def read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored location and notice logs and union them with :func:`combine_logs`."""
    return combine_logs(
        tables.read(spark, data_dir, "bike_locations"),
        tables.read(spark, data_dir, "match_notices"),
    )


def follow(rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Deduplicate events and compute window measures over each bike's timeline."""
    return with_distinct_window_measures(rows, ["bike_id"], ORDER, **measures)


def end(rows: DataFrame) -> Column:
    """Return the latest event timestamp as a scalar subquery."""
    return rows.agg(F.max("ts")).scalar()


def split_backlog_and_last_day(rows: DataFrame) -> list[DataFrame]:
    """Split a log into two batches: all dates but the last, backfilled by an initial run, and the last date."""
    _, max_micros = tables.get_time_range(rows)
    last_day_start = clock.from_micros(max_micros - max_micros % clock.DAY)
    return [
        rows.filter(F.col("ts") < last_day_start),
        rows.filter(F.col("ts") >= last_day_start),
    ]


def last_rows(rows: DataFrame) -> DataFrame:
    """Return the latest event for each bike."""
    return last_per_key(rows, ["bike_id"], ORDER)


def free_bikes(rows: DataFrame) -> DataFrame:
    """Return the bikes that are free as of their latest event."""
    return (
        last_rows(rows.drop("user_id"))
        .filter(is_location())
        .select("bike_id", "lat", "lon")
    )


def build_free_intervals(rows: DataFrame) -> DataFrame:
    """Return each bike's free intervals with its position, as ``since <= t < until`` in epoch microseconds."""
    return (
        follow(rows.drop("user_id"), next_ts=following(F.col("ts")))
        .filter(is_location())
        .select(
            "bike_id",
            "lat",
            "lon",
            clock.to_epoch_micros("ts").alias("since"),
            F.coalesce(clock.to_epoch_micros("next_ts"), F.lit(clock.MAX_MICROS)).alias(
                "until"
            ),
        )
        .filter("since < until")
    )


def compute_cell_deltas(rows: DataFrame) -> DataFrame:
    """Emit the map cell and a ``change`` of 1 when a bike becomes free there, or -1 when it stops being free there."""
    free_cell = F.when(is_location(), F.struct(*geo.cell()))
    deltas = F.array(
        F.struct(free_cell.alias("cell"), F.lit(1).alias("change")),
        F.struct(F.col("before.cell"), F.lit(-1).alias("change")),
    )
    return (
        follow(rows, before=previous(F.struct(free_cell.alias("cell"))))
        .filter(~free_cell.eqNullSafe(F.col("before.cell")))
        .select(*rows.columns, F.inline(deltas))
        .filter("cell IS NOT NULL")
        .select(*rows.columns, "cell.*", "change")
    )
