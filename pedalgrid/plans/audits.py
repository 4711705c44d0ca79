"""Audits of the live system against its own logs, and data quality checks on the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import (
    with_window_measures,
    as_of_join,
    following,
    previous,
    running_sum,
)
from pedalgrid.plans import timeline
from pedalgrid.plans.inventory import POSITION_TOLERANCE
from pedalgrid.plans.messages import NO_BIKE
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize

# A parked bike counts as moved if its reported position changes by more than this many degrees.
MOVE_THRESHOLD = 0.01
LATE_AFTER_S = 600
HEAVY_HITTER_SHARE = 0.015
_COUNTERS_PER_DAY = 4_000


def notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every published match refers to an available bike at its last position, and flag double assignments."""
    event = F.struct("kind", "ts", "lat", "lon", "user_id")
    events_df = timeline.follow(timeline.read(spark, data_dir), before=previous(event))
    is_taken = timeline.is_notice("before.kind")
    verdict = (
        F.when(F.col("before").isNull(), "unknown_bike")
        .when(is_taken, "already_taken")
        .when(
            geo.distance("lat", "lon", "before.lat", "before.lon") > POSITION_TOLERANCE,
            "wrong_position",
        )
        .otherwise("ok")
    )
    return events_df.filter(timeline.is_notice()).select(
        "seq",
        "bike_id",
        "user_id",
        verdict.alias("verdict"),
        F.col("before.ts").alias("previous_ts"),
        F.when(is_taken, F.col("before.user_id")).alias("previous_holder_id"),
    )


def return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every return came from the rider who held that bike, which the map page doesn't enforce."""
    handover = F.when(
        timeline.is_notice() | timeline.is_return(), F.struct("kind", "seq", "user_id")
    )
    handovers_df = (
        timeline.read(spark, data_dir).filter(handover.isNotNull()).drop("lat", "lon")
    )
    has_no_bike = F.col("bike_id") == NO_BIKE
    is_in_use = F.col("before.kind").eqNullSafe(timeline.NOTICE)
    verdict = (
        F.when(has_no_bike, "phantom")
        .when(~is_in_use, "not_in_use")
        .when(F.col("before.user_id") == F.col("user_id"), "ok")
        .otherwise("other_rider")
    )
    notice_seq = F.when(is_in_use & ~has_no_bike, F.col("before.seq"))
    returns_df = timeline.follow(handovers_df, before=previous(handover)).filter(
        timeline.is_location()
    )
    return returns_df.select(
        "seq",
        "bike_id",
        "user_id",
        verdict.alias("verdict"),
        notice_seq.alias("notice_seq"),
    )


def unrented_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes that moved without being rented; ``bounced`` flags one-off position errors."""
    event = F.struct("kind", "seq", "ts", "lat", "lon")
    events_df = timeline.follow(
        timeline.read(spark, data_dir).drop("user_id"),
        before=previous(event),
        after=following(event),
    )
    distance = geo.distance("lat", "lon", "before.lat", "before.lon")
    moved_back = (
        geo.distance("after.lat", "after.lon", "before.lat", "before.lon")
        <= POSITION_TOLERANCE
    )
    return events_df.filter(
        timeline.is_location()
        & timeline.is_location("before.kind")
        & (distance > MOVE_THRESHOLD)
    ).select(
        "seq",
        "bike_id",
        "ts",
        F.col("before.seq").alias("previous_seq"),
        distance.alias("distance"),
        clock.seconds_between("before.ts", "ts").alias("gap_s"),
        F.coalesce(timeline.is_location("after.kind") & moved_back, F.lit(False)).alias(
            "bounced"
        ),
    )


def holds(events_df: DataFrame) -> DataFrame:
    """Return notices that have a rider, with the timestamps of the bike's next event and next location report."""
    with_next_df = timeline.follow(
        events_df.drop("lat", "lon"),
        next_ts=following(F.col("ts")),
        recovered_ts=following(F.when(timeline.is_location(), F.col("ts"))),
    )
    return with_next_df.filter(timeline.is_notice() & F.col("user_id").isNotNull())


def multi_bike_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find riders who held several bikes at once, which happens because the matcher assigns one per button press."""
    deltas_df = (
        holds(timeline.read(spark, data_dir))
        .filter("next_ts IS DISTINCT FROM ts")
        .selectExpr("user_id", "stack(2, ts, 1, next_ts, -1) AS (ts, change)")
        .filter("ts IS NOT NULL")
        .groupBy("user_id", "ts")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    return (
        with_window_measures(
            materialize(deltas_df),
            ["user_id"],
            ["ts"],
            held=running_sum(F.col("change")),
        )
        .groupBy("user_id")
        .agg(
            F.sum("started").alias("holds"),
            F.max("held").alias("peak_bikes"),
            F.min_by("ts", F.struct(-F.col("held"), "ts")).alias("peak_ts"),
        )
        .filter("peak_bikes >= 2")
    )


def abandoned_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes whose rider disconnected while holding them, so that they could no longer be returned from the page."""
    disconnects_df = tables.once(
        tables.read(spark, data_dir, "presence_events").filter("kind = 'disconnect'"),
        "user_id",
    )
    holds_df = materialize(holds(timeline.read(spark, data_dir)))
    return (
        as_of_join(
            holds_df,
            disconnects_df.withColumn("left_ts", F.col("ts")),
            ["user_id"],
            "left_ts",
            forward=True,
        )
        .filter(F.col("left_ts") < F.coalesce("next_ts", clock.max_timestamp()))
        .select("seq", "bike_id", "user_id", "left_ts", "recovered_ts")
    )


def compute_feed_quality(feed_df: DataFrame, id_column: str) -> DataFrame:
    """Count a feed's duplicate, invalid, late and incorrectly timestamped messages per date."""
    checks = {
        "no_id": F.col(id_column).isNull(),
        "bad_position": ~F.coalesce(geo.is_valid_coordinate(), F.lit(False)),
        "no_clock": F.col("sent_ts").isNull(),
        "clock_ahead": F.col("sent_ts") > F.col("ts"),
        "late": clock.seconds_between(clock.event_time(), "ts") > LATE_AFTER_S,
    }
    flags = [condition.alias(name) for name, condition in checks.items()]
    return (
        feed_df.groupBy(F.to_date("ts").alias("feed_date"), "seq", *flags)
        .count()
        .groupBy("feed_date")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("messages"),
            *(F.count_if(F.col(name)).alias(name) for name in checks),
        )
    )


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, invalid, late and incorrectly timestamped message counts for each day and feed."""
    locations_df = compute_feed_quality(
        tables.read(spark, data_dir, "bike_locations"), "bike_id"
    )
    requests_df = compute_feed_quality(
        tables.read(spark, data_dir, "bike_requests"), "user_id"
    )
    return locations_df.selectExpr("'locations' AS feed", "*").union(
        requests_df.selectExpr("'requests'", "*")
    )


def chatty_bikes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter trackers in the location feed.

    A fixed-size frequent-items sketch, accurate to within 0.1% of the day's rows, avoids shuffling per-bike counts.
    """
    top_k_sql = (
        f"approx_top_k(bike_id, {int(2 / HEAVY_HITTER_SHARE)}, {_COUNTERS_PER_DAY})"
    )
    return (
        tables.read(spark, data_dir, "bike_locations")
        .filter("bike_id IS NOT NULL")
        .groupBy(F.to_date("ts").alias("report_date"))
        .agg(F.count("*").alias("day_rows"), F.expr(top_k_sql).alias("busiest"))
        .selectExpr("report_date", "inline(busiest) AS (bike_id, reports)", "day_rows")
        .filter(F.col("reports") > HEAVY_HITTER_SHARE * F.col("day_rows"))
    )
