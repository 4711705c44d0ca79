"""User presence on the map page: sessions, peak concurrency, initial snapshots and the visit funnel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import (
    with_window_measures,
    following,
    previous,
    running_count,
    running_sum,
)
from pedalgrid.operators.skew import last_per_key, salted_join
from pedalgrid.plans import timeline
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize

# Presence event kinds, numbered in the order they apply when timestamps tie.
CONNECT, LOGIN, DISCONNECT = 1, 2, 3
_EVENT_KINDS = ["connect", "login", "disconnect"]
ORDER = ["ts", "step", "seq"]
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def steps(presence: DataFrame) -> DataFrame:
    """Filter presence events to known kinds and add each kind's ordinal as ``step``."""
    return presence.filter(F.col("kind").isin(_EVENT_KINDS)).withColumn(
        "step", F.array_position(F.lit(_EVENT_KINDS), F.col("kind")).cast("int")
    )


def parse_login_position() -> Column:
    """Parse the position entered at login into a struct of ``lat`` and ``lon``, or null if either is invalid."""
    lat, lon = (
        F.regexp_substr(F.get("coordinate", index), F.lit(_DECIMAL_PATTERN)).cast(
            "double"
        )
        for index in (0, 1)
    )
    return F.when(
        geo.is_valid_coordinate(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def spans(presence: DataFrame, start_kind: str) -> DataFrame:
    """Return each user's intervals ``opened_ts <= t < closed_ts`` from a ``start_kind`` event to the next disconnect."""
    boundary_events = tables.once(
        steps(presence.filter(F.col("kind").isin(start_kind, "disconnect"))),
        "user_id",
        "step",
    )
    is_disconnect = F.col("step") == DISCONNECT
    windowed = with_window_measures(
        boundary_events,
        ["user_id"],
        ORDER,
        was_closed=previous(is_disconnect),
        closed_ts=following(F.when(is_disconnect, F.col("ts"))),
    )
    is_interval_start = ~is_disconnect & F.coalesce("was_closed", F.lit(True))
    return windowed.filter(is_interval_start).select(
        "user_id", F.col("ts").alias("opened_ts"), "closed_ts"
    )


def _intervals_to_deltas(intervals: DataFrame) -> DataFrame:
    """Convert intervals to (``ts``, ``change``) rows: +1 at each start and -1 at each end."""
    deltas_expr = "inline(array(struct(opened_ts AS ts, 1 AS change), struct(closed_ts AS ts, -1 AS change)))"
    return intervals.selectExpr(deltas_expr).filter("ts IS NOT NULL")


def build_sessions(presence: DataFrame) -> DataFrame:
    """Return one row per session, from connect to disconnect, with its login count and latest user name."""
    events = tables.once(steps(presence), "user_id", "step", "user_name")
    is_connect = F.col("step") == CONNECT
    is_login = F.col("step") == LOGIN
    windowed = with_window_measures(
        events, ["user_id"], ORDER, was_open=previous(F.when(~is_login, is_connect))
    )
    # Keep connects only when no session is open, and other events only within an open session.
    session_events = materialize(
        windowed.filter(is_connect != F.coalesce("was_open", F.lit(False)))
    )
    return (
        with_window_measures(
            session_events, ["user_id"], ORDER, session_no=running_count(is_connect)
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("ts").alias("connect_ts"),
            F.max(F.when(F.col("step") == DISCONNECT, F.col("ts"))).alias(
                "disconnect_ts"
            ),
            F.count_if(is_login).alias("logins"),
            F.max(F.when(is_login, F.struct("ts", "seq", "user_name")))[
                "user_name"
            ].alias("user_name"),
        )
        .withColumn("duration_s", clock.seconds_between("connect_ts", "disconnect_ts"))
        .select(
            "user_id",
            "session_no",
            "connect_ts",
            "disconnect_ts",
            "duration_s",
            "logins",
            "user_name",
        )
    )


def presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize connects, logins and disconnects, returning each session's start, end and user name."""
    return build_sessions(tables.read(spark, data_dir, "presence_events"))


def online_user_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent users per hour, which determines the load of broadcasting to clients."""
    presence = tables.read(spark, data_dir, "presence_events")
    hour_markers = presence.select(
        clock.period_start("ts", clock.HOUR).alias("ts"), F.lit(0).alias("change")
    )
    deltas = (
        _intervals_to_deltas(spans(presence, "connect"))
        .union(hour_markers)
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("starts_hour"),
        )
    )
    return (
        with_window_measures(
            materialize(deltas), [], ["ts"], online=running_sum(F.col("change"))
        )
        .groupBy(clock.period_start("ts", clock.HOUR).alias("hour_start"))
        .agg(
            F.max(F.when(F.col("starts_hour"), F.col("online"))).alias("at_start"),
            F.max("online").alias("peak"),
            F.min_by("ts", F.struct(-F.col("online"), "ts")).alias("peak_ts"),
        )
    )


def listed_users(latest_events: DataFrame) -> DataFrame:
    """Return the logged-in users, given each user's latest login or disconnect event."""
    logins = latest_events.filter("kind = 'login'").withColumn(
        "position", parse_login_position()
    )
    return logins.selectExpr(
        "user_id", "user_name", "avatar", "position.*", "ts AS login_ts"
    )


def map_snapshot(
    spark: SparkSession, data_dir: str, moment: str = "2025-03-20 17:30:00"
) -> DataFrame:
    """Return the snapshot sent to a client connecting at ``moment``: all free bikes and logged-in users.

    The cutoff is inclusive. Users without a valid position are still listed.
    """
    within_cutoff = F.col("ts") <= F.lit(moment).cast("timestamp_ntz")
    bikes = timeline.last_rows(
        timeline.read(spark, data_dir).filter(within_cutoff).drop("user_id")
    )
    user_events = steps(
        tables.read(spark, data_dir, "presence_events").filter(
            within_cutoff & (F.col("kind") != "connect")
        )
    )
    users = listed_users(last_per_key(user_events, ["user_id"], ORDER)).selectExpr(
        "'user' AS kind",
        "user_id AS item_id",
        "lat",
        "lon",
        "login_ts AS since_ts",
        "user_name",
        "avatar",
    )
    return (
        bikes.filter(timeline.is_location())
        .selectExpr(
            "'bike' AS kind",
            "string(bike_id) AS item_id",
            "lat",
            "lon",
            "ts AS since_ts",
        )
        .unionByName(users, allowMissingColumns=True)
    )


def connect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the free bikes and logged-in users shown to each visitor on first connect.

    Bike events and logins become deltas to four running totals, which are sampled at each first connect. Positions
    are summed as decimals, so removing a bike cancels its contribution without floating-point error.
    """
    presence = tables.read(spark, data_dir, "presence_events")
    measures = {
        "bikes": F.lit(1),
        **{axis: F.col(axis).cast("decimal(17,14)") for axis in ("lat", "lon")},
    }
    is_free = timeline.is_location()
    contribution = F.struct(
        *(
            F.when(is_free, value).otherwise(0).alias(name)
            for name, value in measures.items()
        )
    )
    bike_deltas = (
        timeline.follow(
            timeline.read(spark, data_dir).drop("user_id"),
            before=previous(contribution),
        )
        .select(
            "ts",
            *(
                (contribution[name] - F.coalesce(f"before.{name}", F.lit(0))).alias(
                    name
                )
                for name in measures
            ),
        )
        .filter("bikes <> 0 OR lat <> 0 OR lon <> 0")
    )
    user_deltas = _intervals_to_deltas(spans(presence, "login")).withColumnRenamed(
        "change", "users"
    )
    first_connects = (
        presence.filter("kind = 'connect'")
        .groupBy("user_id")
        .agg(F.min("ts").alias("ts"))
    )
    events = bike_deltas.unionByName(user_deltas, True).unionByName(
        first_connects, True
    )
    # The row id is an arbitrary tiebreaker; it only allows a skewed timestamp to be split into chunks.
    tiebreakers = {
        "is_visitor": F.col("user_id").isNotNull(),
        "row_id": F.monotonically_increasing_id(),
    }
    totals = with_window_measures(
        materialize(events.withColumns(tiebreakers)),
        [],
        ["ts", *tiebreakers],
        **{f"total_{name}": running_sum(F.col(name)) for name in (*measures, "users")},
    )
    return totals.filter("is_visitor").selectExpr(
        "user_id",
        "ts AS connect_ts",
        "total_bikes AS free_bikes",
        "try_divide(double(total_lat), total_bikes) AS mean_lat",
        "try_divide(double(total_lon), total_bikes) AS mean_lon",
        "total_users AS listed_users",
    )


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new visitors who reach the login, request, match and return steps, to show drop-off."""
    presence = tables.read(spark, data_dir, "presence_events")
    events_by_step = {
        "logged_in": presence.filter("kind = 'login'"),
        "requested": tables.read(spark, data_dir, "bike_requests"),
        "served": tables.read(spark, data_dir, "match_notices"),
        "returned": tables.read(spark, data_dir, "bike_locations"),
    }
    step_users = (
        presence.filter("kind = 'connect'")
        .groupBy("user_id")
        .agg(F.min("ts").alias("reached_ts"))
    )
    step_users = step_users.withColumn("visit_date", F.to_date("reached_ts"))
    funnel = step_users.withColumn("step", F.lit("connected"))
    for step, events in events_by_step.items():
        step_users = (
            salted_join(
                tables.once(events.filter("user_id IS NOT NULL"), "user_id"),
                step_users,
                ["user_id"],
            )
            .filter("ts >= reached_ts")
            .groupBy("user_id", "visit_date")
            .agg(F.min("ts").alias("reached_ts"))
        )
        funnel = funnel.unionByName(step_users.withColumn("step", F.lit(step)))
    counts = (
        F.count_if(F.col("step") == step).alias(step)
        for step in ("connected", *events_by_step)
    )
    return funnel.groupBy("visit_date").agg(*counts)
