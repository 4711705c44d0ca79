"""Rank bikes by their tracker fault indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import (
    with_window_measures,
    following,
    previous,
    running_count,
)
from pedalgrid.plans import timeline
from pedalgrid.plans.audits import LATE_AFTER_S, MOVE_THRESHOLD
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize

# Fault -> (indicator SQL, minimum spread). The minimum keeps a low-variance fleet from inflating small deviations.
_FAULT_INDICATORS = {
    "flooding": ("ln(reports_per_day)", 0.25),
    "silences": ("ln(1 + longest_silence_h)", 0.25),
    "clock": ("clock_error_share", 0.05),
    "position": ("position_error_share", 0.05),
}
_FAULT_SCORE_THRESHOLD = 3.0


def compute_fault_indicators(locations: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute the report rate, longest reporting gap while parked, and error rates of each bike that has reports."""
    columns = ["seq", "ts", "bike_id", "user_id"]
    position = F.when(geo.is_valid_coordinate(), F.struct("lat", "lon"))
    lag = clock.seconds_between(clock.event_time(), "ts")
    has_clock_error = (
        F.col("sent_ts").isNull()
        | (F.col("sent_ts") > F.col("ts"))
        | (lag > LATE_AFTER_S)
    )
    events = (
        locations.select(
            *columns,
            F.lit(timeline.LOCATION).alias("kind"),
            position.alias("spot"),
            has_clock_error.alias("off"),
        )
        .union(notices.select(*columns, F.lit(timeline.NOTICE), position, F.lit(False)))
        .filter("bike_id IS NOT NULL")
    )
    known_state = F.when(
        F.col("spot").isNotNull() | timeline.is_notice(), F.struct("kind", "spot")
    )
    windowed = timeline.follow(
        events, before=previous(known_state), next_ts=following(F.col("ts"))
    )

    is_report = timeline.is_location() & F.col("user_id").isNull()
    displacement = geo.distance(
        "spot.lat", "spot.lon", "before.spot.lat", "before.spot.lon"
    )
    has_position_error = F.col("spot").isNull() | (
        timeline.is_location("before.kind") & (displacement > MOVE_THRESHOLD)
    )
    days = F.greatest(
        clock.seconds_between(F.min("ts"), F.max("next_ts")) / 86_400, F.lit(1.0)
    )
    gap_hours = F.when(
        timeline.is_location(), clock.seconds_between("ts", "next_ts") / 3_600
    )
    return (
        windowed.withColumn("next_ts", F.coalesce("next_ts", timeline.end(events)))
        .groupBy("bike_id")
        .agg(
            F.count_if(is_report).alias("reports"),
            (F.count_if(is_report) / days).alias("reports_per_day"),
            F.max(gap_hours).alias("longest_silence_h"),
            F.try_divide(
                F.count_if(is_report & F.col("off")), F.count_if(is_report)
            ).alias("clock_error_share"),
            F.try_divide(
                F.count_if(is_report & has_position_error), F.count_if(is_report)
            ).alias("position_error_share"),
        )
        .filter("reports > 0")
    )


def compute_fault_scores(indicators: DataFrame) -> DataFrame:
    """Add ``score``, ``repair_rank`` and, for outliers, ``main_fault`` to :func:`compute_fault_indicators` output.

    Each indicator becomes a robust z-score relative to the fleet median, clipped below at zero, and the score is
    the L2 norm of those z-scores. Quartiles are used because faulty trackers would distort a mean.
    """
    indicators = materialize(indicators)
    quartile_exprs = [
        F.percentile_approx(F.expr(sql), [0.25, 0.5, 0.75])
        for sql, _ in _FAULT_INDICATORS.values()
    ]
    quartile_row = indicators.agg(*quartile_exprs).first()
    z_scores = {}
    for (fault, (sql, min_spread)), quartiles in zip(
        _FAULT_INDICATORS.items(), quartile_row
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        z_scores[fault] = F.greatest(
            (F.expr(sql) - median) / max((q3 - q1) / 1.349, min_spread), F.lit(0.0)
        )
    faults = [
        F.struct(value.alias("excess"), F.lit(fault).alias("fault"))
        for fault, value in z_scores.items()
    ]
    top_fault = F.greatest(*faults)
    score = F.sqrt(sum(value * value for value in z_scores.values()))
    scored = indicators.withColumns(
        {
            "score": score,
            "main_fault": F.when(
                top_fault["excess"] >= _FAULT_SCORE_THRESHOLD, top_fault["fault"]
            ),
            "health": -score,
        }
    )
    return with_window_measures(
        scored, [], ["health", "bike_id"], repair_rank=running_count()
    ).drop("health")


def tracker_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bike's tracker for repair by its report rate, reporting gaps, clock errors and position jumps."""
    locations, notices = (
        tables.read(spark, data_dir, name)
        for name in ("bike_locations", "match_notices")
    )
    return compute_fault_scores(compute_fault_indicators(locations, notices))
