"""A week-ahead forecast of hourly requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.models.holdout import HELD_OUT_DAYS, Holdout
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize

# Weight of the fleet-wide daily profile, as a pseudocount of requests per region and time slot.
_PRIOR_REQUESTS = 20.0


def _time_slot() -> Column:
    """Return the hour of day, offset by 24 on weekends. ``hour`` counts from the epoch, which was a Thursday."""
    return F.expr("pmod(hour, 24) + if(pmod(floor(hour / 24), 7) IN (2, 3), 24, 0)")


def forecast(requests: DataFrame) -> DataFrame:
    """Forecast hourly requests per region for the holdout period, alongside the ``actual`` counts.

    Each region's hourly profile is shrunk towards the fleet-wide profile. The more requests a region has, the more
    weight its own profile gets.
    """
    split = Holdout.of(requests)
    first_hour = split.start // clock.HOUR
    cutoff_hour = split.cutoff // clock.HOUR
    hour = clock.period_index("ts", clock.HOUR).alias("hour")
    hourly_counts = materialize(
        requests.groupBy(*geo.region(), hour).agg(F.count("*").alias("actual"))
    )
    train_counts = hourly_counts.filter(F.col("hour") < cutoff_hour).withColumn(
        "slot", _time_slot()
    )

    calendar = requests.sparkSession.range(
        first_hour, max(first_hour, cutoff_hour)
    ).toDF("hour")
    hours_per_slot = calendar.groupBy(_time_slot().alias("slot")).agg(
        F.count("*").alias("hours")
    )
    fleet_profile = train_counts.groupBy("slot").agg(F.sum("actual").alias("fleet"))
    fleet_profile = fleet_profile.withColumn(
        "share", F.col("fleet") / train_counts.agg(F.sum("actual")).scalar()
    )
    observed_counts = train_counts.groupBy(*geo.REGION_COLUMNS, "slot").agg(
        F.sum("actual").alias("seen")
    )
    forecast_hours = F.sequence(
        F.lit(cutoff_hour).cast("bigint"), F.lit(cutoff_hour + HELD_OUT_DAYS * 24 - 1)
    )

    expected = F.col("total") * F.col("share")
    smoothed_rate = (
        expected
        / F.col("hours")
        * (F.col("seen") + _PRIOR_REQUESTS)
        / (expected + _PRIOR_REQUESTS)
    )
    mean_rate = F.col("total") / max(cutoff_hour - first_hour, 1)
    return (
        train_counts.groupBy(*geo.REGION_COLUMNS)
        .agg(F.sum("actual").alias("total"))
        .withColumn("hour", F.explode(forecast_hours))
        .withColumn("slot", _time_slot())
        .join(hours_per_slot.join(fleet_profile, "slot", "left"), "slot", "left")
        .join(observed_counts, [*geo.REGION_COLUMNS, "slot"], "left")
        .join(hourly_counts, [*geo.REGION_COLUMNS, "hour"], "left")
        .fillna(0, ["share", "seen", "actual"])
        .select(
            *geo.REGION_COLUMNS,
            clock.from_micros(F.col("hour") * clock.HOUR).alias("hour_start"),
            "actual",
            F.coalesce(smoothed_rate, mean_rate).alias("forecast"),
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly requests per region a week ahead, so that bikes can be deployed in time."""
    return forecast(tables.requests(spark, data_dir))
