"""Predict whether a returned bike will be picked up again soon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.models.holdout import Holdout
from pedalgrid.operators.ordered import following
from pedalgrid.operators.skew import salted_join
from pedalgrid.plans import timeline
from pedalgrid.plans.messages import NO_BIKE
from pedalgrid.sources.folders import materialize

PICKUP_HORIZON = 6 * clock.HOUR
# Weight of the overall pickup rate, as a pseudocount of returns per cell or hour.
_PRIOR_RETURNS = {"cell_rate": 10.0, "hour_rate": 100.0}


def labelled_returns(events: DataFrame) -> DataFrame:
    """Label each return in a timeline with whether the bike was ``taken`` within six hours. Excludes ``NO_BIKE``."""
    returns_and_notices = events.filter(
        (timeline.is_return() | timeline.is_notice()) & (F.col("bike_id") != NO_BIKE)
    )
    with_next_notice = timeline.follow(
        returns_and_notices,
        next_notice=following(F.when(timeline.is_notice(), F.col("ts"))),
    )
    is_taken = F.coalesce(
        F.col("next_notice") <= F.col("ts") + clock.micros_to_interval(PICKUP_HORIZON),
        F.lit(False),
    )
    return with_next_notice.filter(timeline.is_location()).select(
        "seq", "ts", "lat", "lon", is_taken.alias("taken")
    )


def predict_pickups(train_returns: DataFrame, returns: DataFrame) -> DataFrame:
    """Add a naive Bayes pickup ``probability``, scaling the prior odds by the map cell and hour likelihood ratios."""
    features = [*geo.cell(), F.hour("ts").alias("hour")]
    num_returns = F.count("*")
    num_pickups = F.count_if(F.col("taken"))
    prior_rate = train_returns.agg((num_pickups + 1) / (num_returns + 2)).first()[0]

    def compute_rates(rate_col: str, *keys: str) -> DataFrame:
        smoothed_rate = (num_pickups + _PRIOR_RETURNS[rate_col] * prior_rate) / (
            num_returns + _PRIOR_RETURNS[rate_col]
        )
        return (
            train_returns.select("taken", *features)
            .groupBy(*keys)
            .agg(smoothed_rate.alias(rate_col))
        )

    def to_odds(rate_col: str) -> Column:
        return F.coalesce(
            F.col(rate_col) / (1 - F.col(rate_col)),
            F.lit(prior_rate / (1 - prior_rate)),
        )

    posterior_odds = (
        to_odds("cell_rate") * to_odds("hour_rate") * ((1 - prior_rate) / prior_rate)
    )
    return (
        salted_join(
            returns.select("*", *features),
            compute_rates("cell_rate", *geo.CELL_COLUMNS),
            geo.CELL_COLUMNS,
            "left",
        )
        .join(F.broadcast(compute_rates("hour_rate", "hour")), "hour", "left")
        .select(
            *returns.columns,
            (posterior_odds / (1 + posterior_odds)).alias("probability")
        )
    )


def bike_pickup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which returned bikes will be picked up within six hours, so that staff collect only the rest."""
    events = timeline.read(spark, data_dir)
    split = Holdout.of(events)
    returns = materialize(labelled_returns(events))
    ts_micros = clock.to_epoch_micros("ts")
    # To avoid label leakage, train only on returns whose six-hour horizon ends before the cutoff.
    train_returns = returns.filter(ts_micros < split.cutoff - PICKUP_HORIZON)
    holdout_returns = returns.filter(
        ts_micros.between(split.cutoff, split.end - PICKUP_HORIZON)
    )
    return predict_pickups(train_returns, holdout_returns).select(
        "seq", "taken", "probability"
    )
