"""Predict ride durations and destinations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import geo
from pedalgrid.models.holdout import Holdout
from pedalgrid.operators.skew import salted_join
from pedalgrid.plans import timeline
from pedalgrid.plans.rides import get_returned_rides
from pedalgrid.sources.folders import materialize

TOP_K_DESTINATIONS = 3
# Unlocking and parking take about as long as riding this many degrees.
_HANDLING_OVERHEAD = 0.0025
_BANDS_PER_DOUBLING = 4
_MIN_RIDES_PER_BAND = 5
# Smoothing weight of the regional prior, as a pseudo-count of rides.
_PRIOR_RIDES = 10.0


def _split_rides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events = timeline.read(spark, data_dir)
    split = Holdout.of(events)
    rides = materialize(get_returned_rides(events))
    return rides.filter(split.is_past("end_ts")), rides.filter(
        ~split.is_past("start_ts")
    )


def _effective_distance() -> Column:
    """Return a ride's straight-line distance in degrees of latitude, plus the unlocking and parking overhead."""
    east_offset = (F.col("end_lon") - F.col("start_lon")) * F.cos(
        F.radians("start_lat")
    )
    return (
        F.hypot(F.col("end_lat") - F.col("start_lat"), east_offset) + _HANDLING_OVERHEAD
    )


def predict_durations(training_rides: DataFrame, rides: DataFrame) -> DataFrame:
    """Add ``predicted_s``: effective distance times the median pace of training rides in the same distance band.

    Medians are robust to rides that appear to last days because of a missing return event. Bands are logarithmic, so
    fewer than a hundred cover every distance on the globe.
    """
    band = F.floor(F.log2(_effective_distance()) * _BANDS_PER_DOUBLING).alias("band")
    median_pace = F.percentile_approx(F.col("duration_s") / _effective_distance(), 0.5)
    paces = training_rides.groupBy(band).agg(
        F.when(F.count("*") >= _MIN_RIDES_PER_BAND, median_pace).alias("pace")
    )
    median_duration = training_rides.agg(
        F.percentile_approx("duration_s", 0.5)
    ).scalar()
    predicted = F.coalesce(
        F.col("pace") * _effective_distance(), median_duration, F.lit(0.0)
    ).alias("predicted_s")
    return (
        rides.select("*", band)
        .join(F.broadcast(paces), "band", "left")
        .select(*rides.columns, predicted)
    )


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ride duration from the ride's origin and the destination that the rider enters."""
    return predict_durations(*_split_rides(spark, data_dir)).select(
        "seq", "duration_s", "predicted_s"
    )


def predict_destinations(training_rides: DataFrame, rides: DataFrame) -> DataFrame:
    """Add ``guesses``: the most likely destination cells given a ride's origin cell and whether it starts before noon.

    Counts are smoothed towards the origin region's distribution, which is also the fallback for unseen origins.
    """
    destination_keys = ["end_cell_lat", "end_cell_lon"]
    origin_keys = [*geo.REGION_COLUMNS, *geo.CELL_COLUMNS, "morning"]
    features = [
        *geo.region("start_lat", "start_lon"),
        *geo.cell("start_lat", "start_lon"),
        (F.hour("start_ts") < 12).alias("morning"),
    ]

    def select_top_k(
        scored: DataFrame, keys: list[str], score_column: str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(score_column), *destination_keys)
        )
        return scored.withColumn("place", rank).filter(
            F.col("place") <= TOP_K_DESTINATIONS
        )

    def concat_ranked_cells(
        ranked: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        cells = F.sort_array(
            F.collect_list(
                F.struct("place", F.concat_ws(":", *destination_keys).alias("cell"))
            )
        )["cell"]
        return ranked.groupBy(*keys).agg(F.array_join(cells, ",").alias(output_column))

    counts = materialize(
        training_rides.groupBy(
            *features, *geo.cell("end_lat", "end_lon", "end_")
        ).count()
    )
    shares = counts.groupBy(*geo.REGION_COLUMNS, *destination_keys).agg(
        F.sum("count").alias("share")
    )
    shares = shares.withColumn(
        "share",
        F.col("share") / F.sum("share").over(Window.partitionBy(*geo.REGION_COLUMNS)),
    )
    regional_top_k = select_top_k(shares, geo.REGION_COLUMNS, "share")
    # A destination never seen from an origin can be in its top k only if it is in the region's top k.
    prior_candidates = (
        counts.select(*origin_keys)
        .distinct()
        .join(regional_top_k, geo.REGION_COLUMNS)
        .withColumn("count", F.lit(0))
    )
    scores = (
        counts.join(shares, [*geo.REGION_COLUMNS, *destination_keys])
        .unionByName(prior_candidates.drop("place"))
        .groupBy(*origin_keys, *destination_keys)
        .agg(F.max(F.col("count") + _PRIOR_RIDES * F.col("share")).alias("score"))
    )
    ride_features = rides.select("*", *features)
    predictions = (
        ride_features.select(*origin_keys)
        .distinct()
        .join(
            concat_ranked_cells(
                select_top_k(scores, origin_keys, "score"), origin_keys, "local"
            ),
            origin_keys,
            "left",
        )
        .join(
            concat_ranked_cells(regional_top_k, geo.REGION_COLUMNS, "regional"),
            geo.REGION_COLUMNS,
            "left",
        )
        .select(
            *origin_keys, F.coalesce("local", "regional", F.lit("")).alias("guesses")
        )
    )
    return salted_join(ride_features, predictions, origin_keys).select(
        *rides.columns, "guesses"
    )


def ride_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the grid cells where a newly rented bike is most likely to be returned."""
    predictions = predict_destinations(*_split_rides(spark, data_dir))
    return predictions.select("seq", *geo.cell("end_lat", "end_lon", "end_"), "guesses")
