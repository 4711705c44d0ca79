"""Build rides, each from a match notice to the bike's next event, and analyze how they redistribute the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import with_window_measures, following, running_count
from pedalgrid.operators.walks import compute_pagerank
from pedalgrid.plans import timeline
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import BatchOutput

DAMPING_FACTOR = 0.85
_FLOW_KEYS = ["from_cell_lat", "from_cell_lon", "to_cell_lat", "to_cell_lon"]
_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# The quantile sketch's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def build_rides(bike_events: DataFrame) -> DataFrame:
    """Return one ride per match notice in a timeline, with its outcome, end position and end time."""
    with_next_event = timeline.follow(
        bike_events, after=following(F.struct("kind", "ts", "lat", "lon", "user_id"))
    )
    outcome = (
        F.when(F.col("after").isNull(), "open")
        .when(timeline.is_notice("after.kind"), "reassigned")
        .when(F.col("after.user_id").isNull(), "reported")
        .otherwise("returned")
    )
    return (
        with_next_event.filter(timeline.is_notice())
        .withColumn("stop", F.when(timeline.is_location("after.kind"), F.col("after")))
        .select(
            "seq",
            "bike_id",
            "user_id",
            *(F.col(name).alias(f"start_{name}") for name in ("ts", "lat", "lon")),
            outcome.alias("outcome"),
            *(
                F.col(f"stop.{name}").alias(f"end_{name}")
                for name in ("ts", "lat", "lon")
            ),
            clock.seconds_between("ts", "stop.ts").alias("duration_s"),
            geo.distance("lat", "lon", "stop.lat", "stop.lon").alias("distance"),
        )
    )


def get_returned_rides(bike_events: DataFrame) -> DataFrame:
    """Return the rides that ended with a rider returning the bike."""
    return build_rides(bike_events).filter("outcome = 'returned'")


def rides(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build rides from the bike timeline and write them partitioned by start date."""
    rides_df = build_rides(timeline.read(spark, data_dir)).withColumn(
        "start_date", F.to_date("start_ts")
    )
    return (
        BatchOutput(spark, output)
        .table("rides", rides_df, ["start_date"])
        .drop("start_date")
    )


def _read_ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cell_cols = [
        *geo.cell("start_lat", "start_lon", "from_"),
        *geo.cell("end_lat", "end_lon", "to_"),
    ]
    return get_returned_rides(timeline.read(spark, data_dir)).select(
        *cell_cols, "seq", "user_id", "duration_s"
    )


def ride_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides between map cells into an origin-destination table for planning.

    The exact median is computed by rank because the built-in median collects all of a group's values in one task.
    """
    ride_cells = materialize(_read_ride_cells(spark, data_dir))
    flows = ride_cells.groupBy(*_FLOW_KEYS).agg(
        F.count("*").alias("rides"),
        F.count_distinct("user_id").alias("riders"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    median_ranks = flows.withColumn(
        "place", F.expr("explode(array((rides + 1) div 2, rides div 2 + 1))")
    )
    ranked = with_window_measures(
        ride_cells, _FLOW_KEYS, ["duration_s", "seq"], place=running_count()
    )
    median = F.avg("duration_s").alias("median_duration_s")
    return (
        median_ranks.join(ranked, [*_FLOW_KEYS, "place"])
        .groupBy(*flows.columns)
        .agg(median)
    )


def ride_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ride duration quantiles for each region and hour of the day."""
    quantiles = F.percentile_approx(
        "duration_s", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_returned_rides(timeline.read(spark, data_dir))
        .groupBy(
            *geo.region("start_lat", "start_lon"),
            F.hour("start_ts").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("rides"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def bike_drift_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run distribution of bikes over map cells with PageRank, assuming ride patterns hold."""
    endpoint_cols = {
        "source": geo.encode_cell_id(*_FLOW_KEYS[:2]),
        "target": geo.encode_cell_id(*_FLOW_KEYS[2:]),
    }
    edges = (
        _read_ride_cells(spark, data_dir)
        .withColumns(endpoint_cols)
        .groupBy(*endpoint_cols)
        .agg(F.count("*").alias("weight"))
    )
    return compute_pagerank(edges, DAMPING_FACTOR).select(
        *geo.decode_cell_id("node"),
        "share",
        F.col("weight_out").alias("rides_out"),
        F.col("weight_in").alias("rides_in"),
    )
