"""Bike supply and demand metrics by map cell and region."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import with_window_measures, following, running_sum
from pedalgrid.plans import timeline
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import BatchOutput

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14


def _read_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.compute_cell_deltas(timeline.read(spark, data_dir).drop("user_id"))


def supply_demand_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly requests per map cell with the number of free bikes at the start of the hour."""
    hour = clock.period_index("ts", clock.HOUR)
    changes = _read_stock_changes(spark, data_dir).select(
        *geo.CELL_COLUMNS, (hour + 1).alias("hour"), "change"
    )
    requests = tables.requests(spark, data_dir).select(
        *geo.cell(), hour.alias("hour"), "user_id"
    )
    hourly = (
        changes.unionByName(requests, allowMissingColumns=True)
        .groupBy(*geo.CELL_COLUMNS, "hour")
        .agg(
            F.coalesce(F.sum("change"), F.lit(0)).alias("change"),
            F.count("user_id").alias("requests"),
            F.count_distinct("user_id").alias("riders"),
        )
    )
    # Aggregation leaves one row per cell and hour, so each window partition is small.
    stock = F.sum("change").over(Window.partitionBy(*geo.CELL_COLUMNS).orderBy("hour"))
    return (
        hourly.withColumns(
            {
                "free_bikes": stock,
                "hour_start": clock.from_micros(F.col("hour") * clock.HOUR),
            }
        )
        .filter("requests > 0")
        .withColumn("shortfall", F.expr("greatest(riders - free_bikes, 0)"))
        .select(
            *geo.CELL_COLUMNS,
            "hour_start",
            "requests",
            "riders",
            "free_bikes",
            "shortfall",
        )
    )


def stockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a map cell had run out of free bikes, and count the requests during each."""
    changes = _read_stock_changes(spark, data_dir).select(
        *geo.CELL_COLUMNS, "ts", "change", F.lit(0).alias("asked")
    )
    requests = tables.requests(spark, data_dir).select(
        *geo.cell(), "ts", F.lit(0), F.lit(1)
    )
    sums = [F.sum(name).alias(name) for name in ("change", "asked")]
    totals_by_ts = materialize(
        changes.union(requests).groupBy(*geo.CELL_COLUMNS, "ts").agg(*sums)
    )
    # Stockout and restock transitions alternate within a cell; a sentinel row closes the last open stockout.
    transitions = (
        with_window_measures(
            totals_by_ts,
            geo.CELL_COLUMNS,
            ["ts"],
            stock=running_sum(F.col("change")),
            so_far=running_sum(F.col("asked")),
        )
        .filter("change <> 0 AND stock IN (0, change)")
        .selectExpr(
            *geo.CELL_COLUMNS,
            "ts",
            "stock = 0 AS runs_out",
            "so_far - asked AS asked_before",
        )
    )
    sentinels = totals_by_ts.groupBy(*geo.CELL_COLUMNS).agg(
        clock.max_timestamp(), F.lit(False), F.sum("asked")
    )
    return (
        with_window_measures(
            materialize(transitions.union(sentinels)),
            geo.CELL_COLUMNS,
            ["ts"],
            refill=following(F.struct("ts", "asked_before")),
        )
        .filter("runs_out")
        .select(
            *geo.CELL_COLUMNS,
            F.col("ts").alias("start_ts"),
            F.nullif("refill.ts", clock.max_timestamp()).alias("end_ts"),
            (F.col("refill.asked_before") - F.col("asked_before")).alias("requests"),
        )
    )


def build_rider_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog ``sketch`` of user ids per region and date."""
    return requests.groupBy(*geo.region(), F.to_date("ts").alias("request_date")).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("sketch"),
    )


def rider_total_aggregates() -> list[Column]:
    """Return aggregates for total requests and approximate distinct riders over :func:`build_rider_sketches` rows."""
    return [
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("riders"),
    ]


def distinct_riders_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct riders requesting bikes by region and day, and store the sketches for other rollups."""
    sketches = BatchOutput(spark, output).table(
        "sketches", build_rider_sketches(tables.requests(spark, data_dir))
    )
    keys = [*geo.REGION_COLUMNS, "request_date"]
    grain = """CASE WHEN region_lat IS NULL THEN nvl2(request_date, 'day', 'all')
                    ELSE nvl2(request_date, 'region_day', 'region') END"""
    return (
        sketches.groupingSets([keys, geo.REGION_COLUMNS, ["request_date"], []], *keys)
        .agg(*rider_total_aggregates())
        .selectExpr(f"{grain} AS grain", *keys, "requests", "riders")
    )
