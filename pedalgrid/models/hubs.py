"""Place parking hubs using k-means clustering, for all regions in parallel."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import geo
from pedalgrid.operators.grouped import Arrays, apply_per_group, take
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize

HUBS_PER_REGION = 8
# A hub has converged once it is within this distance, in degrees, of the centroid of its requests.
CONVERGENCE_TOLERANCE = 0.0005
_GRID_RESOLUTION = 400
_RESTARTS = 4
_MAX_INIT_ITERATIONS = 100


def place_hubs(requests: DataFrame) -> DataFrame:
    """Return up to eight hubs per region, each with its assigned request count and sum of squared distances.

    Hubs are initialized from a grid summary of the region with at most ``_GRID_RESOLUTION ** 2`` weighted points.
    Lloyd's algorithm then refines them over all requests until they converge, usually in one iteration.
    """
    points = materialize(
        requests.groupBy("lat", "lon")
        .agg(F.count("*").alias("weight"))
        .select("*", *geo.region())
    )
    centroid = {
        axis: F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
        for axis in ("lat", "lon")
    }
    grid_keys = [
        F.floor(F.col(axis) * _GRID_RESOLUTION).alias(f"square_{axis}")
        for axis in centroid
    ]
    summary = points.groupBy(*geo.REGION_COLUMNS, *grid_keys).agg(
        F.sum("weight").alias("weight"),
        *(value.alias(axis) for axis, value in centroid.items()),
    )
    hubs = apply_per_group(
        summary,
        geo.REGION_COLUMNS,
        _initialize_hubs,
        "region_lat int, region_lon int, hub_lat double, hub_lon double",
    )

    region_window = Window.partitionBy(*geo.REGION_COLUMNS)
    while True:
        clusters = (
            _with_nearest_hub(points, hubs)
            .groupBy(*geo.REGION_COLUMNS, "hub_lat", "hub_lon")
            .agg(
                F.sum("weight").alias("requests"),
                F.sum(F.col("weight") * F.col("squared")).alias("cost"),
                F.count("*").alias("spots"),
                F.max(F.struct("squared", "lat", "lon")).alias("farthest"),
                *(value.alias(f"mean_{axis}") for axis, value in centroid.items()),
            )
        )
        # If a region has too few hubs, split its highest-cost clusters by adding a hub at each one's farthest point.
        cost_rank = F.row_number().over(
            region_window.orderBy(
                F.col("spots") == 1, F.desc("cost"), "hub_lat", "hub_lon"
            )
        )
        should_split = (F.col("spots") > 1) & (
            cost_rank <= HUBS_PER_REGION - F.count("*").over(region_window)
        )
        clusters = materialize(clusters.withColumn("splits", should_split))
        not_converged = (
            geo.distance("hub_lat", "hub_lon", "mean_lat", "mean_lon")
            > CONVERGENCE_TOLERANCE
        )
        if clusters.filter(not_converged | F.col("splits")).isEmpty():
            break
        new_hubs = clusters.filter("splits").select(
            *geo.REGION_COLUMNS, "farthest.lat", "farthest.lon"
        )
        hubs = clusters.selectExpr(
            *geo.REGION_COLUMNS, "mean_lat AS hub_lat", "mean_lon AS hub_lon"
        ).union(new_hubs)
    hub_no = F.row_number().over(region_window.orderBy("hub_lat", "hub_lon"))
    return clusters.select(
        *geo.REGION_COLUMNS,
        hub_no.alias("hub_no"),
        "hub_lat",
        "hub_lon",
        "requests",
        "cost",
    )


def _with_nearest_hub(points: DataFrame, hubs: DataFrame) -> DataFrame:
    # Safe to broadcast: there are 65,341 regions worldwide, each with at most eight hubs.
    hubs_by_region = F.broadcast(
        hubs.groupBy(*geo.REGION_COLUMNS).agg(
            F.collect_list(F.struct("hub_lat", "hub_lon")).alias("hubs")
        )
    )
    candidates = [
        F.coalesce(F.get("hubs", index), F.get("hubs", 0))
        for index in range(HUBS_PER_REGION)
    ]
    hub_distances = [
        F.struct(
            geo.squared_distance("lat", "lon", hub["hub_lat"], hub["hub_lon"]).alias(
                "squared"
            ),
            hub.alias("hub"),
        )
        for hub in candidates
    ]
    assignments = points.join(hubs_by_region, geo.REGION_COLUMNS).withColumn(
        "nearest", F.least(*hub_distances)
    )
    return assignments.select(*points.columns, "nearest.squared", "nearest.hub.*")


def _initialize_hubs(summary: Arrays) -> Arrays:
    summary = take(summary, np.lexsort((summary["square_lon"], summary["square_lat"])))
    points = np.c_[summary["lat"], summary["lon"]]
    rng = np.random.default_rng(0)
    _, hubs = min(
        (_k_means(points, summary["weight"], rng) for _ in range(_RESTARTS)),
        key=lambda run: run[0],
    )
    return {
        **{name: summary[name][: len(hubs)] for name in geo.REGION_COLUMNS},
        "hub_lat": hubs[:, 0],
        "hub_lon": hubs[:, 1],
    }


def _k_means(
    points: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) once and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < HUBS_PER_REGION and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_INIT_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        weight_sums, lat_sums, lon_sums = (
            np.bincount(labels, weights * factor) for factor in (1, *points.T)
        )
        previous, centroids = (
            centroids,
            np.c_[lat_sums, lon_sums][weight_sums > 0]
            / weight_sums[weight_sums > 0, None],
        )
        if (
            previous.shape == centroids.shape
            and np.abs(centroids - previous).max() < CONVERGENCE_TOLERANCE / 50
        ):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def parking_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose parking hubs for each region, close to where riders request bikes."""
    return place_hubs(tables.requests(spark, data_dir))
