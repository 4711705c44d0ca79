"""Plan how staff should rebalance available bikes to match demand.

Bikes and requests are first aggregated by map cell. A region has at most 10,000 cells, which bounds the size of every
downstream window and task regardless of the region's traffic.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import geo
from pedalgrid.operators.grouped import Arrays, apply_per_group, take
from pedalgrid.operators.transport import solve_min_cost_transport
from pedalgrid.plans import timeline
from pedalgrid.sources import tables

# Maximum fraction by which a plan's total distance may exceed the optimum, regardless of region size.
OPTIMALITY_GAP = 0.04
_MOVES_SCHEMA = "from_cell_lat int, from_cell_lon int, to_cell_lat int, to_cell_lon int, bikes bigint"


def compute_surpluses(bikes: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each cell's bike surplus over its target, apportioned by requests using the largest remainder method."""
    bike_rows = bikes.select(
        *geo.cell(), F.lit(1).alias("bikes"), F.lit(0).alias("requests")
    )
    cell_counts = (
        bike_rows.union(requests.select(*geo.cell(), F.lit(0), F.lit(1)))
        .groupBy(*geo.CELL_COLUMNS)
        .agg(F.sum("bikes").alias("bikes"), F.sum("requests").alias("requests"))
        .withColumns(
            {
                name: F.floor(F.col(cell) / geo.CELLS_PER_DEGREE)
                for name, cell in zip(geo.REGION_COLUMNS, geo.CELL_COLUMNS)
            }
        )
    )
    region_window = Window.partitionBy(*geo.REGION_COLUMNS)
    num_unallocated = F.col("fleet") - F.sum("whole").over(region_window)
    gets_extra_bike = (
        F.row_number().over(
            region_window.orderBy(F.desc("remainder"), *geo.CELL_COLUMNS)
        )
        <= num_unallocated
    )
    return (
        cell_counts.withColumns(
            {
                "fleet": F.sum("bikes").over(region_window),
                "demand": F.sum("requests").over(region_window),
            }
        )
        .filter("demand > 0")
        .withColumn(
            "claim",
            F.col("fleet").cast("decimal(18,0)")
            * F.col("requests").cast("decimal(18,0)"),
        )
        .selectExpr("*", "claim div demand AS whole", "claim % demand AS remainder")
        .select(
            *geo.REGION_COLUMNS,
            *geo.CELL_COLUMNS,
            (F.col("bikes") - F.col("whole") - gets_extra_bike.cast("int")).alias(
                "surplus"
            )
        )
    )


def plan_moves(
    bikes: DataFrame, requests: DataFrame, gap: float = OPTIMALITY_GAP
) -> DataFrame:
    """Plan moves that bring every cell to its target, within a relative ``gap`` of each region's minimum distance."""
    imbalanced_cells = compute_surpluses(bikes, requests).filter("surplus <> 0")
    return apply_per_group(
        imbalanced_cells,
        geo.REGION_COLUMNS,
        partial(_plan_region_moves, gap),
        _MOVES_SCHEMA,
    )


def _plan_region_moves(gap: float, cells: Arrays) -> Arrays:
    cells = take(cells, np.lexsort((cells["cell_lon"], cells["cell_lat"])))
    # A seeded random permutation of the cells gives the solver a much better initial solution than row-major order.
    cells = take(cells, np.random.default_rng(0).permutation(len(cells["surplus"])))
    coords = np.c_[cells["cell_lat"], cells["cell_lon"]]
    surplus = cells["surplus"]
    sources = coords[surplus > 0]
    sinks = coords[surplus < 0]
    moves, _ = solve_min_cost_transport(
        sources, surplus[surplus > 0], sinks, -surplus[surplus < 0], gap
    )
    from_cells = sources[moves[:, 0]]
    to_cells = sinks[moves[:, 1]]
    return {
        "from_cell_lat": from_cells[:, 0],
        "from_cell_lon": from_cells[:, 1],
        "to_cell_lat": to_cells[:, 0],
        "to_cell_lon": to_cells[:, 1],
        "bikes": moves[:, 2],
    }


def rebalancing_plan(
    spark: SparkSession, data_dir: str, gap: float = OPTIMALITY_GAP
) -> DataFrame:
    """Plan moves that match each region's available bikes to demand, by default within 4% of the minimum distance."""
    return plan_moves(
        timeline.free_bikes(timeline.read(spark, data_dir)),
        tables.requests(spark, data_dir),
        gap,
    )
