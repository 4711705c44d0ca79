"""Split a map into spatial partitions of roughly equal size in a single pass, regardless of data skew.

The map is bisected recursively, alternating latitude and longitude, wherever a sample shows it is oversized. Each
partition is a contiguous range of the Z-order curve, so items are assigned by binary search. Outliers get their own
partitions and don't inflate those of a town. The sample only affects partitioning, never the results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With fewer concurrent items than this, an oversized tile is better split by time.
HIGH_CONCURRENCY_THRESHOLD = 64
_BITS_PER_AXIS = 26
_DRAWS_PER_PIECE, _MAX_DRAWS = 64, 500_000
_INTERLEAVE_MASKS = [
    (shift, (2**64 - 1) // (2**shift + 1)) for shift in (16, 8, 4, 2, 1)
]


def split_by_z_order(
    tiled_df: DataFrame, oversized_tiles: pa.Table, target_size: int
) -> DataFrame:
    """Assign the items of ``oversized_tiles`` to child tiles expected to hold at most ``target_size`` items each."""
    spark = tiled_df.sparkSession
    z_order_df = _with_z_order(tiled_df)
    fraction = min(
        1.0,
        _DRAWS_PER_PIECE / target_size,
        _MAX_DRAWS / int(oversized_tiles["size"].to_numpy().sum()),
    )
    time_ranges_df = F.broadcast(
        spark.createDataFrame(
            oversized_tiles.select(["tile", "earliest", "last_arrival"])
        )
    )
    presence_sql = "(least(last, last_arrival) - first + 1) / (last_arrival - earliest + 1) AS presence"
    sample_df = (
        _with_z_order(tiled_df.sample(fraction, seed=0))
        .join(time_ranges_df, "tile")
        .selectExpr("tile", "curve", presence_sql)
    )
    split_points = dict.fromkeys(oversized_tiles["tile"].to_pylist(), ())
    for tile, sample in (
        sample_df.toArrow().sort_by("curve").to_pandas().groupby("tile")
    ):
        split_points[tile] = _find_split_points(
            sample["curve"].to_numpy(),
            sample["presence"].to_numpy() / fraction,
            target_size * fraction,
        )

    split_table = pa.table(
        {
            "tile": list(split_points),
            "cuts": pa.array(split_points.values(), pa.list_(pa.int64())),
        }
    )
    assigned_df = z_order_df.join(
        F.broadcast(spark.createDataFrame(split_table)), "tile"
    ).withColumn("piece", F.lit(0))
    max_splits = max(map(len, split_points.values()))
    for step in (1 << bit for bit in reversed(range(max_splits.bit_length()))):
        assigned_df = assigned_df.withColumn(
            "piece",
            F.expr(f"piece + if(get(cuts, piece + {step - 1}) <= curve, {step}, 0)"),
        )
    # The generator stops the optimizer from inlining the binary search into filters inferred from a join on the tile.
    child_tile = F.expr(
        f"explode(array(concat(tile, '/', lpad(piece, {len(str(max_splits))}, '0'))))"
    )
    return assigned_df.withColumn("tile", child_tile).select(*tiled_df.columns)


def _with_z_order(df: DataFrame) -> DataFrame:
    """Add ``curve``, the Z-order value formed by interleaving the bits of a position's grid row and column."""
    axes = {"row": "lat", "column": "lon"}
    grid_exprs = (
        f"bigint(least(greatest({axis} + 256, 0), 511) * {2**_BITS_PER_AXIS // 512}) AS {name}"
        for name, axis in axes.items()
    )
    grid_df = df.selectExpr("*", *grid_exprs)
    for shift, mask in _INTERLEAVE_MASKS:
        grid_df = grid_df.withColumns(
            {
                name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}L")
                for name in axes
            }
        )
    return grid_df.selectExpr(*df.columns, "shiftleft(row, 1) | column AS curve")


def _find_split_points(
    z_values: np.ndarray, presence: np.ndarray, max_samples: float
) -> list[int]:
    """Return split points so that each range has at most ``max_samples`` of the sorted ``z_values``, or low concurrency."""
    cum_presence = np.append(0, presence.cumsum())
    split_points = []
    stack = [(0, len(z_values))]
    while stack:
        low, high = stack.pop()
        first = int(z_values[low])
        last = int(z_values[high - 1])
        if (
            high - low > max_samples
            and first < last
            and cum_presence[high] - cum_presence[low] >= HIGH_CONCURRENCY_THRESHOLD
        ):
            half_width = 1 << ((first ^ last).bit_length() - 1)
            split = last - last % half_width
            middle = z_values.searchsorted(split)
            # The outer split points exclude outliers that the sample missed.
            split_points += [split - half_width, split, split + half_width]
            stack += [(low, middle), (middle, high)]
    return sorted(set(split_points))
