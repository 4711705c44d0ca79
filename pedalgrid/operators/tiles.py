"""Partition spatial items into tiles of bounded size, and find the candidate tiles for a search.

An *item* is located at ``lat``, ``lon`` for the ticks ``since <= tick < until``; typically it is one stay of the bike
``item_id`` at one location. A *probe* searches from ``lat``, ``lon`` at ``tick`` and matches only items in its ``zone``.

A fixed grid would put a whole city centre into one cell. Instead, any tile with more than ``capacity`` items is split
recursively: by time if few items would span a boundary, otherwise by location, and by id if all share one position.
Each level takes one aggregation and one join over the items of the oversized tiles. The tiles' bounding boxes, one row
for thousands of items, are shipped to the tasks, so that a probe's tiles are found without a join or a sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalgrid.functions.clock import MAX_MICROS
from pedalgrid.operators.boxes import BOUNDS_COLUMNS, nearest_boxes
from pedalgrid.operators.grouped import Arrays, take
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES, EuclideanMetric
from pedalgrid.operators.squares import HIGH_CONCURRENCY_THRESHOLD, split_by_z_order
from pedalgrid.sources.folders import materialize

ITEM_COLUMNS = ["zone", "item_id", "lat", "lon", "since", "until"]
_TILE_STATS_COLUMNS = [
    "mean_lat",
    "mean_lon",
    "spread_lat",
    "spread_lon",
    "last_arrival",
    "mean_life",
    "lasting_share",
]
_BOX_COLUMNS = [
    "tile",
    "zone",
    "size",
    *BOUNDS_COLUMNS,
    "earliest",
    "latest",
    "least_id",
    *_TILE_STATS_COLUMNS,
]
_MAX_GRID_SIDE = 8
_MAX_CHILDREN = _MAX_GRID_SIDE**2
_BATCHES_PER_CHUNK = 16
_MAX_VISITS_PER_CHUNK = 2**21


@dataclass(frozen=True)
class Tiles:
    """A spatial index: items with their ``tile``, and the tiles' :mod:`~pedalgrid.operators.boxes` sorted by name.

    A tile is named by its path, such as ``44:-1/07/t12``, where ``t`` marks a split by time. An item that spans a time
    boundary appears in both tiles.
    """

    items: DataFrame
    boxes: Arrays

    @property
    def size(self) -> int:
        """The total item count across all tiles."""
        return int(self.boxes["size"].sum())

    @cached_property
    def sites(self) -> np.ndarray:
        """A group id for each tile, shared by all tiles that can have an item in common."""
        return np.unique(
            [tile.split("/t")[0] for tile in self.boxes["tile"]], return_inverse=True
        )[1].astype(np.int32)

    @classmethod
    def build(
        cls, items: DataFrame, capacity: int, whole_histories: bool = False
    ) -> "Tiles":
        """Partition ``items`` into tiles. The input is scanned several times, so it should be materialized.

        With ``whole_histories``, a tile is split by location rather than by time while it has many concurrent items.
        :mod:`~pedalgrid.operators.squares` makes all those splits in the first pass, without rematerializing the items.
        """
        tiled_df = _assign_root_tile(
            items.selectExpr(*ITEM_COLUMNS, "since AS first", "until - 1 AS last")
        )
        leaf_dfs, boxes = [], []
        for depth in count():
            tile_stats = _compute_tile_stats(tiled_df).toArrow()
            is_oversized = tile_stats["size"].to_numpy() > capacity
            boxes.append(tile_stats.filter(~is_oversized).select(_BOX_COLUMNS))
            if not is_oversized.any():
                leaf_dfs.append(tiled_df.select("tile", *ITEM_COLUMNS))
                leaves = pa.concat_tables(boxes, promote_options="default").sort_by(
                    "tile"
                )
                return cls(
                    reduce(DataFrame.union, leaf_dfs),
                    {name: leaves[name].to_numpy() for name in _BOX_COLUMNS},
                )
            oversized_df = F.broadcast(
                items.sparkSession.createDataFrame(tile_stats.filter(is_oversized))
            )
            if not is_oversized.all():
                leaf_dfs.append(
                    tiled_df.join(oversized_df, "tile", "left_anti").select(
                        "tile", *ITEM_COLUMNS
                    )
                )
            if depth:
                tiled_df = materialize(
                    _split_tiles(tiled_df, oversized_df, capacity, whole_histories)
                )
            elif whole_histories:
                tiled_df = split_by_z_order(
                    tiled_df, tile_stats.filter(is_oversized), capacity // 3 + 1
                )
            else:
                tiled_df = _split_tiles(
                    tiled_df, oversized_df, capacity, whole_histories
                )

    def nearest(
        self,
        probes: DataFrame,
        metric: EuclideanMetric = EUCLIDEAN_DEGREES,
        patience: int = 0,
        named: bool = True,
    ) -> DataFrame:
        """Add each probe's ``width`` nearest ``tiles`` within its ``reach``, as names or as row indices into ``boxes``.

        Any item in range but outside these tiles ranks at or after (``horizon``, ``horizon_id``) by distance and id,
        so a match that ranks before that bound is guaranteed to be the best. Items that appear up to ``patience``
        ticks later are also considered.
        """
        added_fields = StructType.fromDDL(
            f"tiles array<{'string' if named else 'int'}>, horizon double, horizon_id bigint"
        )
        locate = partial(_locate_probes, self.boxes, metric, patience, named)
        return probes.mapInArrow(locate, StructType([*probes.schema, *added_fields]))

    def share_out(
        self, visits: DataFrame, visits_per_salt: int
    ) -> tuple[DataFrame, DataFrame]:
        """Salt visits and replicate items, keyed by (``tile``, ``share``), to spread a hot tile across many tasks."""
        salt_counts_df = visits.groupBy("tile").agg(
            F.ceil(F.count("*") / visits_per_salt).cast("int").alias("shares")
        )
        salt_counts_df = F.broadcast(materialize(salt_counts_df))
        salted_df = visits.join(salt_counts_df, "tile").withColumn(
            "share", F.pmod(F.hash("probe_id"), "shares")
        )
        replicated_df = self.items.join(salt_counts_df, "tile").withColumn(
            "share", F.expr("explode(sequence(0, shares - 1))")
        )
        return salted_df.drop("shares", "zone"), replicated_df.drop("shares", "zone")


def _locate_probes(
    boxes: Arrays,
    metric: EuclideanMetric,
    patience: int,
    named: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tile_names = pa.array(boxes["tile"], pa.string())
    min_ids = np.append(boxes["least_id"], 0)
    tiles_by_zone = pd.Series(boxes["zone"]).groupby(boxes["zone"]).indices
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk).combine_chunks()
        probes = {
            name: table[name].to_numpy() for name in ("lat", "lon", "tick", "reach")
        }
        group_keys = table.select(["zone", "width"]).to_pandas()
        group_keys["placed"] = np.isfinite(
            probes["lat"] + probes["lon"] + probes["tick"]
        )
        for (zone, width, is_valid), group_rows in group_keys.groupby(
            list(group_keys), dropna=False
        ).indices.items():
            candidates = (
                tiles_by_zone[zone]
                if is_valid and zone in tiles_by_zone
                else np.arange(0)
            )
            k = min(int(width), len(candidates)) + 1
            for rows in np.array_split(
                group_rows, len(group_rows) * k // _MAX_VISITS_PER_CHUNK + 1
            ):
                tile_indices, distances = nearest_boxes(
                    take(probes, rows), boxes, candidates, k, metric, patience
                )
                found = distances[:, :-1] < np.inf
                tiles = pa.array(tile_indices[:, :-1][found])
                offsets = np.append(0, found.sum(1).cumsum())
                added_columns = {
                    "tiles": pa.ListArray.from_arrays(
                        offsets.astype(np.int32),
                        tile_names.take(tiles) if named else tiles,
                    ),
                    "horizon": pa.array(distances[:, -1]),
                    "horizon_id": pa.array(min_ids[tile_indices[:, -1]]),
                }
                yield from pa.table(
                    dict(zip(table.column_names, table.take(rows).columns))
                    | added_columns
                ).to_batches()


def _assign_root_tile(rows: DataFrame) -> DataFrame:
    # The generator keeps even a constant zone as a join key, so the first level uses a hash join like the others.
    return rows.withColumn("tile", F.explode(F.array("zone")))


def _compute_tile_stats(tiled_df: DataFrame) -> DataFrame:
    is_open_ended = f"last = {MAX_MICROS - 1}"
    agg_exprs = [
        "count(*) AS size",
        "min(lat) AS south",
        "max(lat) AS north",
        "min(lon) AS west",
        "max(lon) AS east",
        "avg(lat) AS mean_lat",
        "avg(lon) AS mean_lon",
        "stddev_pop(lat) AS spread_lat",
        "stddev_pop(lon) AS spread_lon",
        "min(first) AS earliest",
        "max(first) AS last_arrival",
        "max(last) AS latest",
        f"avg(if({is_open_ended}, 0, double(last - first) + 1)) AS mean_life",
        f"avg(int({is_open_ended})) AS lasting_share",
        "min(item_id) AS least_id",
        "max(item_id) AS greatest_id",
    ]
    return tiled_df.groupBy("tile", "zone").agg(*map(F.expr, agg_exprs))


def _bucket_index_sql(value: str, low: str, high: str, num_buckets: str) -> str:
    """Return SQL for a value's equal-width bucket index, clamping out-of-range values to the first or last bucket."""
    fraction = f"least(greatest(try_divide(double({value} - {low}), double({high} - {low})), 0), 1)"
    return f"least(int({fraction} * {num_buckets}), {num_buckets} - 1)"


def _trimmed_range_sql(axis: str, low: str, high: str) -> list[str]:
    """Return SQL for the range covering most of a tile's items on one axis, so that outliers don't stretch its grid."""
    margin = f"if(spread_{axis} > 1e-9, 2 * spread_{axis}, 360)"
    return [
        f"greatest({low}, mean_{axis} - {margin}) AS low_{axis}",
        f"least({high}, mean_{axis} + {margin}) AS high_{axis}",
    ]


def _split_tiles(
    tiled_df: DataFrame, oversized_df: DataFrame, capacity: int, whole_histories: bool
) -> DataFrame:
    """Assign the items of the oversized tiles to child tiles one level down."""
    split_plan_df = (
        oversized_df.selectExpr(
            "*",
            f"least({_MAX_CHILDREN}, ceil(2 * size / {capacity})) AS wanted",
            "double(last_arrival - earliest) AS span",
            "south < north OR west < east AS scattered",
        )
        .withColumn(
            "affordable",
            F.expr("floor(try_divide(span, 3 * (mean_life + lasting_share * span)))"),
        )
        .withColumn(
            "populous",
            F.expr(
                f"{whole_histories} AND scattered AND size / {3 * HIGH_CONCURRENCY_THRESHOLD} >= affordable"
            ),
        )
        .selectExpr(
            "tile",
            """CASE WHEN affordable >= 2 AND NOT populous THEN 'time' WHEN scattered THEN 'place'
                    WHEN least_id < greatest_id THEN 'id' ELSE 'time' END AS cut_by""",
            "int(least(wanted, greatest(affordable, 2))) AS periods",
            f"int(least({_MAX_GRID_SIDE}, ceil(sqrt(2 * wanted)))) AS side",
            "int(wanted) AS wanted",
            *_trimmed_range_sql("lat", "south", "north"),
            *_trimmed_range_sql("lon", "west", "east"),
            "earliest",
            "last_arrival",
            "CAST(least_id AS decimal(20, 0)) AS least_id",
            "greatest_id",
        )
    )
    first_period, last_period = (
        f"int(({tick} - earliest) div period)"
        for tick in ("first", "least(last, last_arrival)")
    )
    row, column = (
        _bucket_index_sql(axis, f"low_{axis}", f"high_{axis}", "side")
        for axis in ("lat", "lon")
    )
    children_sql = f"""CASE cut_by
        WHEN 'time' THEN sequence({first_period}, {last_period})
        WHEN 'place' THEN array({row} * side + {column})
        ELSE array({_bucket_index_sql("item_id", "least_id", "greatest_id", "wanted")}) END"""
    return (
        tiled_df.join(
            split_plan_df.withColumn(
                "period", F.expr("(last_arrival - earliest) div periods + 1")
            ),
            "tile",
        )
        .withColumn("child", F.explode(F.expr(children_sql)))
        .withColumn(
            "opens", F.expr("if(cut_by = 'time', earliest + child * period, NULL)")
        )
        .selectExpr(
            *ITEM_COLUMNS,
            "concat(tile, if(cut_by = 'time', '/t', '/'), lpad(child, 2, '0')) AS tile",
            "greatest(first, opens) AS first",
            "if(opens + period <= last_arrival, least(last, opens + period - 1), last) AS last",
        )
    )
