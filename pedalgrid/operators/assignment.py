"""First-come, first-served assignment: each request, in order, gets the nearest item not assigned to an earlier one.

The rule is defined sequentially, but its result is the unique stable matching in which requests prefer nearer items
and items prefer earlier requests. Deferred acceptance (Gale and Shapley, 1962) reaches that matching regardless of
proposal order, so it can run in parallel:

1. Items are partitioned into bounded tiles, spatially where possible, and each pending request is routed to its
   nearest tiles.
2. Pending requests are partitioned into bounded blocks of neighbours. A task processes one block sequentially against
   the items of all its tiles, skipping items held by an earlier request. A request proposes only if no other tile could
   contain a better item; otherwise it widens its search. A displaced holder is reassigned by the same task. Where item
   availability changes over time, a block covers whole :mod:`~pedalgrid.operators.towns`, or one period of a large town.
3. An item with proposals from several blocks goes to the earliest request. Rejected requests retry in the next pass.

An item's holder is only ever replaced by an earlier request, so a skipped item never becomes eligible again, and the
result exactly matches the sequential algorithm. It also makes claims append-only: an item's holder is the earliest
request that ever claimed it. Long displacement chains are resolved within a task; a new pass is needed only when a chain
leaves the task's tiles or period, and shuffles only the items and claims near pending requests. No task processes more
than one block and ``SizeLimits.pool`` items with their claims.
"""

import logging
import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.clock import MAX_MICROS
from pedalgrid.operators.boxes import nearest_boxes
from pedalgrid.operators.grouped import Arrays, per_group_pair, take
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES, EuclideanMetric
from pedalgrid.operators.ordered import with_window_measures, running_count
from pedalgrid.operators.shortlists import find_nearest_candidates
from pedalgrid.operators.skew import first_per_key, salted_join, choose_partition_count
from pedalgrid.operators.tiles import Tiles
from pedalgrid.operators.towns import EVERYWHERE, Towns
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import empty

log = logging.getLogger(__name__)

# Requests are split into one block per task, subject to this minimum block size.
MIN_BLOCK_SIZE_CONF = "spark.pedalgrid.leastBlock"
_MIN_BLOCK_SIZE = 1_000


@dataclass(frozen=True)
class AssignmentRule:
    """Constraints on which item a request can be assigned.

    ``reach`` is the maximum distance. If no item is available, a request waits up to ``patience`` ticks and gets the
    nearest of the items that become available first.

    With ``stretch`` and ``slack``, distances are bucketed into rings. Each ring ends at ``stretch`` times its start plus
    ``slack``, and ties within it are broken in a per-request pseudo-random order. This reduces contention between
    neighbouring requests, which saves passes at hotspots.
    """

    metric: EuclideanMetric = EUCLIDEAN_DEGREES
    reach: float = math.inf
    patience: int = 0
    stretch: float = 1.0
    slack: float = 0.0

    def __post_init__(self):
        if (self.stretch > 1) != (self.slack > 0):
            raise ValueError(
                "give both a stretch above 1 and a slack above 0, or neither"
            )

    @cached_property
    def _ring_ends(self) -> np.ndarray:
        upper_bounds = [self.slack]
        while upper_bounds[-1] < math.inf:
            upper_bounds.append(upper_bounds[-1] * self.stretch + self.slack)
        return np.array(upper_bounds)

    def counted(self, distance):
        """Round a distance up to its ring's upper bound, or return it unchanged if bucketing is disabled."""
        return (
            self._ring_ends[self._ring_ends.searchsorted(distance)]
            if self.slack
            else distance
        )


@dataclass(frozen=True)
class SizeLimits:
    """Maximum items per tile, requests per task and items per task, and the initial number of tiles per request."""

    tile: int = 32_000
    block: int = 32_000
    pool: int = 600_000
    width: int = 6


_EXPANSION_FACTOR = 8
_RANKED_AT_ONCE, _WORTH_RANKING = 256, 16
_MAX_CLAIM_TABLES = 16
_PLANNING_TILES = 64
_MAX_BROADCAST_VISITS = 200_000
_REQUEST_COLUMNS = ["probe_id", "zone", "market", "tick", "lat", "lon", "width"]
_CLAIM_KEY = ["market", "item_id", "since"]
# Map pool column names to the corresponding claim column names.
_ITEM_COLUMNS = {
    "site": "site",
    "item_id": "item_id",
    "lat": "item_lat",
    "lon": "item_lon",
    "since": "since",
    "until": "until",
}
_HOLDER_COLUMNS = {"holder": "probe_id"} | {
    f"holder_{name}": name for name in ("tick", "lat", "lon", "width")
}
_PROPOSAL_SCHEMA = (
    "probe_id bigint, zone string, market string, tick bigint, lat double, lon double, width bigint, status int, "
    "site int, item_id bigint, item_lat double, item_lon double, since bigint, until bigint, distance double"
)
_POOL_SCHEMA = (
    "block string, site int, item_id bigint, lat double, lon double, since bigint, until bigint, "
    "holder bigint, holder_tick bigint, holder_lat double, holder_lon double, holder_width bigint"
)
_ASSIGNMENT_SCHEMA = "turn bigint, item_id bigint, item_lat double, item_lon double, distance double, waited bigint"
_NO_HOLDER = 2**63 - 1
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_HOLDS, _FOUND_NONE, _NEEDS_TILES, _WAITS = range(4)


def assign(
    requests: DataFrame,
    items: DataFrame,
    rule: AssignmentRule = AssignmentRule(),
    sizes: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Match ``requests`` to ``items``, whose schema is described in :mod:`pedalgrid.operators.tiles`.

    Requests have ``zone``, ``market``, ``tick``, ``lat``, ``lon`` and a unique ``turn`` that increases with ``tick``.
    Requests compete only within a market, and each market belongs to one zone. Returns one row per
    matched request: ``turn``, ``item_id``, ``item_lat``, ``item_lon``, ``distance`` and ``waited`` ticks. Both
    inputs are read several times and should be materialized. ``sizes`` does not affect the result.
    """
    summary = requests.selectExpr(
        "count(*)", "min(tick)", "max(tick)", "every(market = zone)"
    )
    request_count, first_tick, last_tick, is_zone_wide = summary.first()
    if not request_count:
        return empty(requests.sparkSession, _ASSIGNMENT_SCHEMA)
    available_items = items.filter(
        f"until > {first_tick} AND since <= {last_tick + rule.patience}"
    )
    tiles = Tiles.build(
        available_items.withColumn("since", F.greatest("since", F.lit(first_tick))),
        sizes.tile,
        True,
    )
    initial_columns = {
        "probe_id": F.col("turn"),
        "width": F.lit(sizes.width).cast("bigint"),
    }
    min_block_size = int(
        requests.sparkSession.conf.get(MIN_BLOCK_SIZE_CONF, str(_MIN_BLOCK_SIZE))
    )
    block_size = min(
        sizes.block,
        max(
            min_block_size, math.ceil(request_count / choose_partition_count(requests))
        ),
    )
    # Use towns only with zone-wide markets; otherwise each small market would get its own copy of a town.
    towns = (
        Towns.of(tiles.boxes, sizes.pool) if is_zone_wide else Towns.none(tiles.boxes)
    )
    claims = _assign_iteratively(
        requests.withColumns(initial_columns), tiles, towns, rule, sizes, block_size
    )
    return claims.selectExpr(
        "probe_id AS turn",
        "item_id",
        "item_lat",
        "item_lon",
        "distance",
        "greatest(since - tick, 0) AS waited",
    )


def _assign_iteratively(
    pending: DataFrame,
    tiles: Tiles,
    towns: Towns,
    rule: AssignmentRule,
    sizes: SizeLimits,
    block: int,
) -> DataFrame:
    """Return the winning claim per item. Each pass materializes only the requests it processed or displaced."""
    claims = []
    width_cap = max(sizes.width, sizes.pool * len(tiles.sites) // (4 * tiles.size + 1))
    for pass_no in count(1):
        # Widen the search in later passes so that long displacement chains can finish within a task.
        width = F.greatest(
            "width", F.lit(min(width_cap, sizes.width * 2 ** max(pass_no - 2, 0)))
        )
        probes = pending.select(*_REQUEST_COLUMNS).withColumns(
            {"reach": F.lit(rule.reach), "width": width}
        )
        routed = tiles.nearest(probes, rule.metric, rule.patience, named=False)
        routed = materialize(
            routed.filter("size(tiles) > 0").select(*_REQUEST_COLUMNS, "tiles")
        )
        if (
            requests := _partition_into_blocks(
                routed, tiles, block, sizes.pool, towns, sizes.block
            )
        ) is None:
            break
        resolved = materialize(
            _resolve_proposals(
                _propose_assignments(requests, tiles, towns, claims, rule, sizes),
                each_once=pass_no == 1,
            )
        )
        claims.append(resolved.filter(F.col("status") == _HOLDS))
        pending = resolved.filter(F.col("status") >= _NEEDS_TILES)
        pending_count, needs_tiles_count = pending.agg(
            F.count("*"), F.count_if(F.col("status") == _NEEDS_TILES)
        ).first()
        log.info(
            "pass %d: %d requests wait, %d of them for more tiles",
            pass_no,
            pending_count,
            needs_tiles_count,
        )
        if not pending_count:
            break
        if len(claims) > _MAX_CLAIM_TABLES:
            claims[1:] = [materialize(_get_earliest_claims(claims[1:]))]
        block = min(sizes.block, 4 * block)
    return (
        _get_earliest_claims(claims)
        if claims
        else empty(pending.sparkSession, _PROPOSAL_SCHEMA)
    )


def _get_earliest_claims(claims: list[DataFrame]) -> DataFrame:
    return (
        first_per_key(reduce(DataFrame.union, claims), _CLAIM_KEY, ["probe_id"])
        if claims[1:]
        else claims[0]
    )


def _partition_into_blocks(
    routed: DataFrame,
    tiles: Tiles,
    size: int,
    pool: int,
    towns: Towns | None = None,
    town_size: int = 0,
) -> DataFrame | None:
    """Add a ``block`` key per market and district, splitting large blocks by turn. Return None for empty input.

    A district is a few towns or one period of a town, and ``closing`` is its last tick. Requests in a multi-tile
    town stay in one block up to ``town_size``.
    """
    spark, towns = routed.sparkSession, towns or Towns.none(tiles.boxes)
    town_ids = np.append(EVERYWHERE, towns.of_tile)
    period_lookup = {
        name: getattr(towns, name)[town_ids] for name in ("start", "length", "periods")
    }
    period_lookup = spark.createDataFrame(
        pa.table(
            period_lookup | {"nearest": np.arange(len(town_ids)) - 1, "home": town_ids}
        )
    )
    # Requests that search much of the map share one ``home``, to avoid replicating those tiles to many blocks.
    is_wide_search = F.size("tiles") > max(
        len(tiles.sites) // _EXPANSION_FACTOR, _PLANNING_TILES
    )
    with_periods = (
        routed.withColumn(
            "nearest", F.when(is_wide_search, -1).otherwise(F.get("tiles", 0))
        )
        .join(F.broadcast(period_lookup), "nearest")
        .withColumn(
            "period",
            F.expr("least(greatest((tick - start) div length, 0), periods - 1)"),
        )
    )
    demand = (
        with_periods.select(
            "home",
            "period",
            F.posexplode(F.slice("tiles", 1, _PLANNING_TILES)).alias("place", "tile"),
        )
        .groupBy("home", "period")
        .agg(
            F.count_if(F.col("place") == 0).alias("requests"),
            F.collect_set("tile").alias("tiles"),
        )
        .toArrow()
        .sort_by("home")
    )
    if not demand.num_rows:
        return None
    home, period, request_counts, required_tiles = (
        column.to_numpy() for column in demand.columns
    )
    districts = np.arange(len(home)) + len(home)
    is_single_period = towns.periods[home] == 1
    required_tiles = [
        np.union1d(nearby, np.flatnonzero(towns.of_tile == town))
        for town, nearby in zip(
            home[is_single_period], required_tiles[is_single_period]
        )
    ]
    districts[is_single_period] = _group_adjacent_tiles(
        request_counts[is_single_period],
        required_tiles,
        tiles.boxes["size"],
        size,
        pool,
    )
    block_limits = np.where(towns.tiles[home] > 1, max(size, town_size), size)
    period_ends = towns.start[home] + (period + 1) * towns.length[home] - 1
    plan = {
        "home": home,
        "period": period,
        "district": districts,
        "most": block_limits,
        "hot": request_counts > block_limits,
    }
    plan["closing"] = np.where(
        period + 1 < towns.periods[home], period_ends, MAX_MICROS
    )
    with_districts = with_periods.join(
        F.broadcast(spark.createDataFrame(pa.table(plan))), ["home", "period"]
    )
    numbered = with_districts.filter("NOT hot").withColumn("number", F.lit(1))
    if plan["hot"].any():
        skewed = with_window_measures(
            with_districts.filter("hot"),
            ["market", "district"],
            ["probe_id"],
            number=running_count(),
        )
        numbered = numbered.unionByName(materialize(skewed))
    block_expr = "concat(market, '#', district, '#', (number - 1) div most) AS block"
    return numbered.selectExpr(block_expr, "home", "closing", *routed.columns)


def _group_adjacent_tiles(
    requests: np.ndarray, wanted: list, tile_sizes: np.ndarray, size: int, pool: int
) -> list[int]:
    """Merge consecutive home tiles into districts while their requests fit a block and their required tiles fit a pool."""
    districts = []
    district = 0
    total_requests = 0
    total_items = 0
    last_district = np.full(len(tile_sizes), -1)
    for request_count, tiles in zip(requests.tolist(), wanted):
        item_count = tile_sizes[tiles].sum()
        new_item_count = tile_sizes[tiles[last_district[tiles] != district]].sum()
        # Groups that each need most of a pool share an oversized one, pruned later, rather than each getting a copy.
        if total_requests and (
            total_requests + request_count > size
            or total_items + new_item_count
            > (pool if item_count <= 0.75 * pool else 3 * item_count)
        ):
            district = district + 1
            total_requests = 0
            total_items = 0
            new_item_count = item_count
        total_requests, total_items, last_district[tiles] = (
            total_requests + request_count,
            total_items + new_item_count,
            district,
        )
        districts.append(district)
    return districts


def _propose_assignments(
    requests: DataFrame,
    tiles: Tiles,
    towns: Towns,
    claims: list[DataFrame],
    rule: AssignmentRule,
    sizes: SizeLimits,
) -> DataFrame:
    """Compute each block's proposals from the items in its requests' tiles and towns, and the claims on those items."""
    tile_metadata = {
        name: tiles.boxes[name] for name in ("tile", "size", "earliest", "latest")
    }
    tile_metadata |= {
        "number": np.arange(len(tiles.sites), dtype=np.int32),
        "site": tiles.sites,
    }
    # A number below -1 refers to all the tiles of a town.
    by_town = tile_metadata | {"number": (-2 - towns.of_tile).astype(np.int32)}
    tile_metadata = requests.sparkSession.createDataFrame(
        pa.concat_tables(map(pa.table, (tile_metadata, by_town)))
    )
    block_tiles = materialize(
        requests.withColumn(
            "number", F.expr("explode(array_append(tiles, int(-2 - home)))")
        )
        .groupBy("block", "market", "closing")
        .agg(
            *map(
                F.expr,
                [
                    "min(tick) AS opening",
                    "min(probe_id) AS first_turn",
                    "collect_set(number) AS numbers",
                ],
            )
        )
        .selectExpr(
            "block",
            "market",
            "opening",
            "closing",
            "first_turn",
            "explode(numbers) AS number",
        )
        .join(F.broadcast(tile_metadata), "number")
        .drop("number")
        .distinct()
    )
    pool_sizes = block_tiles.groupBy("block").agg(
        F.sum("size").alias("size"), F.count("*").alias("visits")
    )
    largest_pool_size, block_tile_count = pool_sizes.agg(
        F.max("size"), F.sum("visits")
    ).first()

    def join_to_blocks(block_lookup: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
        can_broadcast = block_tile_count <= _MAX_BROADCAST_VISITS
        joined = (
            df.join(F.broadcast(block_lookup), list(keys))
            if can_broadcast
            else salted_join(block_lookup, df, keys)
        )
        return joined.filter(f"until > opening AND since - {rule.patience} <= closing")

    pools = join_to_blocks(block_tiles, tiles.items, "tile").select(
        "block", *_ITEM_COLUMNS
    )
    if largest_pool_size > sizes.pool:
        # Recount exactly, since a period includes only a subset of its tiles' items.
        pool_sizes = materialize(pools.groupBy("block").agg(F.count("*").alias("size")))
        largest_pool_size = pool_sizes.agg(F.max("size")).first()[0] or 0
    if claims:
        sites = block_tiles.groupBy(
            "block", "market", "site", "first_turn", "closing"
        ).agg(
            F.min(F.greatest("opening", "earliest")).alias("opening"),
            F.max("latest").alias("latest"),
        )
        block_claims = join_to_blocks(
            sites, reduce(DataFrame.union, claims), "market", "site"
        ).filter("since <= latest")
        claimed_items = block_claims.selectExpr(
            "block",
            *(
                f"{source} AS {name}"
                for name, source in (_ITEM_COLUMNS | _HOLDER_COLUMNS).items()
            ),
        )
        pools = pools.withColumns(
            dict.fromkeys(_HOLDER_COLUMNS, F.lit(0)) | {"holder": F.lit(_NO_HOLDER)}
        ).unionByName(claimed_items)
    requests = requests.withColumn("thinned", F.lit(False))
    if largest_pool_size > sizes.pool:
        oversized_blocks = materialize(
            pool_sizes.filter(F.col("size") > sizes.pool).selectExpr(
                "block", "true AS thinned"
            )
        )
        requests = (
            requests.drop("thinned")
            .join(oversized_blocks, "block", "left")
            .fillna({"thinned": False})
        )
        if claims:
            # A pruned pool is valid only for the requests it was pruned for, so add the earliest displaceable holders.
            holders = first_per_key(
                block_claims.join(oversized_blocks, "block"),
                ["block", *_CLAIM_KEY],
                ["probe_id"],
            )
            displaceable = materialize(
                holders.filter("probe_id > first_turn").select(
                    "block", "thinned", *_REQUEST_COLUMNS
                )
            )
            displaceable = with_window_measures(
                displaceable, ["block"], ["probe_id"], number=running_count()
            )
            displaceable = displaceable.filter(
                F.col("number") <= sizes.block
            ).withColumn("tiles", F.array().cast("array<int>"))
            displaceable = displaceable.withColumns(
                {"home": F.lit(EVERYWHERE), "closing": F.lit(MAX_MICROS)}
            )
            requests = materialize(requests.unionByName(displaceable.drop("number")))
        pools = _prune_oversized_pools(requests, pools, pool_sizes, rule, sizes.pool)
    return per_group_pair(
        requests,
        pools,
        ["block"],
        partial(_compute_block_proposals, rule, tiles.boxes, towns),
        _PROPOSAL_SCHEMA,
    )


def _prune_oversized_pools(
    requests: DataFrame,
    pools: DataFrame,
    pool_sizes: DataFrame,
    rule: AssignmentRule,
    limit: int,
) -> DataFrame:
    """Prune pools that are too large for one task, without changing their blocks' assignments.

    An oversized pool is hash-partitioned into shards, and the block is matched against each shard independently. Any
    item assigned from the full pool is also assigned within its shard, so unassigned items can be dropped.
    """
    while True:
        shard_counts = pool_sizes.filter(F.col("size") > limit).selectExpr(
            "block", f"int(ceil(size / {limit})) AS shares"
        )
        shard_counts = materialize(shard_counts)
        if shard_counts.isEmpty():
            return pools
        replicated = requests.join(shard_counts, "block").withColumn(
            "share", F.expr("explode(sequence(0, shares - 1))")
        )
        shard_items = pools.join(shard_counts, "block").withColumn(
            "share", F.pmod(F.hash("item_id", "since"), "shares")
        )
        shard_requests = replicated.withColumn("name", F.col("block")).drop("tiles")
        assigned_items = materialize(
            per_group_pair(
                shard_requests,
                shard_items,
                ["block", "share"],
                partial(_get_assigned_items, rule),
                _POOL_SCHEMA,
            )
        )
        pools = pools.join(shard_counts, "block", "left_anti").unionByName(
            assigned_items.select(*pools.columns)
        )
        pool_sizes = (
            assigned_items.groupBy("block")
            .agg(F.count("*").alias("size"))
            .join(shard_counts, "block")
        )
        # Repeat only if the shard count drops; the same count would retain the same items.
        pool_sizes = pool_sizes.filter(
            F.col("size") <= (F.col("shares") - 1).cast("bigint") * limit
        )


def _resolve_proposals(proposals: DataFrame, each_once: bool) -> DataFrame:
    """Assign each item to its earliest proposer, and keep each request's best outcome across blocks."""
    unmatched_id = F.when(F.col("status") != _HOLDS, F.col("probe_id"))
    is_rejected = F.col("probe_id") > F.min("probe_id").over(
        Window.partitionBy(*_CLAIM_KEY, unmatched_id)
    )
    resolved = proposals.withColumn(
        "status", F.when(is_rejected, _WAITS).otherwise(F.col("status"))
    )
    if each_once:
        return resolved
    rank = F.row_number().over(
        Window.partitionBy("probe_id").orderBy("status", F.desc("width"))
    )
    return resolved.withColumn("place", rank).filter("place = 1").drop("place")


def _compute_block_proposals(
    rule: AssignmentRule, boxes: Arrays, towns: Towns, block: Arrays, pool: Arrays
) -> Arrays:
    """Return status updates for a block's requests and for the holders they displace."""
    pool, zone, market = _deduplicate_pool(pool), block["zone"][0], block["market"][0]
    is_displaceable = (
        (pool["holder"] > block["probe_id"].min())
        & (pool["holder"] != _NO_HOLDER)
        & ~block["thinned"][0]
    )
    is_displaceable &= pool["holder_tick"] <= block["closing"].min()
    requests = _deduplicate_and_sort_requests(
        {
            name: np.append(block[name], pool[holder_column][is_displaceable])
            for holder_column, name in _HOLDER_COLUMNS.items()
        }
    )
    is_unsearched = (boxes["zone"] == zone) & ~np.isin(towns.of_tile, block["home"])
    is_unsearched[np.concatenate(block["tiles"])] = False
    probes = requests | {"reach": np.full(len(requests["tick"]), rule.reach)}
    next_tile, next_distance = nearest_boxes(
        probes, boxes, np.flatnonzero(is_unsearched), 1, rule.metric, rule.patience
    )
    bounded_requests = requests | {
        "horizon": next_distance[:, 0],
        "horizon_id": boxes["least_id"][next_tile[:, 0]],
    }
    assignments, status = _assign_sequentially(rule, bounded_requests, pool)

    # Append a placeholder row for unmatched requests, whose index is -1.
    item = {
        claim_column: np.append(pool[name], 0)[assignments]
        for name, claim_column in _ITEM_COLUMNS.items()
    }
    distance = rule.metric.between(
        requests["lat"], requests["lon"], item["item_lat"], item["item_lon"]
    )
    is_routed = np.isin(
        requests["probe_id"],
        block["probe_id"][[len(tiles) > 0 for tiles in block["tiles"]]],
    )
    # A request still unresolved after searching a whole town must widen its search beyond that town's tiles.
    extra_width = (
        towns.tiles[block["home"][block["home"] != EVERYWHERE]].max(initial=1) - 1
    )
    width = np.where(
        is_routed & (status == _NEEDS_TILES),
        requests["width"] * _EXPANSION_FACTOR + extra_width,
        requests["width"],
    )
    rows = requests | item | {"status": status, "distance": distance, "width": width}
    holders = {
        name: np.append(pool[holder_column], 0)[assignments]
        for holder_column, name in _HOLDER_COLUMNS.items()
    }
    changed = take(
        rows, (assignments < 0) | (holders["probe_id"] != requests["probe_id"])
    )
    has_external_holder = (assignments >= 0) & ~np.isin(
        holders["probe_id"], np.append(requests["probe_id"], _NO_HOLDER)
    )
    displaced = take(
        rows | holders | {"status": np.full(len(assignments), _WAITS)},
        has_external_holder,
    )
    updates = {name: np.append(changed[name], displaced[name]) for name in rows}
    return updates | {
        "zone": pa.repeat(zone, len(updates["tick"])),
        "market": pa.repeat(market, len(updates["tick"])),
    }


def _get_assigned_items(rule: AssignmentRule, block: Arrays, pool: Arrays) -> Arrays:
    requests = _deduplicate_and_sort_requests(block)
    pool = _deduplicate_pool(pool)
    unbounded = np.full(len(requests["tick"]), np.inf)
    assignments, _ = _assign_sequentially(
        rule, requests | {"horizon": unbounded, "horizon_id": unbounded}, pool
    )
    return {
        **take(pool, assignments[assignments >= 0]),
        "block": requests["name"][assignments >= 0],
    }


def _deduplicate_and_sort_requests(requests: Arrays) -> Arrays:
    return take(requests, np.unique(requests["probe_id"], return_index=True)[1])


def _deduplicate_pool(pool: Arrays) -> Arrays:
    """Deduplicate items, keeping the earliest claim on each, and sort them by latitude."""
    zeros = np.zeros(len(pool["lat"]), np.int64)
    pool = dict.fromkeys(_HOLDER_COLUMNS, zeros) | {"holder": zeros + _NO_HOLDER} | pool
    order = np.lexsort((pool["holder"], pool["since"], pool["item_id"], pool["lat"]))
    duplicates = (
        np.flatnonzero(
            (np.diff(pool["item_id"][order]) == 0)
            & (np.diff(pool["since"][order]) == 0)
        )
        + 1
    )
    return take(pool, np.delete(order, duplicates))


def _assign_sequentially(
    rule: AssignmentRule, requests: Arrays, pool: Arrays, batch_size: int = 512
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to requests already sorted by turn. Return each request's pool index and status."""
    # An item is available to the requests at opens <= position < closes within the block.
    turns = requests["probe_id"]
    ticks = requests["tick"]
    opens = np.searchsorted(ticks, pool["since"] - rule.patience)
    closes = np.minimum(
        np.searchsorted(ticks, pool["until"]),
        np.searchsorted(turns, pool["holder"], "right"),
    )
    assignments = np.full(len(turns), -1)
    status = np.full(len(turns), _HOLDS)
    held_indices = np.flatnonzero(np.isin(pool["holder"], turns))
    assignments[closes[held_indices] - 1] = held_indices

    for start in range(0, len(turns), batch_size):
        if assignments[start : start + batch_size].min() >= 0:
            continue
        available_indices = np.flatnonzero(
            (opens < start + batch_size) & (closes > start) & (opens < closes)
        )
        candidates = take(
            {name: pool[name] for name in _ITEM_COLUMNS}
            | {"opens": opens, "closes": closes},
            available_indices,
        )
        shortlists, misses = {}, _WORTH_RANKING
        for position in range(start, min(start + batch_size, len(turns))):
            if assignments[position] >= 0:
                continue
            if misses >= _WORTH_RANKING and not (rule.patience or rule.slack):
                unassigned = (
                    np.flatnonzero(assignments[position : start + batch_size] < 0)[
                        :_RANKED_AT_ONCE
                    ]
                    + position
                )
                misses = 0
                if len(unassigned) >= _WORTH_RANKING:
                    shortlists = find_nearest_candidates(
                        candidates, requests, unassigned, rule.metric, rule.reach
                    )
            # Items never become available again, so the first one still available in a shortlist is the best overall.
            for choice, distance in shortlists.get(position, ()):
                if choice < 0 or candidates["closes"][choice]:
                    break
            else:
                request = (
                    turns[position],
                    requests["lat"][position],
                    requests["lon"][position],
                    ticks[position],
                )
                choice, distance = _choose(rule, candidates, position, *request)
                misses += 1
            search_bound = requests["horizon"][position], (
                -math.inf if rule.slack else requests["horizon_id"][position]
            )
            if search_bound[0] < np.inf and (
                choice < 0
                or candidates["since"][choice] > ticks[position]
                or (distance, candidates["item_id"][choice]) >= search_bound
            ):
                status[position] = _NEEDS_TILES
            elif choice < 0:
                status[position] = _FOUND_NONE
            else:
                item_index = available_indices[choice]
                if assignments[closes[item_index] - 1] == item_index:
                    assignments[closes[item_index] - 1] = -1
                assignments[position] = item_index
                closes[item_index] = candidates["closes"][choice] = 0
    return assignments, status


def _choose(
    rule: AssignmentRule,
    shelf: Arrays,
    place: int,
    turn: int,
    lat: float,
    lon: float,
    tick: int,
) -> tuple[int, float]:
    """Return the index of a request's best available item (-1 if none) and its distance, bucketed if enabled.

    The candidates in ``shelf`` are sorted by latitude, so distances are computed only within a latitude band.
    """
    lats = shelf["lat"]
    middle = lats.searchsorted(lat)
    half_width = 256
    radius = rule.reach
    while True:
        low = max(middle - half_width, 0)
        high = middle + half_width
        indices = (
            (shelf["opens"][low:high] <= place) & (shelf["closes"][low:high] > place)
        ).nonzero()[0] + low
        distance = rule.metric.between(lat, lon, lats[indices], shelf["lon"][indices])
        radius = (
            distance[shelf["since"][indices] <= tick] if rule.patience else distance
        ).min(initial=radius)
        span = rule.metric.latitude_span(min(rule.counted(radius), rule.reach))
        if (low == 0 or lats[low - 1] < lat - span) and (
            high >= len(lats) or lats[high] > lat + span
        ):
            break
        half_width *= 4
    in_range = distance <= min(rule.counted(radius), rule.reach)
    candidates = indices[in_range]
    distance = distance[in_range]
    if not len(candidates):
        return -1, np.inf
    if rule.patience:
        available_at = np.maximum(shelf["since"][candidates], tick)
        candidates = candidates[available_at == available_at.min()]
        distance = distance[available_at == available_at.min()]
    bucketed_distance = rule.counted(distance.min())
    candidates = candidates[distance <= bucketed_distance]
    ids = shelf["item_id"][candidates]
    return (
        candidates[
            (_permute_ids(ids, turn) if rule.slack and len(ids) > 1 else ids).argmin()
        ],
        bucketed_distance,
    )


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids bijectively to give them a pseudo-random order that depends on the seed."""
    values = ids
    for _ in range(3):
        values = (values.view(np.uint64) ^ (values.view(np.uint64) >> 32)).view(
            np.int64
        ) * _HASH_MULTIPLIER + seed
    return values
