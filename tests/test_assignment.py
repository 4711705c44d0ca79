"""Efficiency tests for the matcher's assignment step, using synthetic locations."""

import numpy as np
import pytest

from pedalgrid.functions.clock import MAX_MICROS
from pedalgrid.operators import assignment
from pedalgrid.operators.assignment import AssignmentRule, SizeLimits, assign
from pedalgrid.operators.boxes import BOUNDS_COLUMNS, nearest_boxes
from pedalgrid.operators.metrics import EUCLIDEAN_DEGREES, GREAT_CIRCLE_METRES
from pedalgrid.operators.tiles import Tiles
from tests.support import make_df, collect_rows

_ITEMS_SCHEMA = (
    "zone string, item_id bigint, lat double, lon double, since bigint, until bigint"
)
_REQUESTS_SCHEMA = (
    "zone string, market string, turn bigint, tick bigint, lat double, lon double"
)


def _make_street_inputs(spark, bike_lons, rider_lons):
    """Create single-tick requests and indefinitely available bikes at the given longitudes."""
    item_defaults = {"since": 0, "until": MAX_MICROS}
    request_defaults = {"market": "all", "tick": 0}
    items = [
        item_defaults | {"zone": "all", "item_id": n, "lat": 0.0, "lon": lon}
        for n, lon in enumerate(bike_lons)
    ]
    requests = [
        request_defaults | {"zone": "all", "turn": n, "lat": 0.0, "lon": lon}
        for n, lon in enumerate(rider_lons)
    ]
    return make_df(spark, requests, _REQUESTS_SCHEMA), make_df(
        spark, items, _ITEMS_SCHEMA
    )


def _record_calls(monkeypatch, name: str) -> list[tuple]:
    calls = []
    original_func = getattr(assignment, name)
    monkeypatch.setattr(
        assignment, name, lambda *args: calls.append(args) or original_func(*args)
    )
    return calls


def test_displacement_chain_resolves_from_single_pending_request(
    spark, as_micro_batches, monkeypatch
):
    # The first two riders compete for bike 0 from different blocks. Each later rider holds the bike the previous one needs.
    bike_lons = np.arange(13) / 100
    rider_lons = [0.0, *(np.arange(12) / 100 + 0.004)]
    passes = _record_calls(monkeypatch, "per_group_pair")
    result = collect_rows(
        assign(
            *_make_street_inputs(spark, bike_lons, rider_lons),
            AssignmentRule(),
            SizeLimits(block=1),
        )
    )
    assert sorted((row["turn"], row["item_id"]) for row in result) == [
        (n, n) for n in range(13)
    ]
    assert [requests_df.count() for requests_df, *_ in passes] == [13, 1]


def test_later_passes_shuffle_only_bikes_and_claims_near_conflict(
    spark, as_micro_batches, monkeypatch
):
    bike_lons = np.arange(200) / 100
    rider_lons = [*(np.arange(0, 200, 2) / 100), 0.0, 0.0, 0.0]
    passes = _record_calls(monkeypatch, "per_group_pair")
    result = collect_rows(
        assign(
            *_make_street_inputs(spark, bike_lons, rider_lons),
            AssignmentRule(),
            SizeLimits(tile=30, block=3, width=2),
        )
    )
    assert [row["item_id"] for row in sorted(result, key=lambda row: row["turn"])] == [
        *range(0, 200, 2),
        1,
        3,
        5,
    ]
    assert passes[1:]
    for requests_df, candidates_df, *_ in passes[1:]:
        assert requests_df.count() <= 3 and candidates_df.filter("lon > 0.5").isEmpty()


def test_requests_covering_all_tiles_share_one_block(spark, plain_plans):
    requests_df, items_df = _make_street_inputs(
        spark, np.arange(400) / 100, [-40.0, 0.5, 1.5, 2.5, 40.0]
    )
    tiles = Tiles.build(items_df, 5)
    probes_df = requests_df.selectExpr(
        "*", "turn AS probe_id", "1000 AS width", "double('inf') AS reach"
    )
    blocks_df = assignment._partition_into_blocks(
        tiles.nearest(probes_df, named=False), tiles, size=100, pool=200
    )
    assert (blocks_df.count(), blocks_df.select("block").distinct().count()) == (5, 1)


def test_tile_lookup_avoids_shuffle_and_sort(spark):
    requests_df, items_df = _make_street_inputs(spark, np.arange(200) / 100, [0.5, 1.5])
    probes_df = requests_df.selectExpr(
        "*", "turn AS probe_id", "3 AS width", "double('inf') AS reach"
    )
    routed_df = Tiles.build(items_df, 30).nearest(probes_df)
    assert [len(row["tiles"]) for row in routed_df.collect()] == [3, 3]
    plan = routed_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_hotspot_history_is_not_split_across_tiles(spark):
    position_exprs = "id % 20 / 1e3 AS lat", "id % 400 div 20 / 1e3 AS lon"
    intervals_df = spark.range(40_000).selectExpr(
        "'all' AS zone", "id % 400 AS item_id", *position_exprs, "id div 400 AS since"
    )
    tiles = Tiles.build(
        intervals_df.selectExpr("*", "since + 1 AS until"), 10_000, whole_histories=True
    )
    assert tiles.size == 40_000 and tiles.boxes["size"].max() <= 10_000
    assert set(zip(tiles.boxes["earliest"], tiles.boxes["latest"])) == {(0, 99)}


def _assert_nearest_boxes(metric, max_distance: float, patience: int):
    rng, count = np.random.default_rng(0), 1_500
    south = rng.uniform(60, 61, count)
    west = rng.uniform(0, 1, count)
    earliest = rng.integers(0, 300, count)
    boxes = dict(zip(BOUNDS_COLUMNS, [south, south + 0.02, west, west + 0.02]))
    boxes |= {
        "earliest": earliest,
        "latest": earliest + 100,
        "least_id": np.arange(count),
    }
    probes = {
        "lat": rng.uniform(60, 61, count),
        "lon": rng.uniform(0, 1, count),
        "tick": rng.integers(0, 420, count),
    }
    probes["reach"] = np.full(count, max_distance)
    lat, lon, tick = (probes[name][:, None] for name in ("lat", "lon", "tick"))
    distance_matrix = metric.to_box(lat, lon, *(boxes[edge] for edge in BOUNDS_COLUMNS))
    distance_matrix[
        (distance_matrix > max_distance)
        | (earliest > tick + patience)
        | (boxes["latest"] < tick)
    ] = np.inf
    box_indices, distances = nearest_boxes(
        probes, boxes, np.arange(count), 4, metric, patience
    )
    assert np.allclose(distances, np.sort(distance_matrix)[:, :4], rtol=1e-12, atol=0)
    assert (box_indices == np.argsort(distance_matrix, kind="stable")[:, :4])[
        distances < np.inf
    ].all()


@pytest.mark.parametrize("reach", [0.01, np.inf])
def test_nearest_boxes_includes_tiles_available_within_max_wait(reach):
    _assert_nearest_boxes(EUCLIDEAN_DEGREES, reach, patience=60)


@pytest.mark.parametrize("reach", [500.0, np.inf])
def test_nearest_boxes_by_great_circle_distance(reach):
    _assert_nearest_boxes(GREAT_CIRCLE_METRES, reach, patience=0)
