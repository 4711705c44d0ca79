"""Tests for the generic operators, with size limits small enough to exercise every partitioning strategy."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators import ordered
from pedalgrid.operators.assignment import AssignmentRule, SizeLimits, assign
from pedalgrid.operators.circles import count_nearby_since
from pedalgrid.operators.components import connected_components
from pedalgrid.operators.metrics import GREAT_CIRCLE_METRES
from pedalgrid.operators.nearest import nearest
from pedalgrid.operators.skew import (
    get_sample_size,
    sample_by_hash,
    drop_hot_duplicates,
)
from pedalgrid.operators.throttle import throttle
from pedalgrid.operators.tiles import Tiles
from pedalgrid.operators.transport import solve_min_cost_transport
from pedalgrid.operators.walks import compute_pagerank
from pedalgrid.plans.clusters import assign_clusters
from pedalgrid.session import setting
from tests import loops
from tests.support import assert_rows_equal, at, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ITEMS_SCHEMA = (
    "zone string, item_id bigint, lat double, lon double, since bigint, until bigint"
)
PROBES_SCHEMA = "probe_id bigint, turn bigint, zone string, market string, lat double, lon double, tick bigint, wanted int"


def _generate_position(rng, base_lon=0.0) -> dict:
    """Generate a position: a third coincide, a few are outliers, and the rest lie on a coarse grid to force ties."""
    near = (rng.randint(-9, 9), rng.randint(-9, 9))
    far = (rng.randint(-9_000, 9_000), 5)
    lat_offset, lon_offset = rng.choices([(0, 0), near, far], [8, 15, 1])[0]
    return {
        "lat": 44 + lat_offset / 1000,
        "lon": (base_lon + lon_offset / 1000 + 180) % 360 - 180,
    }


def _generate_items_and_probes(
    seed: int, base_lon: float = 0.0
) -> tuple[list[dict], list[dict]]:
    rng, items = random.Random(seed), []
    for item_id in [*range(70), 2**63 - 1]:
        ticks = sorted(
            rng.sample(range(200), 100 if item_id == 7 else rng.randint(1, 3))
        )
        for since, until in zip(ticks, [*ticks[1:], clock.MAX_MICROS]):
            items.append(
                {"zone": "town", "item_id": item_id, "since": since, "until": until}
                | _generate_position(rng, base_lon)
            )
    ticks = sorted(rng.choices(range(-5, 220), k=170))
    probes = [
        {
            "probe_id": n,
            "turn": n,
            "zone": "town",
            "market": "town",
            "tick": tick,
            "wanted": rng.randint(1, 4),
        }
        | _generate_position(rng, base_lon)
        for n, tick in enumerate(ticks)
    ]
    return items, probes


def _rank_candidates(
    probe: dict, items: list[dict], rule: AssignmentRule = AssignmentRule()
) -> list[tuple]:
    """Return (wait, distance, item_id, item) for each item eligible for the probe, in ascending order."""
    distance_fn = loops.metres if rule.metric is GREAT_CIRCLE_METRES else loops.degrees
    candidates = []
    for item in items:
        wait = max(item["since"] - probe["tick"], 0)
        distance = distance_fn(probe, item["lat"], item["lon"])
        if (
            wait <= rule.patience
            and probe["tick"] < item["until"]
            and distance <= rule.reach
        ):
            candidates.append((wait, distance, item["item_id"], item))
    return sorted(candidates, key=lambda candidate: candidate[:3])


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_propagate_across_hot_key_chunks(spark, keys):
    rng = random.Random(0)
    rows = [
        {"key": rng.choice([0, rng.randrange(200)]), "place": n}
        | {"value": rng.randrange(9) if rng.random() < 0.02 else None}
        for n in range(3_000)
    ]
    measure_names = ["previous", "latest", "following", "running_sum"]
    measures = {
        f"by_{name}": getattr(ordered, name)(F.col("value")) for name in measure_names
    }
    result_df = ordered.with_window_measures(
        make_df(spark, rows, "key int, place int, value int"),
        keys,
        ["place"],
        **measures,
    )
    for group in loops.group_by(rows, lambda row: row["key"] if keys else 0).values():
        non_null = [
            (row["place"], row["value"]) for row in group if row["value"] is not None
        ]
        for row in group:
            frame_values = [
                value for position, value in non_null if position <= row["place"]
            ]
            row["by_previous"] = [
                None,
                *(value for position, value in non_null if position < row["place"]),
            ][-1]
            row["by_latest"], row["by_running_sum"] = [None, *frame_values][-1], sum(
                frame_values
            )
            row["by_following"] = next(
                (value for position, value in non_null if position > row["place"]), None
            )
    assert_rows_equal(collect_rows(result_df), rows)


def test_hot_key_is_spread_across_all_partitions(spark):
    df = spark.range(40_000).selectExpr("least(id % 2, id % 3) * id AS key", "id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = ordered.with_window_measures(
            df, ["key"], ["id"], number=ordered.running_count()
        )
        by_partition = (
            numbered_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
        )
        row_counts = [
            row["rows"]
            for row in collect_rows(
                by_partition.agg(F.count_if(F.col("number") > 0).alias("rows"))
            )
        ]
    assert (
        len(row_counts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
        and max(row_counts) < sum(row_counts) / 2
    )


def test_prefiltering_does_not_change_hash_sample(spark):
    df = spark.range(50_000, numPartitions=30)
    sample = sample_by_hash(df, thin_from_bytes=0).collect()
    assert len(sample) == get_sample_size(df) and sample == sample_by_hash(df).collect()


def test_hot_duplicates_are_dropped_before_windowing(spark):
    df = spark.range(30_000).selectExpr(
        "0 AS key", "if(id % 3 = 0, 0, id div 3) AS place"
    )
    deduplicated_df = drop_hot_duplicates(df, copies=2_000)
    assert (
        deduplicated_df.filter("place = 0").count(),
        deduplicated_df.distinct().count(),
    ) == (1, 10_000)
    lagged_df = ordered.with_distinct_window_measures(
        df, ["key"], ["place"], before=ordered.previous(F.col("place"))
    )
    assert_rows_equal(
        collect_rows(lagged_df),
        [{"key": 0, "place": n, "before": n - 1 if n else None} for n in range(10_000)],
    )


def test_tiles_respect_capacity_and_nearest_search_is_exact(spark):
    items, probes = _generate_items_and_probes(1)
    tiles = Tiles.build(make_df(spark, items, ITEMS_SCHEMA), capacity=12)
    probes_df = make_df(spark, probes, PROBES_SCHEMA)
    assert tiles.items.groupBy("tile").count().agg(F.max("count")).first()[0] <= 12
    expected = [
        probe
        | {
            "choice": rank,
            "item_id": item_id,
            "distance": distance,
            "item_lat": item["lat"],
            "item_lon": item["lon"],
        }
        for probe in probes
        for rank, (_, distance, item_id, item) in enumerate(
            _rank_candidates(probe, items)[: probe["wanted"]], 1
        )
    ]
    assert_rows_equal(collect_rows(nearest(probes_df, tiles)), expected)


def test_radius_counts_are_exact_at_boundary(spark):
    rng = random.Random(0)
    schema = "seq bigint, probe_id bigint, ts timestamp_ntz, lat double, lon double"
    events = [
        {"seq": n, "probe_id": n, "ts": at(rng.randrange(9))} | _generate_position(rng)
        for n in range(900)
    ]
    expected = [
        probe
        | {
            "events": sum(
                e["ts"] >= probe["ts"] and loops.degrees(e, *centre) <= 0.005
                for e in events
            )
        }
        for probe in events[:150]
        for centre in [(probe["lat"], probe["lon"])]
    ]
    counts_df = count_nearby_since(
        make_df(spark, events[:150], schema),
        make_df(spark, events, schema),
        0.005,
        few=8,
    )
    assert_rows_equal(
        collect_rows(counts_df),
        [row | {"events": int(row["events"])} for row in expected],
    )


@pytest.mark.parametrize(
    ("rule", "east", "sizes"),
    [
        (AssignmentRule(), 0.0, SizeLimits(tile=60, block=60, pool=10_000, width=2)),
        (
            AssignmentRule(reach=0.004, patience=30),
            0.0,
            SizeLimits(tile=60, block=70, pool=10_000, width=3),
        ),
        (
            AssignmentRule(metric=GREAT_CIRCLE_METRES, reach=500),
            180.0,
            SizeLimits(tile=100, block=90, pool=10_000, width=3),
        ),
        (AssignmentRule(), 0.0, SizeLimits(tile=1_000, block=50, pool=110)),
    ],
    ids=["plain", "waiting", "across the date line", "thinned pools"],
)
def test_blockwise_assignment_matches_sequential_reference(
    spark, as_micro_batches, rule, east, sizes
):
    items, requests = _generate_items_and_probes(2, east)
    result = collect_rows(
        assign(
            make_df(spark, requests, PROBES_SCHEMA),
            make_df(spark, items, ITEMS_SCHEMA),
            rule,
            sizes,
        )
    )
    expected = []
    for request in requests:
        for wait, distance, item_id, item in _rank_candidates(request, items, rule)[:1]:
            items.remove(item)
            position = {"item_lat": item["lat"], "item_lon": item["lon"]}
            expected.append(
                request
                | position
                | {"item_id": item_id, "distance": distance, "waited": wait}
            )
    assert_rows_equal(result, expected)


def test_approximate_assignment_is_within_tolerance_regardless_of_block_size(
    spark, as_micro_batches
):
    items, requests = _generate_items_and_probes(3)
    rule = AssignmentRule(stretch=1.25, slack=0.0005)
    sizes = SizeLimits(tile=60, block=70, width=1)
    result = collect_rows(
        assign(
            make_df(spark, requests, PROBES_SCHEMA),
            make_df(spark, items, ITEMS_SCHEMA),
            rule,
            sizes,
        )
    )
    default_sizes_df = assign(
        make_df(spark, requests, PROBES_SCHEMA),
        make_df(spark, items, ITEMS_SCHEMA),
        rule,
    )
    assert_rows_equal(result, collect_rows(default_sizes_df))
    assignments = {row["turn"]: row["item_id"] for row in result}
    for request in requests:
        candidates = _rank_candidates(request, items)
        assert bool(candidates) == (request["turn"] in assignments)
        if candidates:
            ((_, distance, _, item),) = [
                candidate
                for candidate in candidates
                if candidate[2] == assignments[request["turn"]]
            ]
            assert distance <= 1.25 * candidates[0][1] + 0.0005
            items.remove(item)


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    node_ids = random.Random(0).sample(range(1_000), 300)
    components = [node_ids[:200], node_ids[200:290], node_ids[290:292], node_ids[292:]]
    edges = [
        *itertools.pairwise(components[0]),
        *((component[0], node) for component in components[1:] for node in component),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    result = loops.group_by(
        collect_rows(connected_components(edges_df, links_per_task)),
        lambda row: row["component"],
    )
    assert sorted(
        sorted(row["node"] for row in group) for group in result.values()
    ) == sorted(map(sorted, components))


@pytest.mark.parametrize(("gap", "heap_count"), [(0.00099999, 1), (0.00100001, 2)])
def test_clusters_merge_only_when_boundary_bikes_are_within_threshold(
    spark, gap, heap_count
):
    bearing, radius = math.pi / 8, 0.0001
    bikes = [
        {
            "bike_id": 100 * ring + step,
            "lat": 0.0004
            + ring * (gap + 2 * radius) * math.sin(bearing)
            + radius * math.sin(step * bearing),
            "lon": 0.0004
            + ring * (gap + 2 * radius) * math.cos(bearing)
            + radius * math.cos(step * bearing),
        }
        for ring in range(2)
        for step in range(16)
    ]
    result = collect_rows(
        assign_clusters(make_df(spark, bikes, "bike_id bigint, lat double, lon double"))
    )
    assert len({row["cluster_id"] for row in result}) == heap_count


def test_pagerank_is_independent_of_block_size(spark):
    rng = random.Random(0)
    pairs = {
        (node, rng.choice([0, node + rng.randint(-2, 2)]))
        for node in range(60)
        for _ in range(3)
    }
    edges = [
        {"source": source, "target": target, "weight": rng.randint(1, 5)}
        for source, target in pairs
    ]
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight bigint")
    single_block_ranks, multi_block_ranks = (
        {
            row["node"]: row["share"]
            for row in collect_rows(compute_pagerank(edges_df, 0.4, size))
        }
        for size in (10_000, 40)
    )
    assert multi_block_ranks == pytest.approx(single_block_ranks, rel=1e-3)


def test_throttle_handles_sustained_burst(spark):
    rng = random.Random(0)
    rows = [
        {
            "seq": n,
            "ts": at(rng.randrange(400) / 2),
            "key": rng.choice(["kiosk", str(n % 9)]),
        }
        for n in range(700)
    ]
    result = collect_rows(
        throttle(
            make_df(spark, rows, "seq bigint, ts timestamp_ntz, key string"),
            "key",
            5 * clock.SECOND,
        )
    )
    last_passed = {}
    for row in sorted(rows, key=lambda row: (row["ts"], row["seq"])):
        row["passed"] = (
            row["key"] not in last_passed
            or (row["ts"] - last_passed[row["key"]]["ts"]).total_seconds() >= 5
        )
        if row["passed"]:
            last_passed[row["key"]] = row
        row["passed_seq"] = last_passed[row["key"]]["seq"]
    assert_rows_equal(result, rows)


@pytest.mark.parametrize("seed", range(20))
def test_transport_minimises_cost(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 6, (5, 2))
    sinks = rng.integers(0, 6, (8, 2))
    supply = rng.integers(1, 4, 5)
    capacity = rng.integers(2, 4, 8)
    flows, _ = solve_min_cost_transport(sources, supply, sinks, capacity)
    assert (np.bincount(flows[:, 0], flows[:, 2], 5) == supply).all()
    assert (np.bincount(flows[:, 1], flows[:, 2], 8) <= capacity).all()
    cost = np.linalg.norm(sources[:, None] - sinks, axis=2)
    unit_cost = cost.repeat(supply, axis=0).repeat(capacity, axis=1)
    assert cost[flows[:, 0], flows[:, 1]] @ flows[:, 2] == pytest.approx(
        loops.min_assignment_cost(unit_cost)
    )


@pytest.mark.parametrize("seed", range(5))
def test_transport_cost_is_within_optimality_gap(seed):
    rng = np.random.default_rng(seed)
    sources = rng.random((60, 2))
    sinks = rng.random((60, 2)) + 0.3
    ones = np.ones(60, dtype=np.int64)
    flows, _ = solve_min_cost_transport(sources, ones, sinks, ones, gap=0.04)
    assert sorted(flows[:, 0]) == sorted(flows[:, 1]) == list(range(60))
    cost = np.linalg.norm(sources[:, None] - sinks, axis=2)
    assert cost[flows[:, 0], flows[:, 1]].sum() <= 1.04 * loops.min_assignment_cost(
        cost
    )
