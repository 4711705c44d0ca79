"""Tests for spatial tiling on synthetic data with one dense cluster and a few outliers."""

import pytest

from pedalgrid.operators import tiles


def test_dense_cluster_with_outliers_is_tiled_without_rematerializing_bikes(
    spark, monkeypatch
):
    monkeypatch.setattr(
        tiles, "materialize", lambda _: pytest.fail("the bikes were stored again")
    )
    extent_expr = (
        "CASE WHEN id % 1000 = 0 THEN 40 WHEN id % 10 = 0 THEN 2 ELSE 0.02D END"
    )
    coord_exprs = (
        f"({extent_expr}) * pmod(xxhash64(id, '{axis}'), 1000) / 1e3 - 0.01D AS {axis}"
        for axis in ("lat", "lon")
    )
    bikes_df = spark.range(50_000).selectExpr(
        "'all' AS zone", "id AS item_id", *coord_exprs, "0L AS since", "9L AS until"
    )
    tiled = tiles.Tiles.build(bikes_df, 2_000, whole_histories=True)
    assert tiled.size == 50_000 and tiled.boxes["size"].max() <= 2_000
    assert dict(tiled.items.groupBy("tile").count().collect()) == dict(
        zip(tiled.boxes["tile"], tiled.boxes["size"])
    )
