"""Neighbours for synthetic rows against a comparison of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from roadsense.operators.oversample import minority_neighbours, nearest_in_tile, tiles_within


@pytest.mark.parametrize("tile_rows", [128, 4096])
def test_neighbours_equal_all_pairs(spark, tile_rows):
    """Made-up rows, a third of them alike."""
    rng = np.random.default_rng(5)
    n = 600
    cats = rng.integers(0, 4, (n, 2)).astype(float)
    nums = np.stack([rng.integers(0, 24, n), rng.normal(20, 2, n)], 1)
    cats[::3], nums[::3] = 1, (8, 20.5)
    rows = spark.createDataFrame([(i + 1, *map(float, (*cats[i], *nums[i]))) for i in range(n)], "_rank long, a double, b double, h double, x double")
    d2 = 2.0 * (cats[:, None] != cats).sum(2) + ((nums[:, None] - nums) ** 2).sum(2)
    np.fill_diagonal(d2, np.inf)
    found = minority_neighbours(rows, ["a", "b"], ["h", "x"], 5, tile_rows).orderBy("qid", "pos").toPandas()
    assert found.nid.to_numpy().reshape(n, 5).tolist() == (np.argsort(d2, axis=1, kind="stable")[:, :5] + 1).tolist()
    few = minority_neighbours(rows.where("_rank <= 3"), ["a", "b"], ["h", "x"], 5, tile_rows)
    assert few.count() == 6


def test_far_tiles_are_left_out():
    low, high = np.array([[0.0, 0.0], [3.0, 0.0], [0.0, 9.0]]), np.array([[1.0, 2.0], [5.0, 2.0], [1.0, 9.5]])
    assert tiles_within(np.array([[1.0, 3.0]]), np.array([2.5]), low, high, 1).tolist() == [[True, False, False]]


def test_a_full_tile_is_compared_in_small_blocks():
    """Made-up rows; a block of all pairs would take 128 MB."""
    rng = np.random.default_rng(3)
    tile = pa.table({"_rank": np.arange(4096), "a": rng.integers(0, 9, 4096).astype(float), "x": rng.normal(size=4096)})
    tracemalloc.start()
    found = nearest_in_tile(tile, tile, 5, ["a"], ["x"])
    assert tracemalloc.get_traced_memory()[1] < 30e6
    tracemalloc.stop()
    assert found.num_rows == 5 * 4096
