"""Tests for peak memory usage and leaf value sums in a boosting pass."""

import tracemalloc

import numpy as np

from plugcast.models import trees


def test_sum_leaf_values_materializes_one_tree_at_a_time():
    rng = np.random.default_rng(0)
    num_rows = 40_003
    num_trees = 200
    bins = rng.integers(0, 4, (2, num_rows), np.uint8)
    values = rng.normal(size=(num_trees, 3))
    splits = trees.stack_splits(
        [[(0, 0, tree % 4, trees.MAX_BINS), (1, 1, 2, 2)] for tree in range(num_trees)]
    )
    tracemalloc.start()
    try:
        total, (_, peak_bytes) = (
            trees.sum_leaf_values(splits, values, bins),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    expected = sum(
        leaf_values[(bins[0] >= tree % 4) * (1 + (bins[1] == 2))]
        for tree, leaf_values in enumerate(values)
    )
    np.testing.assert_array_equal(total, expected)
    assert peak_bytes < num_trees * num_rows / 4
