"""Tests for vectorized leaf lookup using bitmasks with one bit per example."""

from unittest.mock import patch

import numpy as np

from plugcast.models import trees
from plugcast.models.fitted import Predictor


def random_splits(rng: np.random.Generator) -> np.ndarray:
    """Generate trees of varying size over three numeric features and two category digits, each with four bins."""

    def make_split(num_leaves: int) -> tuple:
        feature_idx = rng.integers(5)
        low = rng.integers(4)
        return (
            rng.integers(num_leaves),
            feature_idx,
            low,
            trees.MAX_BINS if feature_idx < 3 else low,
        )

    return trees.stack_splits(
        [[make_split(s + 1) for s in range(size)] for size in (0, 1, 7, 32, 254)]
    )


def test_each_split_condition_is_evaluated_once_across_trees():
    rng = np.random.default_rng(0)
    splits = random_splits(rng)
    bins = rng.choice(np.uint8([0, 1, 2, 3, trees.UNSEEN]), (5, 20_003))
    expected = np.zeros((len(splits), bins.shape[1]), int)
    for tree, leaves in zip(splits, expected):
        for leaf, (parent, feature_idx, low, high) in enumerate(tree, start=1):
            leaves[
                (leaves == parent)
                & (low <= bins[feature_idx])
                & (bins[feature_idx] <= high)
            ] = leaf
    with patch.object(trees, "_in_range", wraps=trees._in_range) as in_range_spy:
        np.testing.assert_array_equal(trees.find_leaves(splits, bins), expected)
    assert in_range_spy.call_count == len(
        np.unique(splits[:, :, 1:].reshape(-1, 3), axis=0)
    )


def test_permuting_a_feature_reevaluates_only_its_splits():
    rng = np.random.default_rng(1)
    edges = np.tile([0.5, 1.5, 2.5], (3, 1))
    values = rng.integers(-9, 9, (5, 255)).astype(float)
    ensemble = trees.TreeEnsemble(edges, 1, random_splits(rng), values, 0.5, False)
    inputs = rng.integers(-1, 4, (5, 501)).astype(float)
    permutations = [
        (feature_idx, rng.permutation(501))
        for feature_idx in range(5)
        for _ in range(2)
    ]
    actual = ensemble.predict_variants(inputs, permutations)
    expected = Predictor.predict_variants(ensemble, inputs, permutations)
    np.testing.assert_array_equal(next(actual), next(expected))
    for feature_idx, _ in permutations[1:]:
        with patch.object(trees, "_in_range", wraps=trees._in_range) as in_range_spy:
            np.testing.assert_array_equal(next(actual), next(expected))
        assert {call.args[1] for call in in_range_spy.call_args_list} == {feature_idx}
