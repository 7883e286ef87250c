"""Regression tree ensembles over binned inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np

from plugcast.models.fitted import Predictor
from plugcast.operators.quantiles import Histogram

MAX_BINS = 254
# Sentinel bins: UNSEEN is for categories not seen in training, and NEVER matches no example.
UNSEEN, NEVER = 254, 255

# Cells (trees x examples) processed per chunk, sized to fit in the CPU cache.
CELLS_PER_CHUNK = 1 << 17
# With at least this many examples, it is faster to evaluate one tree at a time using bitmasks.
MIN_BITWISE_EXAMPLES = 16_384
# Examples per chunk when looking up leaf values, sized to fit in the CPU cache.
SUM_CHUNK_EXAMPLES = 16_384


def compute_bin_edges(histogram: Histogram | None, bins: int) -> np.ndarray:
    """Return `bins - 1` ascending bin edges for one feature, padded with infinity.

    Some edges follow the quantiles and others are evenly spaced on a square-root scale. Quantiles alone would put
    all hours of the few very busy stations into one bin.
    """
    edges = (
        (histogram.highs[:-1] + histogram.lows[1:]) / 2 if histogram else np.empty(0)
    )
    if len(edges) >= bins:
        by_quantile = np.searchsorted(
            histogram.counts.cumsum(),
            np.linspace(0, histogram.total, bins // 2 + 1)[1:-1],
        )
        sqrt_edges = np.sign(edges) * np.sqrt(np.abs(edges))
        by_range = np.searchsorted(
            sqrt_edges, np.linspace(sqrt_edges[0], sqrt_edges[-1], bins // 2)
        )
        edges = edges[
            np.unique(np.minimum(np.r_[by_quantile, by_range], len(edges) - 1))
        ]
    return np.r_[edges, np.full(bins - 1 - len(edges), np.inf)]


def to_bins(inputs: np.ndarray, edges: np.ndarray, num_digits: int) -> np.ndarray:
    """Bin the inputs into one row per numeric feature, followed by `num_digits` rows per categorical input.

    Category IDs are base-N encoded, where N is the number of bins. With few categories a single split can isolate
    any of them; with more, it takes one split per digit.
    """
    base = edges.shape[1] + 1
    category_ids = inputs[len(edges) :].astype(np.int64)
    feature_bins = [
        feature_edges.searchsorted(values)
        for feature_edges, values in zip(edges, inputs)
    ]
    digit_bins = [
        np.where(row < 0, UNSEEN, row // base**i % base)
        for row in category_ids
        for i in range(num_digits)
    ]
    return np.array(feature_bins + digit_bins, np.uint8)


def find_leaves(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of every example in every tree, with shape (trees, examples).

    `splits[tree, s]` is (parent leaf, row of `bins`, low, high): examples in the parent leaf whose bin is in that
    range move to the new leaf s + 1. Split s is applied across trees in a few vectorized uint8 operations.
    """
    if bins.shape[1] >= MIN_BITWISE_EXAMPLES:
        return np.fromiter(
            iter_leaves_by_tree(splits, bins), (np.uint8, bins.shape[1]), len(splits)
        )
    leaves = np.zeros((len(splits), bins.shape[1]), np.uint8)
    parents, lows, highs = (
        splits[:, :, field, None].astype(np.uint8) for field in (0, 2, 3)
    )
    trees_per_chunk = max(1, CELLS_PER_CHUNK // max(bins.shape[1], 1))
    for start in range(0, len(splits), trees_per_chunk):
        trees = slice(start, start + trees_per_chunk)
        chunk_leaves = leaves[trees]
        for s in np.flatnonzero((splits[trees, :, 2] < NEVER).any(axis=0)):
            # uint8 subtraction wraps around, so a bin below the range compares as above it.
            in_range = (
                bins[splits[trees, s, 1]] - lows[trees, s]
                <= highs[trees, s] - lows[trees, s]
            )
            in_new_leaf = in_range & (chunk_leaves == parents[trees, s])
            np.maximum(
                chunk_leaves,
                in_new_leaf.view(np.uint8) * np.uint8(s + 1),
                out=chunk_leaves,
            )
    return leaves


def iter_leaves_by_tree(splits: np.ndarray, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows of `find_leaves`. For large batches, only one tree's leaf indices are in memory at a time.

    Large batches use bitmasks with one bit per example, and range checks shared by several splits are cached.
    """
    if bins.shape[1] < MIN_BITWISE_EXAMPLES:
        yield from find_leaves(splits, bins)
        return
    in_range = cache(partial(_in_range, bins))
    leaf_masks = np.empty((splits.shape[1] + 1, -(-bins.shape[1] // 8)), np.uint8)
    mask_views = list(leaf_masks)
    for tree in splits.tolist():
        leaf_masks[0] = 0xFF
        for child_mask, (parent, *condition) in zip(mask_views[1:], tree):
            mask_views[parent] ^= np.bitwise_and(
                mask_views[parent], in_range(*condition), out=child_mask
            )
        yield _decode_leaf_indices(leaf_masks, bins.shape[1])


def _decode_leaf_indices(leaf_masks: np.ndarray, num_examples: int) -> np.ndarray:
    """Convert per-leaf membership bitmasks to a leaf index per example. Overwrites `leaf_masks`.

    The upper half of the leaves gives the most significant bit of the index and is then ORed into the lower half.
    """
    leaves = np.zeros((*leaf_masks.shape[1:-1], num_examples), np.uint8)
    for bit in reversed(range((len(leaf_masks) - 1).bit_length())):
        leaf_masks, upper_half = leaf_masks[: 1 << bit], leaf_masks[1 << bit :]
        leaf_masks[: len(upper_half)] |= upper_half
        leaves += leaves
        leaves += np.unpackbits(
            np.bitwise_or.reduce(upper_half), axis=-1, count=num_examples
        )
    return leaves


def _evaluate_splits(
    splits: np.ndarray, bins: np.ndarray | Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return the `_in_range` bitmask for each split."""
    in_range = cache(partial(_in_range, bins))
    return np.array([in_range(*split) for split in splits[:, 1:].tolist()], np.uint8)


def _in_range(
    bins: np.ndarray | Mapping[int, np.ndarray], row: int, low: int, high: int
) -> np.ndarray:
    """Return a packed bitmask of the examples whose bin in `row` is in the inclusive range [low, high]."""
    return np.packbits(
        bins[row] >= low
        if high >= MAX_BINS
        else bins[row] - np.uint8(low) <= high - low
    )


def _traverse_trees(
    parents: np.ndarray, split_masks: Sequence[np.ndarray], num_examples: int
) -> np.ndarray:
    """Return the leaf indices, given each split's parent leaf `parents[tree, s]` and bitmask `split_masks[s][tree]`."""
    trees = np.arange(len(parents))
    leaf_masks = np.empty(
        (len(split_masks) + 1, len(trees), -(-num_examples // 8)), np.uint8
    )
    leaf_masks[0] = 0xFF
    for leaf, (parent, split_mask) in enumerate(zip(parents.T, split_masks), start=1):
        parent_mask = leaf_masks[parent, trees]
        leaf_masks[parent, trees] = parent_mask ^ np.bitwise_and(
            parent_mask, split_mask, out=leaf_masks[leaf]
        )
    return _decode_leaf_indices(leaf_masks, num_examples)


def stack_splits(trees: Sequence[Sequence[Sequence[int]]]) -> np.ndarray:
    """Stack the splits of several trees into one array, padding smaller trees with no-op splits."""
    stacked = np.tile(
        np.int16([0, 0, NEVER, NEVER]), (len(trees), max(map(len, trees), default=0), 1)
    )
    for padded, splits in zip(stacked, trees):
        padded[: len(splits)] = np.reshape(splits, (-1, 4))
    return stacked


def stack_values(trees: Sequence[Sequence[float]]) -> np.ndarray:
    """Stack the leaf values of several trees into one zero-padded array."""
    stacked = np.zeros((len(trees), max(map(len, trees), default=1)))
    for padded, values in zip(stacked, trees):
        padded[: len(values)] = values
    return stacked


def sum_leaf_values(
    splits: np.ndarray, values: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Sum each example's leaf values across all trees."""
    total = np.zeros(bins.shape[1])
    chunks = [
        slice(start, start + SUM_CHUNK_EXAMPLES)
        for start in range(0, len(total), SUM_CHUNK_EXAMPLES)
    ]
    for tree_values, leaves in zip(values, iter_leaves_by_tree(splits, bins)):
        for chunk in chunks:
            total[chunk] += tree_values.take(leaves[chunk], mode="wrap")
    return total


def _accumulate_leaf_values(values: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    total = np.zeros(leaves.shape[1])
    for tree_values, tree_leaves in zip(values, leaves):
        total += tree_values.take(tree_leaves)
    return total


@dataclass(frozen=True)
class TreeEnsemble(Predictor):
    """Predicts a base value plus the sum of the tree outputs, exponentiated if `log_link` is set.

    Consecutive trees with identical splits are stored as a single tree with their leaf values summed.
    """

    edges: np.ndarray
    digits: int
    splits: np.ndarray
    values: np.ndarray
    base: float
    log_link: bool

    def _response(self, total: np.ndarray) -> np.ndarray:
        return np.exp(self.base + total) if self.log_link else self.base + total

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self._response(
            sum_leaf_values(
                self.splits, self.values, to_bins(inputs, self.edges, self.digits)
            )
        )

    def predict_variants(
        self, inputs: np.ndarray, shuffles: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield predictions per permutation, re-evaluating only the splits and trees that use the permuted input."""
        bins = to_bins(inputs, self.edges, self.digits)
        num_features = len(self.edges)
        num_examples = inputs.shape[1]
        row_to_input = np.r_[
            :num_features, np.arange(num_features, len(inputs)).repeat(self.digits)
        ]
        by_split = self.splits.swapaxes(0, 1)
        split_inputs = np.where(
            by_split[:, :, 2] < NEVER, row_to_input[by_split[:, :, 1]], -1
        )
        base_masks = _evaluate_splits(by_split.reshape(-1, 4), bins).reshape(
            *split_inputs.shape, -(-num_examples // 8)
        )
        total = _accumulate_leaf_values(
            self.values, _traverse_trees(self.splits[:, :, 0], base_masks, num_examples)
        )
        for input_index, input_shuffles in groupby(shuffles, key=itemgetter(0)):
            affected = (split_inputs == input_index).any(axis=0)
            parents = self.splits[affected, :, 0]
            values = self.values[affected]
            masks = base_masks[:, affected]
            unaffected_sum = total - _accumulate_leaf_values(
                values, _traverse_trees(parents, masks, num_examples)
            )
            uses_input = split_inputs[:, affected] == input_index
            input_splits = by_split[split_inputs == input_index]
            for _, permutation in input_shuffles:
                permuted = {
                    row: bins[row].take(permutation)
                    for row in np.flatnonzero(row_to_input == input_index)
                }
                if len(input_splits):
                    masks[uses_input] = _evaluate_splits(input_splits, permuted)
                yield self._response(
                    unaffected_sum
                    + _accumulate_leaf_values(
                        values, _traverse_trees(parents, masks, num_examples)
                    )
                )

    @staticmethod
    def weighted_mean(
        ensembles: Sequence[TreeEnsemble], weights: Sequence[float]
    ) -> TreeEnsemble:
        """Blend squared-loss ensembles with identical bin edges into one that predicts their weighted mean."""
        if any(
            model.log_link or not np.array_equal(model.edges, ensembles[0].edges)
            for model in ensembles
        ):
            raise ValueError(
                "Only squared-loss ensembles fitted to the same rows can be blended"
            )
        return replace(
            ensembles[0],
            splits=stack_splits([tree for model in ensembles for tree in model.splits]),
            values=stack_values(
                [
                    weight * tree
                    for model, weight in zip(ensembles, weights)
                    for tree in model.values
                ]
            ),
            base=sum(weight * model.base for model, weight in zip(ensembles, weights)),
        )
