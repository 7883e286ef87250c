"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples signature positions and splits its documents by their MinHash values at those positions.
A node draws enough samples that a similar pair is expected to share more than one child. The probability that the
pair shares a leaf therefore does not vanish with depth, and multiple independent trees boost it to the target
recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from plugcast.llm.batches import rebatch_by_key
from plugcast.llm.near_duplicates.components import local_components
from plugcast.llm.near_duplicates.shingles import MINHASH_BYTES, SIGNATURE_LENGTH
from plugcast.runtime import lookup_table, stored

MAX_STRIDE = 16


@dataclass(frozen=True)
class Forest:
    """Parameters for a forest of `trees` trees, where each node draws `branches` samples of `stride` MinHash values.

    Two documents in a leaf are candidates if their signatures match in at least `min_agreement` positions.
    """

    trees: int
    branches: int
    stride: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Choose parameters that achieve roughly `recall` at similarity `threshold`, and higher recall above it."""
        max_miss_prob = (1 - recall) / 2
        stride = max([1, *(n for n in range(1, MAX_STRIDE + 1) if threshold**n >= 0.5)])
        collision_prob = threshold**stride
        branches = math.ceil(1.5 / collision_prob)
        # The probability that a tree misses a pair (all shared paths go extinct) is the least fixed point of this map.
        tree_miss_prob = 0.0
        for _ in range(200):
            tree_miss_prob = (
                1 - collision_prob + collision_prob * tree_miss_prob
            ) ** branches
        trees = math.ceil(math.log(max_miss_prob, max(tree_miss_prob, max_miss_prob)))
        binomial_pmf = (
            math.comb(SIGNATURE_LENGTH, n)
            * threshold**n
            * (1 - threshold) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH + 1)
        )
        return cls(
            trees,
            branches,
            stride,
            sum(cdf <= max_miss_prob for cdf in accumulate(binomial_pmf)),
        )


def find_candidate_groups(
    signatures: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Return candidate groups as (`anchor`, `doc_id`) rows, where `anchor` is the minimum id in the group.

    Nodes with at most `leaf_size` documents are compared exhaustively. A larger node is split again, unless it
    retains so many of its parent's documents that splitting no longer saves comparisons; it then becomes one group.
    Node sizes therefore shrink geometrically, and a group of any size takes one row per member rather than per pair.
    """
    roots = explode(sequence(lit(1), lit(forest.trees)).cast("array<long>"))
    frontier = signatures.select(
        "doc_id", "signature", roots.alias("node"), lit(None).cast("long").alias("size")
    )
    is_leaf = col("size") <= leaf_size
    is_dense = coalesce(
        col("size") * math.sqrt(forest.branches) > col("parent_size"), lit(False)
    )
    levels = []
    while True:
        levels.append(stored(_build_next_level(frontier, forest), "tree-level"))
        nodes_to_split = levels[-1].where(~is_leaf & ~is_dense)
        if nodes_to_split.isEmpty():
            break
        frontier = signatures.join(
            lookup_table(nodes_to_split.select("doc_id", "node", "size")), "doc_id"
        )

    nodes = reduce(DataFrame.unionByName, levels)
    leaves = (
        nodes.where(is_leaf)
        .select("members", "doc_id")
        .distinct()
        .join(signatures, "doc_id")
    )
    leaf_groups = (
        leaves.repartition("members")
        .sortWithinPartitions("members", "doc_id")
        .mapInArrow(
            lambda batches: _compare_leaves(batches, forest.min_agreement),
            "anchor long, doc_id long",
        )
    )
    dense_groups = nodes.where(~is_leaf & is_dense).select("anchor", "doc_id")
    return leaf_groups.unionByName(dense_groups).where("anchor <> doc_id").distinct()


def _child_node_id(branch: int, forest: Forest) -> Column:
    """Return the id of the child of `node` that a document is assigned to for the given branch."""
    positions = (
        pmod(F.hash("node", lit(branch), lit(step)), SIGNATURE_LENGTH)
        for step in range(forest.stride)
    )
    minhashes = (
        substring("signature", pos * MINHASH_BYTES + 1, MINHASH_BYTES)
        for pos in positions
    )
    return xxhash64("node", lit(branch), *minhashes)


def _build_next_level(frontier: DataFrame, forest: Forest) -> DataFrame:
    """Assign documents to child nodes, dropping singletons. Nodes with the same documents share a `members` hash."""
    children = explode(
        array(*(_child_node_id(branch, forest) for branch in range(forest.branches)))
    )
    paths = frontier.select(
        "doc_id", col("size").alias("parent_size"), children.alias("node")
    )
    nodes = paths.groupBy("node").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("anchor"),
        bit_xor(xxhash64("doc_id")).alias("members"),
    )
    # Materialize the node sizes first: Spark only splits a skewed key when both join inputs are plain.
    return paths.join(
        stored(nodes.where("size > 1"), "tree-nodes").hint("shuffle_hash"), "node"
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_key(batches, "members"):
        ids = batch["doc_id"].to_numpy()
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint16
        ).reshape(-1, SIGNATURE_LENGTH)
        anchors = ids.copy()
        for start, end in zip(offsets, offsets[1:]):
            leaf = signatures[start:end]
            agreement = (leaf[:, None] == leaf).sum(axis=2, dtype=np.uint8)
            anchors[start:end] = ids[
                start + local_components(agreement >= min_agreement)
            ]
        yield pa.record_batch({"anchor": anchors, "doc_id": ids}).filter(anchors != ids)
