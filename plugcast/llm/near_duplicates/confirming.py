"""Confirm links within candidate groups on full shingle sets.

Each member is first compared with its group's anchor, which settles pairs and tight groups of any size in linear
work. Members that the anchor does not take are then compared with all others, in tiles of bounded size. A tile
returns only enough links to connect what it found, so the pairs of a group never become rows.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from plugcast.llm.batches import (
    lengths_to_offsets,
    rebatch_by_key,
    release_memory_after,
)
from plugcast.llm.near_duplicates.components import local_components
from plugcast.runtime import stored

# A document counts as one in a block for every so many shingles, so that blocks of long documents are smaller.
SHINGLES_PER_BLOCK_SLOT = 1000
_COLUMN_BATCH_SIZE = 4096


def verify_candidate_links(
    groups: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Rows of `low` and `high` that connect exactly what Jaccard similarities from `threshold` on connect in a group.

    `groups` has `anchor` and `doc_id`; `sets` has the `doc_id` and `shingles` of both.
    """
    anchors = sets.select(
        col("doc_id").alias("anchor"), col("shingles").alias("anchor_shingles")
    )
    common = size(array_intersect("shingles", "anchor_shingles")).cast("long")
    both = size("shingles").cast("long") + size("anchor_shingles")
    members = stored(
        groups.join(sets, "doc_id")
        .join(anchors, "anchor")
        .select(
            "anchor",
            "doc_id",
            ceil(size("shingles") / SHINGLES_PER_BLOCK_SLOT).alias("places"),
            _meets_jaccard_threshold(common, both, threshold).alias("taken"),
        ),
        "anchor-links",
    )
    in_tiles = (
        _assign_tiles(members, block_size)
        .join(sets, "doc_id")
        .select("doc_id", "shingles", explode("tiles").alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(
            lambda batches: release_memory_after(_compare_tiles(batches, threshold)),
            "low long, high long",
        )
    )
    with_anchors = members.where("taken").selectExpr(
        "least(anchor, doc_id) AS low", "greatest(anchor, doc_id) AS high"
    )
    return with_anchors.unionByName(in_tiles)


def _meets_jaccard_threshold(common, both, threshold: Fraction):
    """Whether common / (both - common) reaches the threshold, in integers; for columns and arrays alike."""
    return (
        common * (threshold.numerator + threshold.denominator)
        >= both * threshold.numerator
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """The `tiles` of each member. A tile is a pair of blocks, at least one of them of members not yet taken."""
    blocks = members.groupBy("anchor").agg(
        ceil(F.sum(when(~col("taken"), col("places")).otherwise(0)) / block_size).alias(
            "open_blocks"
        ),
        ceil(F.sum(when(col("taken"), col("places")).otherwise(0)) / block_size).alias(
            "taken_blocks"
        ),
        count("*").alias("size"),
    )
    open_blocks = col("open_blocks")
    taken_blocks = col("taken_blocks")
    draw = xxhash64("doc_id")
    own = when(col("taken"), open_blocks + pmod(draw, taken_blocks)).otherwise(
        pmod(draw, open_blocks)
    )
    partners = when(col("taken"), open_blocks).otherwise(open_blocks + taken_blocks)
    # A block meets itself in each of its tiles, and needs a tile of its own only if there is no other block.
    others = F.filter(
        sequence(lit(0), partners - 1), lambda other: (other != own) | (partners == 1)
    )
    tiles = transform(
        others,
        lambda other: xxhash64("anchor", least(own, other), greatest(own, other)),
    )
    unsettled = stored(blocks.where("open_blocks > 0 AND size > 1"), "group-blocks")
    return members.join(unsettled, "anchor").select("doc_id", tiles.alias("tiles"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_key(batches, "tile"):
        ids = batch["doc_id"].to_numpy()
        shingles = batch["shingles"].flatten().to_numpy()
        sizes = pc.list_value_length(batch["shingles"]).to_numpy().astype(np.int64)
        first_shingle = lengths_to_offsets(sizes)
        lows = ids.copy()
        for start, end in zip(offsets, offsets[1:]):
            own = sizes[start:end]
            common = _compute_intersection_sizes(
                shingles[first_shingle[start] : first_shingle[end]], own
            )
            lows[start:end] = ids[
                start
                + local_components(
                    _meets_jaccard_threshold(common, own[:, None] + own, threshold)
                )
            ]
        yield pa.record_batch({"low": lows, "high": ids}).filter(lows != ids)


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles any two different sets share, given their shingles one set after another."""
    order = np.argsort(shingles)
    ordered = shingles[order]
    owners = np.repeat(np.arange(len(sizes)), sizes)[order]
    repeats = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    is_shared = repeats | np.roll(repeats, -1)
    owners = owners[is_shared]
    columns = np.cumsum(~repeats[is_shared]) - 1
    common = np.zeros((len(sizes), len(sizes)), np.int64)
    width = columns[-1] + 1 if len(columns) else 0
    for first in range(0, width, _COLUMN_BATCH_SIZE):
        part = slice(*np.searchsorted(columns, [first, first + _COLUMN_BATCH_SIZE]))
        has = np.zeros((len(sizes), min(_COLUMN_BATCH_SIZE, width - first)), np.float32)
        has[owners[part], columns[part] - first] = 1
        common += (has @ has.T).astype(np.int64)
    return common
