"""Distributed ranking, top-N and sampling that avoid shuffling an entire group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from plugcast.runtime import SEED, checkpoint, lookup_table

Order = Sequence[Column | str]


def with_rank(
    frame: DataFrame, order: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in `order` within each group, scaling to groups of any size.

    Rows are range-partitioned and sorted. A row's rank is its position among its group's rows in the partition plus
    the group's row count in earlier partitions. Checkpointing fixes the partition bounds, which Spark samples.
    """
    sorted_df = frame.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                "_group": struct(lit(0), *within),
                "_range": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets_df = (
        indexed_df.groupBy("_group", "_range")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select("_group", "_range", (cumulative_rows - col("_last")).alias("_shift"))
    )
    joined_df = indexed_df.join(
        lookup_table(offsets_df) if within else broadcast(offsets_df),
        ["_group", "_range"],
    )
    return joined_df.select(*frame.columns, expr(f"_place + _shift AS {name}"))


def top_n_rows(frame: DataFrame, order: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the first `limit` rows in `order`, with a 1-based rank in `rank_col`."""
    return (
        frame.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def uniform_hash(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the seed and key columns to a deterministic value uniformly distributed between 0 and 1."""
    return xxhash64(lit(seed), *keys) / 2.0**64 + 0.5


def exact_sample(
    frame: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows without replacement, independent of input order and partitioning.

    The rows with the lowest hash values are selected. To keep the sort small, rows are prefiltered with a
    threshold ten standard deviations above the expected cutoff.
    """
    threshold = (size + 10 * math.sqrt(size) + 100) / max(frame.count(), 1)
    hash_value = uniform_hash(keys, seed)
    return frame.where(hash_value <= threshold).orderBy(hash_value, *keys).limit(size)
