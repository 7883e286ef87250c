"""Sum fixed-size NumPy statistics over all rows of a DataFrame.

Iterative fits call this once per pass. Each task reduces its rows to one vector, whose length does not
depend on the data, and the vectors are summed by tree aggregation to bound the fan-in of each process.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

PARTIAL = "partial"
PARTIAL_SCHEMA = StructType().add(PARTIAL, "binary")
PARTS_SCHEMA = (
    StructType().add("key", "integer").add("part", "integer").add(PARTIAL, "binary")
)
FAN_IN = 16


def serialize_array(array: np.ndarray) -> pa.Array:
    """Serialize an array to a single binary value, which the JVM forwards without per-element processing."""
    return pa.array([array.tobytes()], pa.binary())


def unpacked(cell: pa.BinaryScalar, dtype=np.float64) -> np.ndarray:
    """Deserialize a binary value into a flat, read-only array."""
    return np.frombuffer(cell.as_buffer(), dtype)


def freeze_worker_gc() -> None:
    """Exempt the loaded modules from the garbage collection that a Python worker runs after every task.

    With pandas and Arrow loaded, that collection takes longer than a short pass itself.
    """
    if not gc.get_freeze_count():
        gc.freeze()


class PartialSums:
    """Run repeated sum aggregations over a checkpointed DataFrame, which stays cached inside a `with` block."""

    def __init__(self, df: DataFrame):
        self.frame = df
        self.partitions = df.rdd.getNumPartitions()

    def __enter__(self) -> "PartialSums":
        self.frame.persist()
        return self

    def __exit__(self, *_) -> None:
        self.frame.unpersist()

    def of(
        self, summarize: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray | None:
        """Return the flattened sum of `summarize` over all record batches, or None if there are no rows."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            total = _sum_vectors(summarize(batch) for batch in batches if len(batch))
            if total is not None:
                yield pa.record_batch({PARTIAL: serialize_array(total)})

        return sum_partials(
            self.frame.mapInArrow(sum_partition, PARTIAL_SCHEMA), self.partitions
        )


def sum_partials(partials: DataFrame, count: int) -> np.ndarray | None:
    """Sum the serialized vectors from `count` partitions, each of which holds at most one."""

    def merge_group(key: tuple, group: pa.Table) -> pa.Table:
        total = _sum_vectors(map(unpacked, group[PARTIAL]))
        return pa.table(
            {
                "branch": pa.array([key[0].as_py()], pa.int32()),
                PARTIAL: serialize_array(total),
            }
        )

    if count > FAN_IN:
        partials = partials.withColumn("branch", spark_partition_id())
    while count > FAN_IN:
        count = -(-count // FAN_IN)
        branches = partials.withColumn("branch", col("branch") % count).groupBy(
            "branch"
        )
        partials = branches.applyInArrow(merge_group, f"branch int, {PARTIAL} binary")
    return _sum_vectors(map(unpacked, partials.toArrow()[PARTIAL]))


def build_parts_batch(key: int, parts: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Build a `PARTS_SCHEMA` batch with one sequentially numbered row per vector, all with the same key."""
    keys, part_ids = (
        pa.array(column, pa.int32())
        for column in ([key] * len(parts), range(len(parts)))
    )
    return pa.record_batch(
        {"key": keys, "part": part_ids, PARTIAL: [part.tobytes() for part in parts]}
    )


def sum_partials_by_key(
    parts: DataFrame, count: int, finalize: Callable[[int, np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum up to `count` vectors from consecutive partitions per `key` and `part`, then apply `finalize(key, sum)`.

    Parts are distributed across tasks, so no single task has to sum or finalize all of a key's data.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        return group.slice(0, 1).set_column(
            2, PARTIAL, serialize_array(_sum_vectors(map(unpacked, group[PARTIAL])))
        )

    def finalize_group(group: pa.Table) -> pa.Table:
        freeze_worker_gc()
        result = finalize(
            group["key"][0].as_py(), _sum_vectors(map(unpacked, group[PARTIAL]))
        )
        return group.slice(0, 1).set_column(2, PARTIAL, serialize_array(result))

    if count > FAN_IN:
        parts = parts.withColumn("branch", spark_partition_id())
    while count > FAN_IN:
        count = -(-count // FAN_IN)
        branches = parts.withColumn("branch", col("branch") % count)
        parts = branches.groupBy("key", "part", "branch").applyInArrow(
            merge_group, branches.schema
        )
    return (
        parts.drop("branch")
        .groupBy("key", "part")
        .applyInArrow(finalize_group, PARTS_SCHEMA)
    )


def _sum_vectors(vectors: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for vector in vectors:
        total = (
            np.array(vector, np.float64)
            if total is None
            else np.add(total, vector, out=total)
        )
    return total
