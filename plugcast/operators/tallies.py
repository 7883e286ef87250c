"""Per-position statistics of a wide vector column, pre-aggregated within tasks before the Spark aggregation.

Exploding the vectors would produce one row per element. Instead, each task processes a bounded chunk of vectors
at a time and emits only partial aggregates per position. Non-finite values are ignored.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plugcast.functions.arrays import to_matrix
from plugcast.operators.partials import freeze_worker_gc, unpacked
from plugcast.operators.quantiles import (
    Histogram,
    coarsen_histogram,
    exact_quantiles,
    histograms,
)
from plugcast.runtime import checkpoint

# About 32 MB of doubles.
CHUNK_VALUES = 4_000_000
# Number of rows transposed at a time, so that each block fits in the CPU cache.
TRANSPOSE_BLOCK_ROWS = 512
# Fibonacci hashing multiplier (64-bit golden ratio), which distributes bit patterns evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vectors:
    """Rows with a `vector` of length `width` and a `part` index. A value's group ID is part * width + position."""

    rows: DataFrame
    width: int

    @staticmethod
    def of(
        rows: DataFrame, vector_col: str, width: int, part: Column | None = None
    ) -> "Vectors":
        return Vectors(
            rows.select(vector_col, lit(0) if part is None else part).toDF(
                "vector", "part"
            ),
            width,
        )

    def per_group(
        self, summarize: Callable[[np.ndarray], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply `summarize` to each non-empty group in each chunk and prepend a `group` column to its output."""

        def process_chunk(columns: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
            return (
                (group, *row)
                for group, values in _iter_groups(columns, parts)
                for row in summarize(values)
            )

        return self._per_chunk(process_chunk, f"group int, {schema}")

    def histograms(self) -> tuple[dict[int, Histogram], int]:
        """Return a coarse histogram for each non-empty group, and the total row count."""
        row_count_group = -1

        def process_chunk(columns: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
            yield row_count_group, [len(parts)], [0.0], [0.0]
            for group, values in _iter_groups(columns, parts):
                distinct, counts = np.unique(values, return_counts=True)
                histogram = coarsen_histogram(Histogram(counts, distinct, distinct))
                yield group, histogram.counts, histogram.lows, histogram.highs

        buckets = self._per_chunk(
            process_chunk,
            "group int, copies array<long>, value array<double>, up_to array<double>",
        )
        group_histograms = histograms(
            buckets.selectExpr("group", "inline(arrays_zip(copies, value, up_to))")
        )
        row_count = (
            group_histograms.pop(row_count_group).total if group_histograms else 0
        )
        return group_histograms, row_count

    def medians(self, coarse_histograms: Mapping[int, Histogram]) -> dict[int, float]:
        """Return the exact median of each group in `coarse_histograms`.

        Groups are cumulative here: each also includes the values at the same position in all earlier parts.
        The vectors are scanned once, and only values in the median buckets are kept for further refinement.
        """
        median_bounds = {
            group: histogram.bounds_of(0.5)
            for group, histogram in coarse_histograms.items()
        }
        unresolved = {
            group: (*divmod(group, self.width), *bounds)
            for group, bounds in median_bounds.items()
            if bounds[0] < bounds[1]
        }

        def process_chunk(columns: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
            for group, (part, position, low, high) in unresolved.items():
                is_candidate = (
                    (low <= columns[position])
                    & (columns[position] <= high)
                    & (parts <= part)
                )
                yield group, *np.unique(
                    columns[position][is_candidate], return_counts=True
                )

        candidates = self._per_chunk(
            process_chunk, "group int, value array<double>, copies array<long>"
        )
        values = (checkpoint(candidates) if unresolved else candidates).selectExpr(
            "group", "inline(arrays_zip(value, copies))"
        )
        return {
            group: median
            for group, (median,) in exact_quantiles(
                values, [0.5], coarse_histograms
            ).items()
        }

    def distinct_counts(
        self, rows: int, normalize: Callable[[np.ndarray], np.ndarray]
    ) -> dict[int, int]:
        """Return the exact distinct count of each non-empty group after applying `normalize` to its values.

        Values are hash-partitioned so that each bucket of a group holds about one chunk. The number of buckets
        is derived from `rows`, the total row count.
        """
        num_buckets = max(1, math.ceil(rows / CHUNK_VALUES))

        def partition_by_hash(values: np.ndarray) -> Iterator[tuple]:
            distinct = np.unique(normalize(values) + 0.0)
            bucket_ids = (
                (distinct.view(np.uint64) * HASH_MULTIPLIER >> 32) % num_buckets
            ).astype(np.min_scalar_type(num_buckets))
            buckets = np.split(
                distinct[np.argsort(bucket_ids, kind="stable")],
                np.bincount(bucket_ids).cumsum()[:-1],
            )
            return (
                (bucket_id, bucket.tobytes())
                for bucket_id, bucket in enumerate(buckets)
                if len(bucket)
            )

        def count_distinct(bucket: pa.Table) -> pa.Table:
            distinct = np.unique(
                np.concatenate([unpacked(cell) for cell in bucket["values"]])
            )
            return pa.table({"group": bucket["group"][:1], "count": [len(distinct)]})

        by_bucket = self.per_group(
            partition_by_hash, "hand int, values binary"
        ).groupBy("group", "hand")
        return dict(
            by_bucket.applyInArrow(count_distinct, "group int, count long")
            .groupBy("group")
            .sum("count")
            .collect()
        )

    def _per_chunk(
        self,
        process_chunk: Callable[[np.ndarray, np.ndarray], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        width = self.width
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        chunk_size = max(CHUNK_VALUES // max(width, 1), TRANSPOSE_BLOCK_ROWS)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            for chunk in _iter_chunks(batches, width, chunk_size):
                if rows := list(process_chunk(*chunk)):
                    yield pa.record_batch(
                        [list(cells) for cells in zip(*rows)], schema=arrow_schema
                    )

        return self.rows.mapInArrow(process_partition, schema)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], width: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (position x vector) matrices with each vector's part index. Each chunk overwrites the previous one."""
    columns = np.empty((width, chunk_size))
    parts = np.empty(chunk_size, np.int32)
    offset = 0
    for batch in filter(len, batches):
        vectors = to_matrix(batch["vector"])
        batch_parts = batch["part"].to_numpy()
        for start in range(0, len(batch), TRANSPOSE_BLOCK_ROWS):
            if offset + TRANSPOSE_BLOCK_ROWS > chunk_size:
                yield columns[:, :offset], parts[:offset]
                offset = 0
            block = vectors[start : start + TRANSPOSE_BLOCK_ROWS]
            columns[:, offset : offset + len(block)] = block.T
            parts[offset : offset + len(block)] = batch_parts[
                start : start + TRANSPOSE_BLOCK_ROWS
            ]
            offset += len(block)
    if offset:
        yield columns[:, :offset], parts[:offset]


def _iter_groups(
    columns: np.ndarray, parts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and finite values of each group in a chunk, skipping groups that have none."""
    distinct_parts = np.unique(parts).tolist()
    for part in distinct_parts:
        part_columns = (
            columns
            if len(distinct_parts) == 1
            else columns.compress(parts == part, axis=1)
        )
        for group, column in enumerate(part_columns, start=part * len(columns)):
            if len(values := column[np.isfinite(column)]):
                yield group, values
