"""Compute exact quantiles without collecting the values in one task or on the driver.

Spark's `percentile` holds every distinct value of a group in one task. Here the first pass builds a coarse
histogram, and each later pass subdivides only the buckets that contain a target rank. Every pass is a
small aggregation that narrows the search range by a factor of about 2,000.

Inputs are in long format: a low-cardinality integer `group` and a double `value`. An optional `copies` column
weights each row. For coarse histograms, an optional `up_to` column gives the row's maximum within the same bucket.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, posexplode

from plugcast.functions.cells import is_finite
from plugcast.runtime import create_small_dataframe

SUBDIVISIONS = 2048

# Buckets on an eighth-root scale: about 3% wide near 1, fine enough at any magnitude, and at most 32,769 per group.
# Group and bucket index are packed into one integer key, which Spark aggregates much faster than two columns.
STEPS_TO_ONE, LAST_STEP = 256.5, 16384
COARSE_BUCKET = f"group * 40503L + int(signum(value) * least(sqrt(sqrt(sqrt(abs(value)))) * {STEPS_TO_ONE}D + 1, {LAST_STEP}D))"


@dataclass(frozen=True)
class Histogram:
    """The count, minimum and maximum of each non-empty bucket of one group, in ascending order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts.sum())

    def bounds_of(self, probability: float) -> tuple[float, float]:
        """Return the value range of the one or two buckets that determine a quantile."""
        rank = probability * (self.total - 1)
        first, last = np.searchsorted(
            self.counts.cumsum(), [math.floor(rank), math.ceil(rank)], side="right"
        )
        return float(self.lows[first]), float(self.highs[last])


def merge_histograms(parts: Sequence[Histogram]) -> Histogram:
    """Merge several coarse histograms into one."""
    counts, lows, highs = map(
        np.concatenate, zip(*((part.counts, part.lows, part.highs) for part in parts))
    )
    order = np.argsort(lows)
    return coarsen_histogram(Histogram(counts[order], lows[order], highs[order]))


def coarsen_histogram(histogram: Histogram) -> Histogram:
    """Rebin a histogram into coarse buckets. Each input bucket must lie within a single coarse bucket."""
    scaled_lows = np.sign(histogram.lows) * np.minimum(
        np.sqrt(np.sqrt(np.sqrt(np.abs(histogram.lows)))) * STEPS_TO_ONE + 1, LAST_STEP
    )
    starts = np.flatnonzero(np.diff(np.trunc(scaled_lows), prepend=-np.inf))
    return Histogram(
        np.add.reduceat(histogram.counts, starts),
        histogram.lows[starts],
        np.maximum.reduceat(histogram.highs, starts),
    )


def explode_finite_values(df: DataFrame, array_col: Column | str) -> DataFrame:
    """Explode an array column into its finite elements, with their position as `group`."""
    return df.select(posexplode(array_col).alias("group", "value")).where(
        is_finite("value")
    )


def histograms(
    values: DataFrame, bucket_exprs: Sequence[str] = (COARSE_BUCKET,)
) -> dict[int, Histogram]:
    """Compute a histogram for each non-empty group. The SQL keys in `bucket_exprs` must distinguish groups."""
    count_expr = "sum(copies)" if "copies" in values.columns else "count(*)"
    high_col = "up_to" if "up_to" in values.columns else "value"
    agg_exprs = (
        "min(group) AS of_group",
        f"{count_expr} AS count",
        "min(value) AS low",
        f"max({high_col}) AS high",
    )
    buckets = (
        values.groupBy(*map(expr, bucket_exprs))
        .agg(*map(expr, agg_exprs))
        .toArrow()
        .to_pandas()
    )
    return {
        int(group): Histogram(
            rows["count"].to_numpy(), rows["low"].to_numpy(), rows["high"].to_numpy()
        )
        for group, rows in buckets.sort_values("low").groupby("of_group")
    }


def values_at_ranks(
    values: DataFrame,
    coarse_histograms: Mapping[int, Histogram],
    target_ranks: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Return the value at each (group, zero-based rank)."""
    searches = {
        (group, rank): (coarse_histograms[group], rank) for group, rank in target_ranks
    }
    resolved = {}
    while True:
        brackets, pending = {}, {}
        for key, (histogram, rank) in searches.items():
            cumulative_counts = histogram.counts.cumsum()
            index = int(np.searchsorted(cumulative_counts, rank, side="right"))
            low = float(histogram.lows[index])
            high = float(histogram.highs[index])
            count = int(histogram.counts[index])
            if low == high:
                resolved[key] = low
            else:
                bracket_id = brackets.setdefault(
                    (key[0], low, high, count), len(brackets)
                )
                pending[key] = (
                    bracket_id,
                    rank - (int(cumulative_counts[index]) - count),
                )
        if not pending:
            return resolved
        refined_histograms = _subdivide(values, brackets)
        searches = {
            key: (refined_histograms[bracket_id], rank)
            for key, (bracket_id, rank) in pending.items()
        }


def _subdivide(
    values: DataFrame, brackets: Mapping[tuple, int]
) -> dict[int, Histogram]:
    brackets_df = create_small_dataframe(
        values.sparkSession,
        [(*bounds, bracket_id) for bounds, bracket_id in brackets.items()],
        "group int, first double, last double, size long, bracket int",
    )
    in_range_df = values.join(broadcast(brackets_df), "group").where(
        "value BETWEEN first AND last"
    )
    bucket_expr = f"IF(size <= {SUBDIVISIONS}, value, floor((value - first) / (last - first) * {SUBDIVISIONS}))"
    return histograms(
        in_range_df.withColumn("group", col("bracket")), ("group", bucket_expr)
    )


def exact_quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    coarse_histograms: Mapping[int, Histogram] | None = None,
) -> dict[int, list[float]]:
    """Compute linearly interpolated quantiles for every group, or only for those in `coarse_histograms` if given.

    `values` is scanned several times and must be deterministic, so checkpoint any computed sums first.
    """
    coarse_histograms = (
        histograms(values) if coarse_histograms is None else coarse_histograms
    )
    positions = {
        group: [p * (histogram.total - 1) for p in probabilities]
        for group, histogram in coarse_histograms.items()
    }
    target_ranks = {
        (group, round_fn(pos))
        for group in positions
        for pos in positions[group]
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = values_at_ranks(values, coarse_histograms, target_ranks)

    def interpolate(group: int, position: float) -> float:
        lower = value_by_rank[group, math.floor(position)]
        upper = value_by_rank[group, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        group: [interpolate(group, pos) for pos in positions[group]]
        for group in positions
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return a single quantile of a column, or None if it has no finite values."""
    values = explode_finite_values(df, array(col(column).cast("double")))
    return exact_quantiles(values, [probability]).get(0, [None])[0]
