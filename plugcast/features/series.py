"""NumPy implementation of `features.windows` that processes one full series inside a task.

Each Spark window copies every row with all its columns, and a wide feature set chains about a dozen windows.
This module reads each series once. Terms are summed in the same order as in SQL, so the results match.
NaN represents null.
"""

import math
from collections.abc import Mapping

import numpy as np

from plugcast.features.kinds import (
    MIN_EWM_HOURS,
    Feature,
    Formula,
    Lag,
    MeanOfNonNull,
    Rolling,
    SeasonalMean,
    SeasonalSlots,
    ExponentialMean,
)
from plugcast.features.windows import (
    PARTIAL_AGGREGATES,
    get_subwindow_hours,
    get_ewm_block_params,
)

MERGE_UFUNCS = {"sum": np.add, "squares": np.add, "min": np.fmin, "max": np.fmax}


class SeriesFeatureCalculator:
    """Compute features for a gap-free series from its measures and precomputed hourly features, sorted by time."""

    def __init__(
        self,
        hours: int,
        measures: Mapping[str, np.ndarray],
        precomputed: Mapping[Feature | SeasonalSlots, np.ndarray],
    ):
        self.history = np.arange(hours)
        self.measures = measures
        self._known = dict(precomputed)

    def of(self, feature: Feature) -> np.ndarray:
        """Return the feature's value for every hour, caching the result."""
        if feature not in self._known:
            self._known[feature] = self._compute(feature)
        return self._known[feature]

    def _compute(self, feature: Feature) -> np.ndarray:
        match feature:
            case Lag():
                return _shift_values(self.measures[feature.measure], feature.hours)
            case Rolling():
                return np.where(
                    self.history >= feature.min_hours, self._moving(feature), np.nan
                )
            case ExponentialMean():
                return np.where(
                    self.history >= MIN_EWM_HOURS, self._level(feature), np.nan
                )
            case SeasonalMean():
                return self._slot_mean(feature)
            case Formula():
                return feature.compute(*map(self.of, feature.operands))
            case MeanOfNonNull():
                operands = np.array([self.of(operand) for operand in feature.operands])
                non_null_counts = np.sum(~np.isnan(operands), axis=0)
                return np.nansum(operands, axis=0) / np.where(
                    non_null_counts, non_null_counts, np.nan
                )
        raise TypeError(f"{feature} is not a feature of a single series")

    def _moving(self, feature: Rolling) -> np.ndarray:
        partial = self._summary(
            feature.measure, feature.hours, PARTIAL_AGGREGATES[feature.statistic][-1]
        )
        if feature.statistic == "std":
            return np.sqrt(partial / (self.history.clip(2, feature.hours) - 1))
        return (
            partial / self.history.clip(1, feature.hours)
            if feature.statistic == "mean"
            else partial
        )

    def _summary(self, measure: str, hours: int, agg: str) -> np.ndarray:
        """Compute a partial aggregate over the `hours` preceding each row by merging subwindow aggregates."""
        if hours == 1:
            lagged = _shift_values(
                self.measures[measure], 1, 0.0 if agg == "sum" else np.nan
            )
            return np.zeros_like(lagged) if agg == "squares" else lagged
        if (cache_key := (measure, hours, agg)) not in self._known:
            sub_hours = get_subwindow_hours(hours)
            partials = self._summary(measure, sub_hours, agg)
            merged = partials.copy()
            for lag in range(sub_hours, hours, sub_hours):
                MERGE_UFUNCS[agg](merged[lag:], partials[:-lag], out=merged[lag:])
            self._known[cache_key] = (
                merged + self._between(measure, hours, sub_hours)
                if agg == "squares"
                else merged
            )
        return self._known[cache_key]

    def _between(self, measure: str, hours: int, sub_hours: int) -> np.ndarray:
        """Compute the sum of squares between subwindows, using deviations from the latest subwindow's mean."""
        counts = self.history.clip(1, sub_hours).astype(float)
        means = self._summary(measure, sub_hours, "sum") / counts
        delta_sum, delta_sq_sum = np.zeros((2, len(means)))
        for lag in range(sub_hours, hours, sub_hours):
            deltas = means[1:-lag] - means[lag + 1 :]
            delta_sum[lag + 1 :] += counts[1:-lag] * deltas
            delta_sq_sum[lag + 1 :] += counts[1:-lag] * deltas**2
        return np.maximum(delta_sq_sum - delta_sum**2 / self.history.clip(1, hours), 0)

    def _level(self, feature: ExponentialMean) -> np.ndarray:
        decay_rate, block_size = get_ewm_block_params(feature)
        weights = np.resize(
            np.exp(decay_rate * (self.history[:block_size] - block_size // 2)),
            len(self.history),
        )
        terms = (
            self.measures[feature.measure]
            * np.where(self.history, feature.gain, 1.0)
            * weights
        )
        sums, carry = np.empty_like(terms), 0.0
        for start in range(0, len(terms), block_size):
            running_sum = terms[start : start + block_size].cumsum()
            sums[start : start + block_size] = (
                _shift_values(running_sum, 1, 0.0) + carry
            )
            carry = running_sum[-1] * math.exp(-decay_rate * block_size)
        return sums / (weights * (1 - feature.gain))

    def _slot_mean(self, feature: SeasonalMean) -> np.ndarray:
        slots = self._known[feature.slots].astype(
            np.min_scalar_type(feature.slots.count)
        )
        slot_sizes = np.bincount(slots)
        prior_counts = np.empty_like(self.history)
        prior_counts[np.argsort(slots, kind="stable")] = self.history - (
            slot_sizes.cumsum() - slot_sizes
        ).repeat(slot_sizes)
        by_slot = np.zeros((len(slot_sizes), slot_sizes.max() + 1))
        by_slot[slots, prior_counts + 1] = self.measures[feature.measure]
        return by_slot.cumsum(axis=1)[slots, prior_counts] / np.where(
            prior_counts >= MIN_EWM_HOURS, prior_counts, np.nan
        )


def _shift_values(
    values: np.ndarray, hours: int, fill_value: float = np.nan
) -> np.ndarray:
    return np.concatenate(
        [
            np.full(min(hours, len(values)), fill_value),
            values[: max(len(values) - hours, 0)],
        ]
    )
