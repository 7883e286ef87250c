"""Build window function SQL for each feature type.

Window functions cannot be nested, so features are built in projection steps. Each step maps new column names to
SQL expressions over the columns of earlier steps. Features exclude the current row's measures to avoid leakage.
"""

import math
from collections.abc import Mapping, Sequence

from plugcast.columns import HISTORY_HOURS, HOUR, SERIES
from plugcast.features.kinds import (
    ANY_HOUR,
    MIN_EWM_HOURS,
    Lag,
    Rolling,
    SeasonalMean,
    ExponentialMean,
)

ProjectionStep = dict[str, str]

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
SQL_AGGREGATES = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "sum": "sum",
}

# Rolling windows are composed of subwindows of one hour, six hours, one day or one week.
SUBWINDOW_HOURS = (1, 6, 24, 168)

# Partial aggregates required for each statistic; `squares` is the sum of squared deviations from the mean.
PARTIAL_AGGREGATES = {
    "mean": ("sum",),
    "std": ("sum", "squares"),
    "min": ("min",),
    "max": ("max",),
    "sum": ("sum",),
}

# Across one EWM block, weights decay by a factor between e^40 (beyond double precision) and e^600.
BLOCK_DECAY_RANGE = (40, 600)
# A block size that satisfies this range for every span from 12 to 168 hours, so those spans share one window.
COMMON_BLOCK_HOURS = 144 * 24


def over(partition_cols: Sequence[str] = SERIES, rows: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {HOUR} {rows})"


def build_window_sql(
    feature: Lag | Rolling, partition_cols: Sequence[str] = SERIES
) -> str:
    """Build SQL for a lag, or for a rolling statistic over a plain sliding window frame."""
    if isinstance(feature, Lag):
        return f"double(lag({feature.measure}, {feature.hours}) {over(partition_cols)})"
    window = over(
        partition_cols, f"ROWS BETWEEN {feature.hours} PRECEDING AND 1 PRECEDING"
    )
    statistic = (
        f"double({SQL_AGGREGATES[feature.statistic]}({feature.measure}) {window})"
    )
    return f"IF(row_number() {over(partition_cols)} > {feature.min_hours}, {statistic}, NULL)"


def build_rolling_steps(feature_cols: Mapping[Rolling, str]) -> list[ProjectionStep]:
    """Build steps that compute rolling statistics by merging lagged partial aggregates of a few subwindows.

    Spark rescans a sliding frame for every row: a two-week window reads 336 values, whereas merging reads two.
    Values are never subtracted from a running sum, so an all-zero window yields exactly 0.
    """
    required = {
        (f.measure, f.hours, agg)
        for f in feature_cols
        for agg in PARTIAL_AGGREGATES[f.statistic]
    }
    steps = [
        {
            name: _rolling_statistic_sql(feature)
            for feature, name in feature_cols.items()
        }
    ]
    for sub_hours in reversed(SUBWINDOW_HOURS):
        level_windows = sorted(
            window for window in required if get_subwindow_hours(window[1]) == sub_hours
        )
        lag_step = {
            _subwindow_column_name(measure, sub_hours, agg, lag): _lagged_subwindow_sql(
                measure, sub_hours, agg, lag
            )
            for measure, hours, agg in level_windows
            for lag in range(0, hours, sub_hours)
        }
        steps[:0] = [
            lag_step,
            {
                _summary(*window): _merge_subwindows_sql(*window)
                for window in level_windows
            },
        ]
        required |= {(measure, sub_hours, agg) for measure, _, agg in level_windows}
    return steps


def get_subwindow_hours(hours: int) -> int:
    """Return the length of the subwindows that a window of `hours` is split into."""
    return max(
        size
        for size in SUBWINDOW_HOURS
        if size == 1 or (size < hours and hours % size == 0)
    )


def _summary(measure: str, hours: int, agg: str) -> str:
    return f"_{measure}_{hours}_{agg}"


def _subwindow_column_name(measure: str, sub_hours: int, agg: str, lag: int) -> str:
    """Return the column name for the subwindow ending `lag` hours earlier. One-hour subwindows use the raw value."""
    return (
        f"{_summary(measure, sub_hours, 'value' if sub_hours == 1 else agg)}_back{lag}"
    )


def _lagged_subwindow_sql(measure: str, sub_hours: int, agg: str, lag: int) -> str:
    if sub_hours == 1:
        return build_window_sql(Lag(measure, lag + 1))
    agg_col = _summary(measure, sub_hours, agg)
    return f"lag({agg_col}, {lag}) {over()}" if lag else agg_col


def _merge_subwindows_sql(measure: str, hours: int, agg: str) -> str:
    """Build SQL that merges a window's subwindow aggregates, ignoring subwindows before the start of the series."""
    sub_hours = get_subwindow_hours(hours)
    sub_cols = {
        lag: _subwindow_column_name(measure, sub_hours, agg, lag)
        for lag in range(0, hours, sub_hours)
    }
    if agg in ("min", "max"):
        return f"{'least' if agg == 'min' else 'greatest'}(NULL, {', '.join(sub_cols.values())})"
    total = " + ".join(f"coalesce({col}, 0D)" for col in sub_cols.values())
    if agg == "sum":
        return total

    # Center on the latest subwindow's mean so that deviations stay small and constant values yield exactly 0.
    counts = {
        lag: (
            f"greatest(least({HISTORY_HOURS} - {lag}, {sub_hours}), 1)"
            if sub_hours > 1
            else "1"
        )
        for lag in sub_cols
    }
    means = {
        lag: f"{_subwindow_column_name(measure, sub_hours, 'sum', lag)} / {count}"
        for lag, count in counts.items()
    }
    deltas = {
        lag: f"IF({HISTORY_HOURS} > {lag}, {mean} - {means[0]}, 0D)"
        for lag, mean in means.items()
        if lag
    }
    delta_sum = " + ".join(
        ["0D", *(f"{counts[lag]} * {delta}" for lag, delta in deltas.items())]
    )
    delta_sq_sum = " + ".join(
        ["0D", *(f"{counts[lag]} * pow({delta}, 2)" for lag, delta in deltas.items())]
    )
    ss_between = f"greatest({delta_sq_sum} - pow({delta_sum}, 2) / greatest(least({HISTORY_HOURS}, {hours}), 1), 0D)"
    return ss_between if sub_hours == 1 else f"{total} + {ss_between}"


def _rolling_statistic_sql(feature: Rolling) -> str:
    agg_col = _summary(
        feature.measure, feature.hours, PARTIAL_AGGREGATES[feature.statistic][-1]
    )
    count = f"least({HISTORY_HOURS}, {feature.hours})"
    value = {
        "mean": f"{agg_col} / {count}",
        "std": f"sqrt({agg_col} / ({count} - 1))",
    }.get(feature.statistic, agg_col)
    return f"IF({HISTORY_HOURS} >= {feature.min_hours}, {value}, NULL)"


def build_seasonal_mean_steps(
    feature_cols: Mapping[SeasonalMean, str],
) -> tuple[ProjectionStep, ProjectionStep, ProjectionStep]:
    """Build the steps for seasonal slot IDs, expanding means per slot, and expanding means over all hours."""
    slots, slot_means, overall_means = {}, {}, {}
    seasonalities = list(dict.fromkeys(feature.slots for feature in feature_cols))
    for feature, name in feature_cols.items():
        partition_cols = SERIES
        target_step = overall_means
        if feature.slots != ANY_HOUR:
            slot_col = f"_slot{seasonalities.index(feature.slots)}"
            # Put a hash first in the sort key so that most comparisons avoid reading the series names.
            slots |= {
                slot_col: feature.slots.sql,
                f"{slot_col}_hash": f"hash({', '.join(SERIES)}, {feature.slots.sql})",
            }
            partition_cols = (f"{slot_col}_hash", slot_col, *SERIES)
            target_step = slot_means
        window = over(partition_cols, PRECEDING_ROWS_FRAME)
        target_step[name] = (
            f"IF(count(*) {window} >= {MIN_EWM_HOURS}, avg({feature.measure}) {window}, NULL)"
        )
    return slots, slot_means, overall_means


def get_ewm_block_params(feature: ExponentialMean) -> tuple[float, int]:
    """Return the decay rate of the EWM weights and the block size, in hours, after which they reset."""
    min_decay, max_decay = BLOCK_DECAY_RANGE
    decay_rate = -math.log1p(-feature.gain)
    return decay_rate, min(
        max(COMMON_BLOCK_HOURS, math.ceil(min_decay / decay_rate)),
        math.floor(max_decay / decay_rate),
    )


def build_ewm_steps(
    feature_cols: Mapping[ExponentialMean, str],
) -> tuple[ProjectionStep, ProjectionStep, ProjectionStep]:
    """Build the steps for exponentially weighted means (EWM): block IDs, weighted running sums and final means.

    The weights grow exponentially and would overflow on a long series, so they reset in each block of rows and
    the previous block's sum is carried over. Older blocks contribute less than double precision can resolve.
    """
    block_ids, block_sums, ewm_means = {}, {}, {}
    for feature, name in feature_cols.items():
        decay_rate, block_size = get_ewm_block_params(feature)
        offset = f"{HISTORY_HOURS} % {block_size}"
        weight = f"exp({decay_rate}D * ({offset} - {block_size // 2}))"
        block_ids[f"_block{block_size}"] = f"{HISTORY_HOURS} DIV {block_size}"
        term = f"{feature.measure} * IF({HISTORY_HOURS} = 0, 1D, {feature.gain}D) * {weight}"
        block_sums[f"{name}_sum"] = (
            f"sum({term}) {over([*SERIES, f'_block{block_size}'], 'ROWS UNBOUNDED PRECEDING')}"
        )
        current_block_sum = f"IF({offset} = 0, 0D, lag({name}_sum) {over()})"
        prev_block_sum = f"last(IF({offset} = {block_size - 1}, {name}_sum, NULL), true) {over(rows=PRECEDING_ROWS_FRAME)}"
        carry = (
            f"coalesce({prev_block_sum}, 0D) * {math.exp(-decay_rate * block_size)}D"
        )
        ewm = f"({current_block_sum} + {carry}) / ({weight} * {1 - feature.gain}D)"
        ewm_means[name] = f"IF({HISTORY_HOURS} >= {MIN_EWM_HOURS}, {ewm}, NULL)"
    return block_ids, block_sums, ewm_means
