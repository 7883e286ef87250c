"""Feature catalog: definitions grouped by category, and the two feature sets used for training.

The production run uses `CORE_FEATURES` (86 features). The demand and energy studies use `EXTENDED_FEATURES` (188).
"""

from collections.abc import Iterable
from operator import mul, sub

from plugcast.columns import (
    DEMAND,
    ENERGY,
    HOUR,
    OCCUPIED_MINUTES,
    NETWORK_DEMAND,
    NETWORK_ENERGY,
    OCCUPANCY,
)
from plugcast.features.kinds import (
    ANY_HOUR,
    HOUR_IN_MONTH,
    HOUR_OF_DAY,
    HOUR_OF_DAY_TYPE,
    HOUR_OF_WEEK,
    Calendar,
    Feature,
    FeatureSet,
    Formula,
    Lag,
    MeanOfNonNull,
    Rolling,
    SeasonalMean,
    ExponentialMean,
)
from plugcast.functions.calendar import build_calendar_expressions

# Lag offsets, rolling window sizes and EWM spans, in hours.
DEMAND_LAGS = (1, 2, 3, 6, 12, 24, 48, 72, 167, 168, 169, 336)
LOAD_LAGS = (1, 2, 3, 6, 12, 24, 48, 72, 168, 336)
HOUR_DAY_WEEK_LAGS = (1, 24, 168)
DAY_WEEK_LAGS = (24, 168)
CORE_WINDOW_SIZES = (3, 6, 12, 24, 72, 168)
DEMAND_WINDOW_SIZES = (6, 12, 24, 72, 168, 336)
ENERGY_WINDOW_SIZES = (3, 6, 12, 24, 72, 168, 336)
NETWORK_WINDOW_SIZES = (24, 72, 168, 336)
CORE_EWM_SPANS = (12, 24, 72)
EXTENDED_EWM_SPANS = (24, 72, 168)


def pick(features: FeatureSet, names: Iterable[str]) -> FeatureSet:
    """Select a subset of features by name."""
    return {name: features[name] for name in names}


def _exclude_features(features: FeatureSet, *names: str) -> FeatureSet:
    return {name: feature for name, feature in features.items() if name not in names}


def _build_lag_features(
    name_template: str, measure: str, lags: Iterable[int]
) -> FeatureSet:
    return {name_template.format(hours): Lag(measure, hours) for hours in lags}


def _moving(measure: str, hours: int, statistic: str = "mean") -> Rolling:
    return Rolling(
        measure, hours, statistic, min(hours, 8), 3 if statistic == "std" else 2
    )


def _build_rolling_features(
    measure: str, window_sizes: Iterable[int], **name_templates: str
) -> FeatureSet:
    return {
        name_template.format(hours): _moving(measure, hours, statistic)
        for hours in window_sizes
        for statistic, name_template in name_templates.items()
    }


def _build_ewm_features(
    name_template: str, measure: str, spans: Iterable[int]
) -> FeatureSet:
    return {
        name_template.format(span): ExponentialMean(measure, span) for span in spans
    }


def _demand_lag(hours: int) -> Lag:
    return Lag(DEMAND, hours)


def _energy_lag(hours: int) -> Lag:
    return Lag(ENERGY, hours)


def _difference(left: Feature, right: Feature) -> Formula:
    return Formula(sub, (left, right))


def _smoothed_ratio(numerator: Feature, denominator: Feature, unit: int = 1) -> Formula:
    """Build a ratio feature, adding 1 to the denominator to avoid division by zero in idle hours."""
    return Formula(lambda a, b: a / (unit * b + 1), (numerator, denominator))


CALENDAR_FEATURES: FeatureSet = {
    name: Calendar(sql) for name, sql in build_calendar_expressions(HOUR).items()
}

SERIES_LAGS: FeatureSet = {
    **_build_lag_features("lag_{}h_sessions", DEMAND, DEMAND_LAGS),
    **_build_lag_features("energy_lag_{}h", ENERGY, LOAD_LAGS),
    **_build_lag_features(
        "occupied_minutes_lag_{}h", OCCUPIED_MINUTES, HOUR_DAY_WEEK_LAGS
    ),
    **_build_lag_features("occupancy_rate_lag_{}h", OCCUPANCY, HOUR_DAY_WEEK_LAGS),
}

_DEMAND_STATISTICS = {
    "mean": "rolling_{}h_sessions",
    "std": "rolling_{}h_sessions_std",
    "min": "rolling_{}h_sessions_min",
    "max": "rolling_max_{}h_sessions",
    "sum": "rolling_sum_{}h_sessions",
}
ROLLING_DEMAND = _build_rolling_features(
    DEMAND, DEMAND_WINDOW_SIZES, **_DEMAND_STATISTICS
)

ROLLING_ENERGY: FeatureSet = {
    **_build_rolling_features(
        ENERGY,
        ENERGY_WINDOW_SIZES,
        mean="energy_rolling_{}h_mean",
        std="energy_rolling_{}h_std",
        sum="energy_rolling_{}h_sum",
    ),
    "rolling_24h_energy": Rolling(ENERGY, 24, "mean", 2, 2),
    "rolling_168h_energy": Rolling(ENERGY, 168, "mean", 4, 4),
    "rolling_24h_occupancy": Rolling(OCCUPANCY, 24, "mean", 2, 2),
    "rolling_168h_occupancy": Rolling(OCCUPANCY, 168, "mean", 4, 4),
}

EWM_FEATURES: FeatureSet = {
    **_build_ewm_features(
        "station_ewm_{}h_sessions", DEMAND, CORE_EWM_SPANS + EXTENDED_EWM_SPANS
    ),
    **_build_ewm_features("station_ewm_{}h_energy", ENERGY, CORE_EWM_SPANS),
}

EXPANDING_MEANS: FeatureSet = {
    "station_expanding_mean": SeasonalMean(DEMAND, ANY_HOUR),
    "station_hour_expanding_mean": SeasonalMean(DEMAND, HOUR_OF_DAY),
    "station_dow_hour_expanding_mean": SeasonalMean(DEMAND, HOUR_OF_WEEK),
    "station_weekend_hour_expanding_mean": SeasonalMean(DEMAND, HOUR_OF_DAY_TYPE),
    "station_month_hour_expanding_mean": SeasonalMean(DEMAND, HOUR_IN_MONTH),
    "energy_station_expanding_mean": SeasonalMean(ENERGY, ANY_HOUR),
    "energy_station_hour_expanding_mean": SeasonalMean(ENERGY, HOUR_OF_DAY),
}

_DEMAND_SHARES = {
    f"station_share_lag_{n}h": _smoothed_ratio(_demand_lag(n), Lag(NETWORK_DEMAND, n))
    for n in DAY_WEEK_LAGS
}
SYSTEM_LOAD: FeatureSet = {
    **_build_lag_features("global_lag_{}h_sessions", NETWORK_DEMAND, LOAD_LAGS),
    **_build_rolling_features(
        NETWORK_DEMAND, NETWORK_WINDOW_SIZES, mean="global_rolling_{}h_sessions"
    ),
    **_build_lag_features("global_energy_lag_{}h", NETWORK_ENERGY, LOAD_LAGS),
    **_build_rolling_features(
        NETWORK_ENERGY, ENERGY_WINDOW_SIZES, mean="global_energy_rolling_{}h_mean"
    ),
    **_DEMAND_SHARES,
    **{
        f"station_energy_share_lag_{n}h": _smoothed_ratio(
            _energy_lag(n), Lag(NETWORK_ENERGY, n)
        )
        for n in DAY_WEEK_LAGS
    },
}

MOMENTUM: FeatureSet = {
    "recent_trend_1h_3h": _difference(_demand_lag(1), _demand_lag(3)),
    "recent_acceleration_1h_2h_3h": Formula(
        lambda a, b, c: a - 2 * b + c, (_demand_lag(1), _demand_lag(2), _demand_lag(3))
    ),
    "lag_1h_minus_24h_sessions": _difference(_demand_lag(1), _demand_lag(24)),
    "lag_24h_minus_168h_sessions": _difference(_demand_lag(24), _demand_lag(168)),
    "energy_recent_trend_1h_3h": _difference(_energy_lag(1), _energy_lag(3)),
    "energy_recent_vs_daily_delta": _difference(
        _moving(ENERGY, 3), _moving(ENERGY, 24)
    ),
    "energy_daily_vs_weekly_delta": _difference(
        _moving(ENERGY, 24), _moving(ENERGY, 168)
    ),
    "recent_ratio_1h_3h": _smoothed_ratio(_demand_lag(1), _demand_lag(3)),
    "lag_1h_to_24h_ratio": _smoothed_ratio(_demand_lag(1), _demand_lag(24)),
    "lag_24h_to_168h_ratio": _smoothed_ratio(_demand_lag(24), _demand_lag(168)),
    "rolling_24h_to_168h_ratio": _smoothed_ratio(
        _moving(DEMAND, 24), _moving(DEMAND, 168)
    ),
    "energy_lag_1h_to_24h_ratio": _smoothed_ratio(_energy_lag(1), _energy_lag(24)),
    "lag_167h_168h_mean": MeanOfNonNull(
        (_demand_lag(167), _demand_lag(168), _demand_lag(169))
    ),
}
_RECENT_MOMENTUM_NAMES = tuple(name for name in MOMENTUM if name.startswith("recent_"))

# Interaction terms: each entry is an energy feature followed by the calendar features it is multiplied by.
_CALENDAR_FACTORS = (
    ("energy_lag_1h", "hour_sin", "hour_cos"),
    ("energy_lag_24h", "hour_sin", "hour_cos"),
    ("energy_lag_168h", "hour_sin", "hour_cos"),
    ("energy_lag_24h", "dow_sin", "dow_cos"),
    ("energy_rolling_3h_mean", "hour_sin"),
    ("energy_rolling_6h_mean", "hour_cos"),
    ("energy_rolling_24h_mean", "is_weekend"),
    ("energy_rolling_168h_mean", "is_holiday"),
)
ENERGY_INTERACTIONS: FeatureSet = {
    **{
        f"{energy}_x_{factor}": Formula(
            mul, ({**SERIES_LAGS, **ROLLING_ENERGY}[energy], CALENDAR_FEATURES[factor])
        )
        for energy, *factors in _CALENDAR_FACTORS
        for factor in factors
    },
    **{
        f"energy_per_session_lag_{n}h": _smoothed_ratio(_energy_lag(n), _demand_lag(n))
        for n in HOUR_DAY_WEEK_LAGS
    },
    **{
        f"energy_per_occupied_min_lag_{n}h": _smoothed_ratio(
            _energy_lag(n), Lag(OCCUPIED_MINUTES, n)
        )
        for n in HOUR_DAY_WEEK_LAGS
    },
    "energy_rolling_24h_per_session_rolling_24h": _smoothed_ratio(
        _moving(ENERGY, 24), _moving(DEMAND, 24)
    ),
    "energy_rolling_24h_per_occupied_min_rolling_24h": _smoothed_ratio(
        _moving(ENERGY, 24), ROLLING_ENERGY["rolling_24h_occupancy"], unit=60
    ),
}

CORE_FEATURES: FeatureSet = {
    **_exclude_features(
        CALENDAR_FEATURES, "season", "is_holiday", "is_holiday_or_weekend"
    ),
    **_build_lag_features("lag_{}h_sessions", DEMAND, DEMAND_LAGS),
    **_build_lag_features("lag_{}h_energy", ENERGY, DEMAND_LAGS),
    **_build_rolling_features(
        DEMAND,
        CORE_WINDOW_SIZES,
        **{name: _DEMAND_STATISTICS[name] for name in ("mean", "std", "max", "sum")},
    ),
    **_build_rolling_features(ENERGY, CORE_WINDOW_SIZES, mean="rolling_{}h_energy"),
    **_exclude_features(EWM_FEATURES, "station_ewm_168h_sessions"),
    **pick(MOMENTUM, (*_RECENT_MOMENTUM_NAMES, "lag_24h_to_168h_ratio")),
    "lag_167h_168h_169h_mean": MOMENTUM["lag_167h_168h_mean"],
    **pick(
        EXPANDING_MEANS, ("station_expanding_mean", "station_dow_hour_expanding_mean")
    ),
    **_build_lag_features(
        "global_lag_{}h_sessions", NETWORK_DEMAND, HOUR_DAY_WEEK_LAGS
    ),
    **_build_rolling_features(
        NETWORK_DEMAND, DAY_WEEK_LAGS, mean="global_rolling_{}h_sessions"
    ),
    **_DEMAND_SHARES,
}

EXTENDED_FEATURES: FeatureSet = {
    **CALENDAR_FEATURES,
    **SERIES_LAGS,
    **ROLLING_DEMAND,
    **_build_rolling_features(
        DEMAND,
        DEMAND_WINDOW_SIZES,
        max="rolling_{}h_sessions_max",
        mean="station_rolling_{}h_sessions",
    ),
    **ROLLING_ENERGY,
    **_build_ewm_features("station_ewm_{}h_sessions", DEMAND, EXTENDED_EWM_SPANS),
    **EXPANDING_MEANS,
    **SYSTEM_LOAD,
    **MOMENTUM,
    **ENERGY_INTERACTIONS,
}

# Candidate features for the studies, with calendar features first. Excludes recent trends and occupancy lags.
STUDY_CANDIDATES = pick(
    EXTENDED_FEATURES,
    [
        *CALENDAR_FEATURES,
        *sorted(
            name
            for name in EXTENDED_FEATURES
            if not name.startswith(("recent_", "occupied_", "occupancy_"))
        ),
    ],
)

# Features that the usage report ranks by correlation with demand.
CORRELATION_FEATURES = pick(
    EXTENDED_FEATURES,
    [
        *(f"lag_{hours}h_sessions" for hours in DEMAND_LAGS),
        *(f"rolling_{hours}h_sessions" for hours in (6, 12, 24, 72, 168)),
        *(f"station_ewm_{span}h_sessions" for span in EXTENDED_EWM_SPANS),
        *(f"global_lag_{hours}h_sessions" for hours in HOUR_DAY_WEEK_LAGS),
    ],
)
