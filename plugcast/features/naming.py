"""Classify features into families and groups by name, for reporting."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from plugcast.features.catalog import CALENDAR_FEATURES
from plugcast.runtime import create_small_dataframe

# Feature name regex for each family. The first match wins.
FAMILY_PATTERNS = {
    "time": r"^(hour|hour_sin|hour_cos|day_of_week|dow_sin|dow_cos|is_peak_hour)$",
    "short_lag": r"^lag_[0-6]h_sessions$",
    "seasonal_lag": r"^lag_(24|167|168|169)h_sessions$",
    "long_lag": r"^lag_.*h_sessions$",
    "momentum_ratio": r"^(recent_|lag_1h_to_|lag_24h_to_|lag_167h_168h_mean)",
    "ewm": r"ewm",
    "rolling_max": r"rolling_max|_sessions_max$",
    "rolling_sum": r"rolling_sum",
    "rolling_stat": r"^(?=.*rolling).*(_std|_min)",
    "rolling_mean": r"^(?=.*rolling).*sessions",
    "system_load": r"global|station_share",
    "energy_history": r"^(energy_|station_energy_)",
    "load_intensity": r"energy|occupancy",
    "station_memory": r"^station_",
    "other": r"",
}

# Feature name regex for each group (coarser than families). The first match wins.
GROUP_PATTERNS = {
    "Categorical": r"^(station_name|location_name)$",
    "Calendar / Cyclical": f"^({'|'.join(name for name in CALENDAR_FEATURES if name != 'is_holiday_or_weekend')})$",
    "Lag Features": r"^lag_|global_lag|energy_lag",
    "Rolling Window": r"rolling",
    "Exponentially Weighted": r"ewm",
    "Station Historical": r"expanding",
    "Energy History / Intensity": r"energy",
    "Interaction / Derived": r"_x_|ratio|trend|delta|acceleration",
    "Other Engineered": r"",
}


def _first_matching_label(patterns: Mapping[str, str], feature: str) -> str:
    return next(
        label for label, pattern in patterns.items() if re.search(pattern, feature)
    )


def get_feature_family(feature: str) -> str:
    return _first_matching_label(FAMILY_PATTERNS, feature)


def feature_groups(spark: SparkSession, *feature_lists: Iterable[str]) -> DataFrame:
    """Return one row per distinct feature in the given lists, with its group and the group's size."""
    group_by_feature = {
        name: _first_matching_label(GROUP_PATTERNS, name)
        for features in feature_lists
        for name in features
    }
    group_sizes = Counter(group_by_feature.values())
    rows = [
        (name, group, group_sizes[group])
        for name, group in sorted(group_by_feature.items())
    ]
    return create_small_dataframe(
        spark, rows, "feature string, feature_group string, feature_count long"
    )


def count_features_by_group(groups_df: DataFrame) -> DataFrame:
    """Return one row per group in the output of `feature_groups`, sorted by descending feature count."""
    return (
        groups_df.drop("feature")
        .distinct()
        .orderBy(["feature_count", "feature_group"], ascending=[False, True])
    )
