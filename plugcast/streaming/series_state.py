"""Compute the latest demand features of each series from a fixed-size summary.

Every feature is an age-weighted sum of hourly counts, so the summaries of any two sets of sessions can be
merged in any order. A late-arriving session therefore does not require reprocessing the hours after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from plugcast.columns import DEMAND, HISTORY_HOURS, HOUR, SERIES, SERIES_SCHEMA
from plugcast.features.kinds import MIN_EWM_HOURS, ExponentialMean
from plugcast.functions.wall_clock import hours_between

MOVING_AVERAGE_HOURS = (24, 168)
SMOOTHED_FEATURES = {
    f"weighted_{span}": ExponentialMean(DEMAND, span) for span in (24, 72)
}

# `recent` holds the latest hourly demand, newest first. The weighted totals decay exponentially each hour.
SUMMARY_SCHEMA = (
    f"{SERIES_SCHEMA}, first_hour timestamp_ntz, last_hour timestamp_ntz, first_count long, total long,"
    f" recent array<long>, {', '.join(f'{name} double' for name in SMOOTHED_FEATURES)}"
)


def build_hourly_summaries(busy_hours_df: DataFrame) -> DataFrame:
    """Convert each station-hour with sessions into a summary covering that single hour."""
    return busy_hours_df.selectExpr(
        *SERIES,
        f"{HOUR} AS first_hour",
        f"{HOUR} AS last_hour",
        f"{DEMAND} AS first_count",
        f"{DEMAND} AS total",
        f"array({DEMAND}) AS recent",
        *(f"double({DEMAND}) AS {name}" for name in SMOOTHED_FEATURES),
    )


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of sessions (the stored one and one per new hour) into one per series."""
    series_window = Window.partitionBy(*SERIES)
    aligned_df = summaries_df.withColumns(
        {
            "age": hours_between(
                col("last_hour"), F.max("last_hour").over(series_window)
            ),
            "is_earliest": col("first_hour") == F.min("first_hour").over(series_window),
        }
    )
    merged_df = aligned_df.groupBy(*SERIES).agg(
        expr("min(first_hour) AS first_hour"),
        expr("max(last_hour) AS last_hour"),
        expr("sum(first_count) FILTER (WHERE is_earliest) AS first_count"),
        expr("sum(total) AS total"),
        expr(
            f"collect_list(struct(age, recent)) FILTER (WHERE age < {max(MOVING_AVERAGE_HOURS)}) AS recent"
        ),
        *(
            expr(f"sum({name} * pow({1 - ewm.gain}D, age)) AS {name}")
            for name, ewm in SMOOTHED_FEATURES.items()
        ),
    )
    demand_at_lag = "aggregate(recent, 0L, (so_far, part) -> so_far + coalesce(get(part.recent, back - part.age), 0))"
    return merged_df.withColumn(
        "recent",
        expr(
            f"transform(sequence(0, {max(MOVING_AVERAGE_HOURS) - 1}), back -> {demand_at_lag})"
        ),
    )


def compute_series_state(summaries_df: DataFrame) -> DataFrame:
    """Compute each series' demand features up to and including its own last hour."""
    feature_exprs = {}
    for hours in MOVING_AVERAGE_HOURS:
        window_total = f"aggregate(slice(recent, 1, {hours}), 0L, (so_far, demand) -> so_far + demand)"
        feature_exprs[f"rolling_{hours}h_sessions"] = (
            f"{window_total} / least({HISTORY_HOURS}, {hours})"
        )
    feature_exprs["station_expanding_mean"] = f"total / {HISTORY_HOURS}"
    for name, ewm in SMOOTHED_FEATURES.items():
        # The EWM is initialized with the first value, which therefore also takes the weight of all earlier hours.
        initial_term = f"first_count * pow({1 - ewm.gain}D, {HISTORY_HOURS})"
        feature_exprs[f"station_ewm_{ewm.span}h_sessions"] = (
            f"{ewm.gain}D * {name} + {initial_term}"
        )
    history_hours = hours_between(col("first_hour"), col("last_hour")).cast("long") + 1
    return summaries_df.withColumn(HISTORY_HOURS, history_hours).selectExpr(
        *SERIES,
        "last_hour AS last_hour_ts",
        HISTORY_HOURS,
        "double(recent[0]) AS lag_1h_sessions",
        *(
            f"IF({HISTORY_HOURS} >= {MIN_EWM_HOURS}, {sql}, NULL) AS {name}"
            for name, sql in feature_exprs.items()
        ),
    )
