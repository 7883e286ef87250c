"""Build the hourly panel: explode sessions into clock hours, aggregate per series and zero-fill idle hours.

Sessions are aggregated to station-hours before any grouping by series. Each series therefore has one row
per calendar hour regardless of session volume, so downstream windows partitioned by series are not skewed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    raise_error,
    sequence,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from plugcast.columns import (
    DEMAND,
    ENERGY,
    HISTORY_HOURS,
    HOUR,
    MEASURES,
    OCCUPIED_MINUTES,
    NETWORK_DEMAND,
    NETWORK_ENERGY,
    OCCUPANCY,
    PANEL_KEY,
    SERIES,
)
from plugcast.functions.wall_clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hours_between,
    micros_between,
    add_hours,
    start_of_hour,
)

# Each task keeps aggregation state for every hour its sessions overlap, typically a few per session.
SESSIONS_PER_TASK = 100_000


def explode_session_hours(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each session into one row per overlapping clock hour, prorating minutes and energy.

    Sessions cover the half-open interval [start, end); an empty interval yields no rows. Keeps `extra_columns`.
    """
    first_hour = col("first_hour")
    spans = sessions.withColumn(
        "first_hour", start_of_hour(col("session_start"))
    ).withColumns(
        {
            "begins": micros_between(first_hour, col("session_start")),
            "ends": micros_between(first_hour, col("session_end")),
        }
    )
    offsets = expr(
        f"IF(ends > begins, sequence(0, int((ends - 1) DIV {MICROS_PER_HOUR})), NULL)"
    )
    overlap = expr(
        f"least(ends, (offset + 1) * {MICROS_PER_HOUR}) - greatest(begins, offset * {MICROS_PER_HOUR})"
    )
    return (
        spans.withColumn("offset", explode(offsets))
        .withColumns({HOUR: add_hours(first_hour, col("offset")), "overlap": overlap})
        .selectExpr(
            *SERIES,
            "session_start",
            "session_end",
            HOUR,
            "int(offset = 0) AS session_starts",
            f"overlap / {MICROS_PER_MINUTE} AS {OCCUPIED_MINUTES}",
            f"energy_provided_kwh * (overlap / (ends - begins)) AS {ENERGY}",
            "charge_duration_min",
            *extra_columns,
        )
    )


def busy_hours(sessions: DataFrame, session_count: int | None = None) -> DataFrame:
    """Aggregate the six panel measures for every station-hour with a session. Supports streaming DataFrames.

    Given an approximate `session_count` to size the partitions, sessions are repartitioned by station-day before
    being exploded into hours. Otherwise the exploded rows are shuffled, and there are several times as many.
    """
    if session_count is None:
        station_hours = explode_session_hours(sessions).groupBy(*PANEL_KEY)
    else:
        num_partitions = max(
            sessions.sparkSession.sparkContext.defaultParallelism,
            math.ceil(session_count / SESSIONS_PER_TASK),
        )
        days = expr(
            "explode(sequence(unix_date(date(session_start)), unix_date(date(session_end))))"
        )
        if session_count > SESSIONS_PER_TASK:
            # Clustering by station-day puts repeated identifiers and times together, which improves shuffle compression.
            sessions = sessions.sortWithinPartitions(
                xxhash64(*SERIES, to_date("session_start"))
            )
        session_hours = explode_session_hours(
            sessions.withColumn("day", days).repartition(
                num_partitions, *SERIES, "day"
            ),
            "day",
        )
        station_hours = session_hours.where(f"unix_date(date({HOUR})) = day").groupBy(
            *PANEL_KEY, "day"
        )
    return station_hours.agg(
        count("*").alias(DEMAND),
        F.sum("session_starts").alias("session_starts"),
        F.sum(ENERGY).alias(ENERGY),
        F.sum(OCCUPIED_MINUTES).alias(OCCUPIED_MINUTES),
        avg("charge_duration_min").alias("avg_duration_min"),
        (F.sum(OCCUPIED_MINUTES) / 60).alias(OCCUPANCY),
    ).drop("day")


def fill_idle_hours(busy_df: DataFrame) -> DataFrame:
    """Zero-fill the gaps between each series' first and last busy hour, and number the rows in `history_hours`.

    Each busy hour generates the idle hours that follow it, so idle hours are never shuffled and the
    result stays partitioned by series. The job fails on a duplicate station-hour.
    """
    series_window = Window.partitionBy(*SERIES).orderBy(HOUR)
    hour, offset = col(HOUR), col("offset")
    gaps_df = busy_df.withColumns(
        {
            "reach": coalesce(
                hours_between(hour, lead(HOUR).over(series_window)), lit(1)
            ),
            HISTORY_HOURS: hours_between(first(HOUR).over(series_window), hour),
        }
    )
    duplicate_error = raise_error(
        concat_ws(
            " | ", lit("A station-hour occurs twice"), *SERIES, hour.cast("string")
        )
    )
    offsets = when(col("reach") > 0, expr("sequence(0, reach - 1)")).otherwise(
        duplicate_error
    )
    return gaps_df.withColumn("offset", explode(offsets)).select(
        *SERIES,
        add_hours(hour, offset).alias(HOUR),
        *(expr(f"IF(offset = 0, {name}, 0) AS {name}") for name in MEASURES),
        (col(HISTORY_HOURS) + offset).alias(HISTORY_HOURS),
    )


def station_hour_panel(sessions: DataFrame) -> DataFrame:
    """Build the panel with one row per series and hour, from each series' first busy hour to its last."""
    return fill_idle_hours(busy_hours(sessions))


def network_load(panel: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum demand and energy across all series for each panel hour, and compute any `extra_aggregates`."""
    return panel.groupBy(HOUR).agg(
        F.sum(DEMAND).alias(NETWORK_DEMAND),
        F.sum(ENERGY).alias(NETWORK_ENERGY),
        count("*").alias("series_count"),
        *extra_aggregates,
    )


def series_spans(busy_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` busy hour of each series."""
    return busy_df.groupBy(*SERIES).agg(
        F.min(HOUR).alias("first"), F.max(HOUR).alias("last")
    )


def network_load_from_busy_hours(busy_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the panel's `network_load` and maximum `history_hours` per hour from busy hours and `series_spans`.

    Idle hours add nothing to the totals, so busy hours are aggregated directly, avoiding a shuffle by series.
    """
    num_partitions = busy_df.sparkSession.sparkContext.defaultParallelism
    offsets = explode(sequence(lit(0), hours_between(col("first"), col("last"))))
    coverage_df = (
        spans.repartition(num_partitions, "first", "last")
        .groupBy("first", "last")
        .count()
        .withColumn(HISTORY_HOURS, offsets)
        .groupBy(add_hours(col("first"), col(HISTORY_HOURS)).alias(HOUR))
        .agg(
            F.sum("count").alias("series_count"),
            F.max(HISTORY_HOURS).alias(HISTORY_HOURS),
        )
    )
    hourly_df = coverage_df.join(
        network_load(busy_df).drop("series_count"), HOUR, "left"
    )
    totals = (zeroifnull(name).alias(name) for name in (NETWORK_DEMAND, NETWORK_ENERGY))
    return hourly_df.select(HOUR, *totals, "series_count", HISTORY_HOURS)
