"""Temporal splits of the panel: warm-up, train and test rows, and expanding-window cross-validation folds."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from plugcast.columns import DEMAND, HISTORY_HOURS, HOUR, PANEL_KEY, SERIES, STATION
from plugcast.functions.wall_clock import timestamp_ntz_literal
from plugcast.operators.ranking import with_rank
from plugcast.runtime import checkpoint, create_small_dataframe

TEST_SHARE = 0.2
WARM_UP_HOURS = 168
SHORT_WARM_UP_HOURS = 24
HOURS_PER_FOLD = 48
TIME_ORDER = (HOUR, *SERIES)


@dataclass(frozen=True)
class TemporalSplit:
    """A train/test split defined by a per-series warm-up period and the cutoff hour at which the test set starts."""

    warm_up_hours: int
    cutoff: datetime | None

    @property
    def required_history_lag(self) -> str:
        """The name of the lag column that is populated for every model row."""
        return f"lag_{self.warm_up_hours}h_sessions"

    @property
    def is_model_row(self) -> Column:
        return col(HISTORY_HOURS) >= self.warm_up_hours

    @property
    def is_before_cutoff(self) -> Column:
        return col(HOUR) < timestamp_ntz_literal(self.cutoff)

    @property
    def is_train(self) -> Column:
        return self.is_model_row & self.is_before_cutoff

    @property
    def is_test(self) -> Column:
        return self.is_model_row & ~self.is_before_cutoff

    def label(self, panel: DataFrame) -> DataFrame:
        """Drop the warm-up rows and label the rest as train or test in `split_name`."""
        split_name = when(self.is_before_cutoff, "train").otherwise("test")
        return panel.where(self.is_model_row).withColumn("split_name", split_name)


def plan_temporal_split(
    panel: DataFrame, test_share: float = TEST_SHARE
) -> TemporalSplit:
    """Hold out the last `test_share` of the distinct hours that follow each series' first week.

    Falls back to a one-day warm-up if no series is longer than a week.
    """
    return plan_split_from_hours(
        checkpoint(panel.groupBy(HOUR).agg(F.max(HISTORY_HOURS).alias(HISTORY_HOURS))),
        test_share,
    )


def plan_split_from_hours(
    hours: DataFrame, test_share: float = TEST_SHARE
) -> TemporalSplit:
    """Like `plan_temporal_split`, but takes one row per hour with the maximum `history_hours` across all series."""
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1")
    hours_after_week, hours_after_day = hours.selectExpr(
        f"count_if({HISTORY_HOURS} >= {WARM_UP_HOURS})",
        f"count_if({HISTORY_HOURS} >= {SHORT_WARM_UP_HOURS})",
    ).first()
    warm_up_hours, hour_count = (
        (WARM_UP_HOURS, hours_after_week)
        if hours_after_week
        else (SHORT_WARM_UP_HOURS, hours_after_day)
    )
    if not hour_count:
        return TemporalSplit(warm_up_hours, None)
    cutoff_index = min(
        max(1, math.floor(hour_count * (1 - test_share))), hour_count - 1
    )
    cutoff = (
        hours.where(col(HISTORY_HOURS) >= warm_up_hours)
        .orderBy(HOUR)
        .offset(cutoff_index)
        .first()[HOUR]
    )
    return TemporalSplit(warm_up_hours, cutoff)


def summarize_split(labelled_df: DataFrame, target: str = DEMAND) -> DataFrame:
    """Summarize the size, time range and target statistics of the train set, the test set and both combined."""
    combined_name = "all_model_rows"
    exploded_df = labelled_df.withColumn(
        "split_name", explode(array("split_name", lit(combined_name)))
    )
    summary_df = exploded_df.groupBy("split_name").agg(
        count("*").alias("row_count"),
        count_distinct(HOUR).alias("hours"),
        count_distinct(STATION).alias("stations"),
        F.min(HOUR).alias("time_start"),
        F.max(HOUR).alias("time_end"),
        avg(target).alias("target_mean"),
        expr(f"avg(int({target} = 0)) AS target_zero_fraction"),
    )
    split_names_df = create_small_dataframe(
        labelled_df.sparkSession,
        zip((combined_name, "train", "test")),
        "split_name string",
    )
    return split_names_df.join(summary_df, "split_name", "left").fillna(
        0, ["row_count", "hours", "stations"]
    )


@dataclass(frozen=True)
class Fold:
    """Filter predicates that select a fold's training and validation rows."""

    number: int
    is_train: Column
    is_valid: Column


class ExpandingFolds:
    """Expanding-window cross-validation: each fold validates on one equal-sized block and trains on all earlier rows."""

    def __init__(self, train_df: DataFrame, fold_cap: int):
        if fold_cap < 1:
            raise ValueError("Cross-validation needs at least one fold")
        self.keys = train_df.select(*PANEL_KEY)
        self.hours = checkpoint(self.keys.groupBy(HOUR).count())
        row_count, hour_count = self.hours.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        self.count = min(fold_cap, max(2, hour_count // HOURS_PER_FOLD))
        self.block_rows = row_count // (self.count + 1)
        self.lead_rows = row_count - self.count * self.block_rows

    def assignments(self) -> DataFrame:
        """Return each row's position and `validation_fold`, which is 0 for rows used only for training."""
        fold_expr = (
            f"(row_position - 1 - {self.lead_rows}) DIV {max(self.block_rows, 1)} + 1"
        )
        ranked_df = with_rank(self.keys, TIME_ORDER, "row_position")
        return ranked_df.selectExpr(
            "*",
            f"int(IF(row_position > {self.lead_rows}, {fold_expr}, 0)) validation_fold",
        )

    def folds(self) -> list[Fold]:
        """Return the folds as key-range predicates, so wide feature rows are filtered rather than ranked or joined."""
        if not self.lead_rows:
            raise ValueError("There are no train rows to divide into folds")
        if not self.block_rows:
            raise ValueError(
                f"{self.count} folds need at least {self.count + 1} train rows"
            )
        block_starts = [
            self.lead_rows + block * self.block_rows + 1 for block in range(self.count)
        ]
        is_before_block = [
            struct(*TIME_ORDER)
            < struct(
                timestamp_ntz_literal(row[HOUR]).alias(HOUR),
                *(lit(row[key]).alias(key) for key in SERIES),
            )
            for row in self._rows_at(block_starts)
        ] + [lit(True)]
        return [
            Fold(
                block + 1,
                is_before_block[block],
                ~is_before_block[block] & is_before_block[block + 1],
            )
            for block in range(self.count)
        ]

    def _rows_at(self, positions: list[int]) -> list[Row]:
        """Return the keys at `positions`. A cumulative row count locates their hours, so only those hours are ranked."""
        hour_offsets_df = self.hours.withColumn(
            "before", F.sum("count").over(Window.orderBy(HOUR)) - col("count")
        )
        contains_position = exists(
            lit(positions), lambda pos: (pos - col("before")).between(1, col("count"))
        )
        candidates_df = self.keys.join(
            broadcast(hour_offsets_df.where(contains_position)), HOUR
        )
        ranked_df = with_rank(candidates_df, SERIES, "rank", within=[HOUR])
        return sorted(
            ranked_df.where((col("before") + col("rank")).isin(positions))
            .select(*TIME_ORDER)
            .collect()
        )
