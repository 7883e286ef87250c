"""Preprocessing fitted on the training rows: imputation values, scaling parameters and category levels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from plugcast.columns import SERIES
from plugcast.features.examples import INPUTS, FeatureDataset
from plugcast.functions.arrays import double_sql, to_matrix
from plugcast.operators.partials import PartialSums
from plugcast.operators.quantiles import (
    Histogram,
    exact_quantile,
    exact_quantiles,
    merge_histograms,
)
from plugcast.operators.ranking import with_rank
from plugcast.operators.tallies import Vectors
from plugcast.runtime import (
    checkpoint,
    run_concurrently,
    can_broadcast,
    create_small_dataframe,
)

T = TypeVar("T")

# Stations or locations with fewer training rows than this are grouped into a single infrequent level.
MIN_CATEGORY_ROWS = 3
CAP_QUANTILE = 0.999

# Column names for the fit index and for the index of the first fit that trains on a row.
FIT, FIRST_FIT = "fit", "first_fit"


class NumericPreprocessor:
    """Median imputation and standardization for numeric features. Features with only missing values are dropped."""

    def __init__(self, train: FeatureDataset, features: Iterable[str]):
        self.train = train
        self.features = tuple(name for name in features if name in train.histograms)
        self.positions = train.positions(self.features)

    @cached_property
    def fills(self) -> np.ndarray:
        """The exact median of each feature, used for imputation."""
        histograms = {
            index: self.train.histograms[name]
            for name, index in zip(self.features, self.positions)
        }
        medians = self.train.vectors().medians(histograms)
        return np.array([medians[index] for index in self.positions])

    @cached_property
    def scales(self) -> list[tuple[float, float]]:
        """The mean and population standard deviation of each imputed feature. A deviation of 0 is replaced with 1.

        To avoid precision loss, values are centered on the median, which is within one standard deviation of the mean.
        """
        if not self.features:
            return []
        feature_indices = self.positions
        fill_values = self.fills

        def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
            centered = (
                to_matrix(batch[INPUTS]).take(feature_indices, axis=1) - fill_values
            )
            centered[~np.isfinite(centered)] = 0
            return np.array(
                [centered.sum(axis=0), np.einsum("ij,ij->j", centered, centered)]
            )

        offsets, mean_sq = (
            PartialSums(self.train.rows.select(INPUTS)).of(sum_moments).reshape(2, -1)
            / self.train.count
        )
        stddevs = np.sqrt(np.maximum(mean_sq - offsets**2, 0))
        return [
            (float(mean), float(stddev) or 1.0)
            for mean, stddev in zip(fill_values + offsets, stddevs)
        ]

    def statistics(self) -> DataFrame:
        """Return one row per feature with its fill value, imputed row count, mean and standard deviation."""
        rows = [
            (name, fill, self.train.count - self.train.histograms[name].total, *scale)
            for name, fill, scale in zip(self.features, self.fills, self.scales)
        ]
        schema = "feature string, fill_value double, filled_rows long, center double, spread double"
        return create_small_dataframe(self.train.rows.sparkSession, rows, schema)

    def standardized(self, dataset: FeatureDataset) -> Column:
        """Return the imputed and standardized features as an array column. `dataset` must not be packed."""
        exprs = (
            f"(IF(abs({INPUTS}[{index}]) < double('inf'), {INPUTS}[{index}], {double_sql(fill)}) - {double_sql(mean)})"
            f" * {double_sql(1 / stddev)}"
            for index, fill, (mean, stddev) in zip(
                dataset.positions(self.features), self.fills, self.scales
            )
        )
        return F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


def aggregate_by_category(
    df: DataFrame, within: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Sum the given expressions per station and per location, also grouping by the `within` columns."""
    per_series_df = df.groupBy(*within, *SERIES).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    unpivoted_df = per_series_df.unpivot(
        [*within, *exprs], list(SERIES), "column_name", "category"
    )
    return unpivoted_df.groupBy(*within, "column_name", "category").agg(
        *(F.sum(name).alias(name) for name in exprs)
    )


@dataclass(frozen=True)
class CategoryLookup:
    """A lookup table of stations and locations, keyed by `column_name` and `category`. It grows with the network."""

    table: DataFrame
    is_small: bool

    @staticmethod
    def of(df: DataFrame) -> CategoryLookup:
        checkpointed_df = checkpoint(df)
        return CategoryLookup(checkpointed_df, can_broadcast(checkpointed_df))

    def of_fit(self, fit: int) -> CategoryLookup:
        return replace(self, table=self.table.where(col(FIT) == fit).drop(FIT))

    def join_to(
        self, df: DataFrame, value_col: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Left-join `value_col` for each row's station and location as two columns. Unseen categories get null.

        A table too large to broadcast is joined to the distinct series keys first. The wide rows are then shuffled
        only once, and not by location, which can be a skewed join key.
        """
        fit_keys = [FIT] if FIT in self.table.columns else []

        def join_lookups(left_df: DataFrame) -> DataFrame:
            for key, output_col in zip(SERIES, output_cols, strict=True):
                lookup_df = self.table.where(f"column_name = '{key}'")
                lookup_df = lookup_df.selectExpr(
                    *fit_keys, f"category AS {key}", f"{value_col} AS {output_col}"
                )
                left_df = left_df.join(
                    broadcast(lookup_df) if self.is_small else lookup_df,
                    [*fit_keys, key],
                    "left",
                )
            return left_df

        if self.is_small:
            return join_lookups(df)
        join_key = struct(*fit_keys, *SERIES)
        series_df = join_lookups(df.select(*fit_keys, *SERIES).distinct()).select(
            join_key.alias("_series"), *output_cols
        )
        return (
            df.withColumn("_series", join_key)
            .join(series_df, "_series", "left")
            .drop("_series")
        )


def assign_one_hot_indices(df: DataFrame, is_train: Column) -> DataFrame:
    """Assign each category a one-hot index: unique if frequent, shared if infrequent, null if unseen in training."""
    counts_df = aggregate_by_category(df, train_rows=is_train.cast("long")).selectExpr(
        "*",
        f"""CASE WHEN train_rows >= {MIN_CATEGORY_ROWS} THEN 'frequent'
                 WHEN train_rows > 0 THEN 'infrequent' ELSE 'unseen' END AS status""",
    )
    # The statuses sort in the order above, so the first infrequent category ranks right after the last frequent one.
    ranked_df = with_rank(
        counts_df, ["status", "category"], "rank", within=["column_name"]
    )
    first_rare_df = (
        ranked_df.where("status = 'infrequent'")
        .groupBy("column_name")
        .agg(F.min("rank").alias("first_rare"))
    )
    return ranked_df.join(broadcast(first_rare_df), "column_name", "left").selectExpr(
        *counts_df.columns,
        "int(CASE status WHEN 'frequent' THEN rank WHEN 'infrequent' THEN first_rare END - 1) AS slot",
    )


def compute_prediction_cap(train_df: DataFrame, target: str) -> float | None:
    """Return the target's 99.9th percentile as an upper bound for predictions, or None if it is not positive."""
    cap = exact_quantile(train_df, target, CAP_QUANTILE)
    return cap if cap and cap > 0 else None


class TrainingSet:
    """Training rows, features and a target, preprocessed for one or more fits that share passes over the data.

    Each condition in `fold_filters` selects the rows of one fit and must include the previous fit's rows, as in
    expanding-window cross-validation. The last fit trains on all rows. Each fit's preprocessing uses only its own rows.
    Features with only missing values are dropped; a feature that is missing throughout an earlier fit is constant there.
    """

    def __init__(
        self,
        train: FeatureDataset,
        features: Iterable[str],
        target: str,
        fold_filters: Sequence[Column] = (),
    ):
        self.train = train
        self.target = target
        self.conditions = (*fold_filters, lit(True))
        self.fits = range(len(self.conditions))
        self.rows = train.rows.withColumn(
            FIRST_FIT, coalesce(*map(when, self.conditions, self.fits))
        )
        by_series = self.rows.groupBy(*SERIES, FIRST_FIT)
        self._series = checkpoint(
            by_series.agg(count("*").alias("count"), F.sum(target).alias("total"))
        )
        sums = np.zeros((len(self.fits), 2))
        for fit, *count_and_total in (
            self._series.groupBy(FIRST_FIT)
            .agg(F.sum("count"), F.sum("total"))
            .collect()
        ):
            sums[fit:] += count_and_total
        if not sums[0, 0]:
            raise ValueError("There are no train rows to fit a model on")
        self.row_counts = sums[:, 0].astype(int).tolist()
        self.target_means = (sums[:, 1] / sums[:, 0]).tolist()
        self._offered = tuple(features)
        self._shared: dict[Callable, object] = {}
        self._locks: dict[Callable, Lock] = {}
        # Compute these eagerly: every learner needs them, and learners may run concurrently.
        run_concurrently(
            train.rows.sparkSession, [lambda: self.fills, lambda: self.levels]
        )

    def only(self, fit: int) -> TrainingSet:
        """Return a training set containing only the given fit."""
        return TrainingSet(
            self.train.where(self.conditions[fit]), self._offered, self.target
        )

    def shared(self, build: Callable[[TrainingSet], T]) -> T:
        """Return `build(self)`, computed on first use and memoized across learners. Thread-safe."""
        with self._locks.setdefault(build, Lock()):
            if build not in self._shared:
                self._shared[build] = build(self)
        return self._shared[build]

    def per_fit(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `fit` that trains on it."""
        return df.withColumn(
            FIT, explode(sequence(FIRST_FIT, lit(self.fits[-1])))
        ).drop(FIRST_FIT)

    @cached_property
    def features(self) -> tuple[str, ...]:
        return tuple(name for name in self._offered if name in self.histograms[-1])

    @cached_property
    def positions(self) -> list[int]:
        return self.train.positions(self.features)

    @cached_property
    def histograms(self) -> list[dict[str, Histogram]]:
        """The histogram of each non-empty feature, per fit. Each row is counted once and the partials are merged."""
        if len(self.fits) == 1:
            return [self.train.histograms]
        by_group = self._vectors().histograms()[0]
        by_fit = [{} for _ in self.fits]
        for name, index in zip(self._offered, self.train.positions(self._offered)):
            for fit in self.fits:
                groups = (self._group(first_fit, index) for first_fit in range(fit + 1))
                if partials := [
                    by_group[group] for group in groups if group in by_group
                ]:
                    by_fit[fit][name] = merge_histograms(partials)
        return by_fit

    @cached_property
    def fills(self) -> np.ndarray:
        """The exact medians used for imputation, with shape (fits, features)."""
        histograms = {
            self._group(fit, index): self.histograms[fit][name]
            for fit in self.fits
            for name, index in zip(self.features, self.positions)
            if name in self.histograms[fit]
        }
        medians = self._vectors().medians(histograms)
        return np.array(
            [
                [medians.get(self._group(fit, index), 0.0) for index in self.positions]
                for fit in self.fits
            ]
        )

    @cached_property
    def caps(self) -> list[float | None]:
        """The prediction cap of each fit, as defined by `compute_prediction_cap`."""
        targets_df = self.per_fit(self.rows).selectExpr(
            f"{FIT} AS group", f"double({self.target}) AS value"
        )
        return [
            cap if cap > 0 else None
            for _, (cap,) in sorted(exact_quantiles(targets_df, [CAP_QUANTILE]).items())
        ]

    @cached_property
    def levels(self) -> CategoryLookup:
        """The `level` of each category per fit. Frequent categories get a unique level; infrequent ones share one."""
        counts_df = self.per_fit(self._series)
        totals_df = aggregate_by_category(counts_df, [FIT], train_rows=col("count"))
        level_expr = f"concat_ws('=', column_name, IF(train_rows >= {MIN_CATEGORY_ROWS}, category, NULL)) AS level"
        return CategoryLookup.of(
            totals_df.selectExpr(FIT, "column_name", "category", level_expr)
        )

    def _group(self, fit, feature_index):
        return fit * len(self.train.features) + feature_index

    def _vectors(self) -> Vectors:
        return Vectors.of(
            self.rows, INPUTS, len(self.train.features), part=col(FIRST_FIT)
        )
