"""Linear predictors and their sufficient statistics, computed in a single pass over the training rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from plugcast.columns import SERIES, SERIES_SCHEMA
from plugcast.features.examples import INPUTS
from plugcast.functions.arrays import dot, from_matrix, to_matrix
from plugcast.models.fitted import Model, Predictor, Scorer
from plugcast.models.preparation import FIRST_FIT, FIT, CategoryLookup, TrainingSet
from plugcast.operators.partials import PARTIAL, sum_partials, serialize_array
from plugcast.runtime import checkpoint, create_small_dataframe

LEVEL_COLUMNS = ("station_level", "location_level")

# Features with a standard deviation below this are treated as constant; the variation is only rounding error.
MIN_VARIANCE = 1e-12
# Rows centered per chunk, sized to fit in the CPU cache.
SHIFT_CHUNK_ROWS = 256


@dataclass(frozen=True)
class LinearPredictor(Predictor):
    """An intercept plus a weighted sum of the inputs."""

    intercept: float
    weights: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.intercept + self.weights @ inputs

    def predict_variants(
        self, inputs: np.ndarray, shuffles: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        baseline = self.predict(inputs)
        return (
            baseline + self.weights[row] * (inputs[row, permutation] - inputs[row])
            for row, permutation in shuffles
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics per fit, summed over the training vectors v = (1, features - fill values, target).

    `series` holds the sum of v in `totals` for each fit and series, along with the station and location levels;
    a series may span several rows. `standardize[fit] @ v` centers and scales the features, and
    `gram[fit]` is the Gram matrix (sum of outer products) of the standardized vectors.
    """

    training: TrainingSet
    gram: np.ndarray
    standardize: np.ndarray
    series: DataFrame

    @staticmethod
    def of(training: TrainingSet) -> Moments:
        train_df = training.rows.selectExpr(
            *SERIES, FIRST_FIT, INPUTS, f"double({training.target}) AS target"
        )
        schema = f"{FIT} int, {SERIES_SCHEMA}, totals array<double>, {PARTIAL} binary"
        sums_df = checkpoint(
            train_df.mapInArrow(
                _make_moments_mapper(training.positions, training.fills), schema
            )
        )
        vector_size = len(training.features) + 2
        raw_grams = sum_partials(
            sums_df.where(f"{PARTIAL} IS NOT NULL").select(PARTIAL),
            sums_df.rdd.getNumPartitions(),
        )
        raw_grams = raw_grams.reshape(-1, vector_size, vector_size)
        standardize = np.array(
            [_standardization_matrix(raw_gram) for raw_gram in raw_grams]
        )
        series_df = training.levels.join_to(
            sums_df.where(f"{PARTIAL} IS NULL"), "level", LEVEL_COLUMNS
        )
        gram = standardize @ raw_grams @ standardize.swapaxes(1, 2)
        return Moments(
            training,
            gram,
            standardize,
            checkpoint(series_df.select(FIT, *LEVEL_COLUMNS, "totals")),
        )

    def with_residual(
        self, df: DataFrame, coefficients: Sequence[np.ndarray]
    ) -> DataFrame:
        """Add a `residual` column: the residual sum of `totals` under each fit's intercept and feature coefficients."""
        weights = (
            np.r_[-coef, 1] @ standardize
            for coef, standardize in zip(coefficients, self.standardize)
        )
        weights_df = create_small_dataframe(
            df.sparkSession, enumerate(weights), f"{FIT} int, weights array<double>"
        )
        return df.join(broadcast(weights_df), FIT).select(
            *df.columns, dot("totals", weights_df.weights).alias("residual")
        )

    def models(
        self, coefficients: Sequence[np.ndarray], effects_df: DataFrame
    ) -> list[Model]:
        """Build one model per fit from its intercept, standardized coefficients and category effects.

        `effects_df` has a `value` per `fit` and `level`.
        """
        training, models = self.training, []
        categories = CategoryLookup.of(
            training.levels.table.join(effects_df, [FIT, "level"]).drop("level")
        )
        for fit, fills in enumerate(training.fills):
            coef = coefficients[fit] @ self.standardize[fit, :-1, :-1]
            predictor = LinearPredictor(
                float(coef[0] - coef[1:] @ fills), np.r_[coef[1:], np.ones(len(SERIES))]
            )
            models.append(
                Model(
                    training.target,
                    Scorer(training.features, fills, predictor),
                    categories.of_fit(fit),
                )
            )
        return models


def _standardization_matrix(raw_gram: np.ndarray) -> np.ndarray:
    means = raw_gram[0, 1:-1] / raw_gram[0, 0]
    stddevs = np.sqrt(
        np.maximum(np.diag(raw_gram)[1:-1] / raw_gram[0, 0] - means**2, 0)
    )
    stddevs[stddevs < MIN_VARIANCE] = 1
    standardize = np.diag([1, *(1 / stddevs), 1]).astype(float)
    standardize[1:-1, 0] = -means / stddevs
    return standardize


def _vectors(
    values: np.ndarray,
    fill_values: np.ndarray,
    target: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    """Build the vectors v (see `Moments`) for the given rows, in place and in chunks. Missing values are imputed."""
    vectors = np.empty((len(row_indices), len(fill_values) + 2))
    vectors[:, 0], vectors[:, -1] = 1, target[row_indices]
    for start in range(0, len(row_indices), SHIFT_CHUNK_ROWS):
        chunk = slice(start, start + SHIFT_CHUNK_ROWS)
        centered = values.take(row_indices[chunk], axis=0)
        centered -= fill_values
        centered[~np.isfinite(centered)] = 0
        vectors[chunk, 1:-1] = centered
    return vectors


def _make_moments_mapper(feature_indices: list[int], fill_values: np.ndarray):
    """Return a `mapInArrow` function that computes partial moments.

    It emits the sums per fit and series for each batch, then one row with the partition's Gram matrices.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raw_grams = np.zeros(
            (len(fill_values), len(feature_indices) + 2, len(feature_indices) + 2)
        )
        for batch in filter(len, batches):
            station_ids, location_ids = (
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in SERIES
            )
            series_ids = station_ids.astype(np.int64) * len(batch) + location_ids
            order = np.argsort(series_ids, kind="stable")
            values = to_matrix(batch[INPUTS]).take(feature_indices, axis=1)
            first_fits = batch[FIRST_FIT].to_numpy()[order]
            for fit in range(first_fits.min(), len(fill_values)):
                row_indices = order[first_fits <= fit]
                vectors = _vectors(
                    values, fill_values[fit], batch["target"].to_numpy(), row_indices
                )
                raw_grams[fit] += vectors.T @ vectors
                group_starts = np.flatnonzero(
                    np.diff(series_ids[row_indices], prepend=-1)
                )
                keys = {FIT: np.full(len(group_starts), fit, np.int32)}
                keys |= {
                    key: batch[key].take(row_indices[group_starts]) for key in SERIES
                }
                totals = from_matrix(np.add.reduceat(vectors, group_starts))
                yield pa.record_batch(
                    {
                        **keys,
                        "totals": totals,
                        PARTIAL: pa.nulls(len(group_starts), pa.binary()),
                    }
                )
        null_keys = {FIT: pa.nulls(1, pa.int32())} | {
            key: pa.nulls(1, pa.string()) for key in SERIES
        }
        yield pa.record_batch(
            {
                **null_keys,
                "totals": from_matrix(np.empty((1, 0))),
                PARTIAL: serialize_array(raw_grams),
            }
        )

    return aggregate_partition
