"""Fitted models and batch scoring.

A model consists of a fixed-size scorer, which is serialized to the executors, and one learned value per station
and per location. Those values grow with the network, so they are kept in a lookup table and joined to the input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, expr, greatest, least, lit

from plugcast.columns import SERIES, require_columns
from plugcast.features.examples import INPUTS, FeatureDataset
from plugcast.functions.arrays import double_sql, to_matrix
from plugcast.models.preparation import CategoryLookup, TrainingSet

CATEGORY_VALUES = "category_values"


class Predictor(ABC):
    """A fitted prediction function. Its input matrix has one row per feature, then the station and location values."""

    @abstractmethod
    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one raw prediction per column of `inputs`."""

    def predict_variants(
        self, inputs: np.ndarray, shuffles: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """For each (row, permutation) pair, yield the predictions with only that row of `inputs` permuted."""
        permuted = inputs.copy()
        for row, permutation in shuffles:
            permuted[row] = inputs[row, permutation]
            yield self.predict(permuted)
            permuted[row] = inputs[row]


@dataclass(frozen=True)
class Scorer:
    """The fixed-size part of a model: feature names, imputation values and the predictor."""

    features: tuple[str, ...]
    fills: np.ndarray
    predictor: Predictor

    def inputs(self, values: np.ndarray, category_values: np.ndarray) -> np.ndarray:
        """Build the predictor's input from matrices with one row per example."""
        return build_input_matrix(values, self.fills, category_values)

    def predict(self, values: np.ndarray, category_values: np.ndarray) -> np.ndarray:
        return self.predictor.predict(self.inputs(values, category_values))


def build_input_matrix(
    values: np.ndarray, fill_values: np.ndarray, category_values: np.ndarray
) -> np.ndarray:
    """Impute non-finite values, append the category values, and transpose so that each input is a contiguous row."""
    return np.ascontiguousarray(
        np.hstack(
            [np.where(np.isfinite(values), values, fill_values), category_values]
        ).T
    )


@dataclass(frozen=True)
class Model:
    """A fitted model, including its preprocessing state.

    `categories` holds a `value` per station and location. Unseen categories default to `unseen_value`.
    """

    target: str
    scorer: Scorer
    categories: CategoryLookup | None = None
    unseen_value: float = 0.0

    @property
    def features(self) -> tuple[str, ...]:
        return self.scorer.features

    @property
    def input_names(self) -> tuple[str, ...]:
        """The model's input columns, in the order the predictor expects."""
        return self.features if self.categories is None else (*self.features, *SERIES)

    def with_category_values(
        self, df: DataFrame, output_col: str = CATEGORY_VALUES
    ) -> DataFrame:
        """Add each row's station and location values as a two-element array column."""
        if self.categories is None:
            return df.withColumn(
                output_col, array_repeat(lit(self.unseen_value), len(SERIES))
            )
        cols = [f"_{key}_value" for key in SERIES]
        values = ", ".join(
            f"coalesce({col}, {double_sql(self.unseen_value)})" for col in cols
        )
        return self.categories.join_to(df, "value", cols).select(
            *df.columns, expr(f"array({values}) AS {output_col}")
        )

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a raw prediction column to a DataFrame that has one column per feature."""
        require_columns(df, self.input_names)
        scored = predict(
            FeatureDataset.assemble(df, self.features, keep=df.columns),
            {output_col: self},
        )
        return scored.rows.select(*df.columns, output_col)


class Learner(ABC):
    """A training algorithm and its hyperparameters."""

    @abstractmethod
    def fit_each(self, training: TrainingSet) -> list[Model]:
        """Train one model for each fit in `training`."""

    def fit(self, training: TrainingSet) -> Model:
        """Return the model trained on all training rows."""
        return self.fit_each(training)[-1]


def predict(dataset: FeatureDataset, models: Mapping[str, Model]) -> FeatureDataset:
    """Add a raw prediction column per model, named by its key in `models`. All models are scored in a single pass."""
    df = dataset.rows
    category_cols = {}
    predictions = []
    for name, model in models.items():
        lookup_key = (id(model.categories), model.unseen_value)
        if lookup_key not in category_cols:
            category_cols[lookup_key] = f"_{CATEGORY_VALUES}{len(category_cols)}"
            df = model.with_category_values(df, category_cols[lookup_key])
        score_udf = _make_scoring_udf(model.scorer, dataset.positions(model.features))
        predictions.append(score_udf(INPUTS, category_cols[lookup_key]).alias(name))
    return dataset.with_rows(df.select(*dataset.rows.columns, *predictions))


def _make_scoring_udf(scorer: Scorer, feature_indices: list[int]):
    def score(inputs: pa.Array, category_values: pa.Array) -> pa.Array:
        return pa.array(
            scorer.predict(
                to_matrix(inputs)[:, feature_indices], to_matrix(category_values)
            )
        )

    return arrow_udf(score, "double")


def clip_prediction(prediction: Column | str, cap: float | None = None) -> Column:
    """Clip a prediction to a minimum of 0 and, if given, a maximum of `cap`."""
    non_negative = greatest(prediction, lit(0.0))
    return non_negative if cap is None else least(non_negative, lit(cap))
