"""Load a saved linear demand model from a table of terms and score rows with it."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from plugcast.columns import DEMAND, SERIES
from plugcast.models.fitted import Model, Scorer
from plugcast.models.linear import LinearPredictor
from plugcast.runtime import collect_at_most

INTERCEPT = "intercept"
MAX_TERMS = 10_000


class Term(NamedTuple):
    """A linear model term. `fill_value` is used when the feature is null or, like the intercept, is not an input."""

    feature: str
    fill_value: float
    weight: float


def read_terms(df: DataFrame, max_terms: int = MAX_TERMS) -> list[Term]:
    """Collect a saved model's terms, sorted by feature name. Raise if there are none or more than `max_terms`."""
    terms = sorted(
        Term(*row)
        for row in collect_at_most(df.select(*Term._fields), max_terms, "model terms")
    )
    if not terms:
        raise ValueError("No saved model exists: the table of model terms is empty")
    return terms


def _constant_offset(terms: Sequence[Term], features: Collection[str]) -> float:
    return float(
        sum(
            term.weight * term.fill_value
            for term in terms
            if term.feature not in features
        )
    )


def weighted_sum(terms: Sequence[Term], features: Collection[str]) -> Column:
    """Return the raw prediction expression for a DataFrame that has `features` as columns."""
    contributions = (
        weight * coalesce(name, lit(fill))
        for name, fill, weight in terms
        if name in features
    )
    return sum(contributions, lit(_constant_offset(terms, features)))


def terms_to_model(terms: Sequence[Term], features: Collection[str]) -> Model:
    """Convert the terms to a `Model`, for jobs that accept any fitted model."""
    active = [term for term in terms if term.feature in features]
    predictor = LinearPredictor(
        _constant_offset(terms, features),
        np.r_[[term.weight for term in active], np.zeros(len(SERIES))],
    )
    fill_values = np.array([term.fill_value for term in active])
    return Model(
        DEMAND, Scorer(tuple(term.feature for term in active), fill_values, predictor)
    )
