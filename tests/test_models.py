"""Tests for learners, model comparison, feature importance and persistence on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error
from plugcast.features.examples import FeatureDataset
from plugcast.models.fitted import Learner
from plugcast.models.preparation import TrainingSet, assign_one_hot_indices
from plugcast.models.trees import find_leaves
from tests.samples import KEY, make_panel_frame, to_pandas, to_spark

FEATURES = ("signal", "twin", "gappy", "noise", "flat", "void")
TARGET = "session_count"


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Synthetic panel where station B has two locations, R1 and R2 are rare, and New is only in the test period."""
    spans = {
        ("A", "N"): (0, 1500),
        ("B", "N"): (0, 1500),
        ("B", "S"): (0, 1500),
        ("C", "S"): (0, 1500),
    }
    spans |= {
        ("R1", "S"): (1198, 20),
        ("R2", "W"): (1199, 20),
        ("New", "E"): (1300, 20),
    }
    pdf = make_panel_frame(
        {series: (offset, [0] * hours) for series, (offset, hours) in spans.items()}
    )
    rng = np.random.default_rng(3)
    signal, nullable_feature, noise = rng.normal(size=(3, len(pdf)))
    rate = np.exp(
        0.8 * np.abs(signal) + 0.3 * nullable_feature + 0.7 * (pdf.station_name == "A")
    )
    nullable_feature[rng.random(len(pdf)) < 0.2] = np.nan
    pdf = pdf.assign(
        signal=signal,
        twin=1e6 + 3 * signal,
        gappy=nullable_feature,
        noise=noise,
        flat=2.0,
        void=np.nan,
    )
    is_train = pdf.hour_ts < pdf.hour_ts[1200]
    return pdf.assign(
        session_count=rng.poisson(rate), rate=rate, is_train=is_train
    ).sort_values(KEY)


@pytest.fixture(scope="module")
def examples(spark, rows) -> FeatureDataset:
    return FeatureDataset.assemble(
        to_spark(spark, rows).repartition(3), FEATURES
    ).checkpointed()


@pytest.fixture(scope="module")
def training(examples) -> TrainingSet:
    return TrainingSet(examples.where(col("is_train")), FEATURES, TARGET)


def collect_predictions(spark, model, rows: pd.DataFrame) -> np.ndarray:
    return to_pandas(model.transform(to_spark(spark, rows)), KEY).prediction.to_numpy()


def test_one_hot_index_is_shared_by_rare_categories_and_null_for_unseen(examples):
    indices = (
        assign_one_hot_indices(examples.rows, col("is_train"))
        .where("column_name = 'station_name'")
        .collect()
    )
    assert {row.category: row.slot for row in indices} == {
        "A": 0,
        "B": 1,
        "C": 2,
        "R1": 3,
        "R2": 3,
        "New": None,
    }


class FailingLearner(Learner):
    def fit_each(self, training: TrainingSet):
        return training.rows.select(raise_error("task lost")).collect()
