"""Tests for per-series feature assembly and feature statistics computed from per-task partial aggregates."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from plugcast.features import audit, catalog
from plugcast.features.examples import FeatureDataset
from plugcast.features.table import build_feature_dataset, add_features
from plugcast.functions.arrays import pack_vector
from plugcast.models.preparation import NumericPreprocessor, TrainingSet
from plugcast.operators import tallies
from plugcast.operators.panel import network_load
from plugcast.runtime import checkpoint
from tests.samples import KEY, make_panel_frame, to_spark

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "rising": np.arange(NUM_ROWS) + rng.normal(size=NUM_ROWS),
            "crowded": 1e7 + rng.normal(size=NUM_ROWS),
            "few": rng.choice([-0.0, 0.0, 1.0, -2.0, np.nan], NUM_ROWS),
            "rare": np.where(
                np.arange(NUM_ROWS) % 700, np.nan, rng.normal(size=NUM_ROWS)
            ),
        }
    )


@pytest.fixture
def packed(spark, numbers, monkeypatch) -> FeatureDataset:
    monkeypatch.setattr(tallies, "CHUNK_VALUES", 2500)
    input_pdf = numbers.assign(
        number=range(NUM_ROWS), station_name="A", location_name="N"
    )
    dataset = FeatureDataset.assemble(
        to_spark(spark, input_pdf).repartition(2), numbers
    )
    return dataset.with_rows(
        dataset.rows.withColumn("inputs", pack_vector("inputs"))
    ).checkpointed()


def test_per_series_features_match_window_features(spark):
    counts = np.random.default_rng(0).poisson(0.7, 7000)
    features = {**catalog.CORE_FEATURES, **catalog.EXTENDED_FEATURES}
    series = {
        ("A", "N"): (0, counts),
        ("A", "S"): (10, counts[:170]),
        ("B", "N"): (3, [2]),
    }
    panel_df = to_spark(spark, make_panel_frame(series))
    hourly_df = checkpoint(network_load(panel_df))

    def collect_feature_values(dataset: FeatureDataset):
        table = dataset.rows.withColumn("inputs", dataset.inputs).toArrow()
        return (
            table.sort_by([(name, "ascending") for name in KEY])["inputs"]
            .combine_chunks()
            .flatten()
        )

    expected = collect_feature_values(
        FeatureDataset.assemble(
            add_features(panel_df, features, hourly_df), features, KEY
        )
    )
    for is_packed in (False, True):
        actual = collect_feature_values(
            build_feature_dataset(panel_df, features, hourly_df, KEY, is_packed)
        )
        assert actual.is_null() == expected.is_null()
        np.testing.assert_allclose(np.array(actual), np.array(expected), rtol=1e-14)


def test_computes_row_count_and_histograms_in_one_pass(packed, numbers):
    actual = {
        name: (histogram.total, histogram.lows[0], histogram.highs[-1])
        for name, histogram in packed.histograms.items()
    }
    assert actual == {
        name: (column.count(), column.min(), column.max())
        for name, column in numbers.items()
    }
    with patch.object(type(packed.rows), "count", side_effect=AssertionError):
        assert packed.count == NUM_ROWS


def test_approximate_statistics_are_within_error_bounds(packed, numbers):
    for name, count, median, distinct_count in audit.compute_approximate_statistics(
        packed
    ).collect():
        values = numbers[name].dropna()
        assert (
            count == len(values)
            and (values < median).mean() <= 0.51
            and (values <= median).mean() >= 0.49
        )
        assert distinct_count == pytest.approx(values.round(6).nunique(), rel=0.05)


def test_scaling_statistics_are_numerically_stable_for_large_means(packed, numbers):
    imputed_pdf = numbers.fillna(numbers.median())
    expected = np.transpose([imputed_pdf.mean(), imputed_pdf.std(ddof=0)])
    np.testing.assert_allclose(
        NumericPreprocessor(packed, numbers).scales, expected, rtol=1e-12
    )


def test_distinct_counts_are_exact_across_partitions(packed, numbers):
    distinct_counts_df = (
        audit.FeatureAudit(packed, audit.STUDY_RULE)
        .table()
        .select("feature", "n_unique")
    )
    assert dict(distinct_counts_df.collect()) == {
        name: len(set(column.dropna())) for name, column in numbers.items()
    }


def test_exact_medians_for_all_folds_use_shared_scans(packed, numbers):
    fold_ends = (1001, 4000)
    original_per_chunk = tallies.Vectors._per_chunk
    with patch.object(
        tallies.Vectors, "_per_chunk", autospec=True, side_effect=original_per_chunk
    ) as per_chunk_spy:
        training_set = TrainingSet(
            packed, numbers, "number", [col("number") < end for end in fold_ends]
        )
    np.testing.assert_allclose(
        training_set.fills,
        [numbers[:end].median() for end in (*fold_ends, NUM_ROWS)],
        rtol=1e-15,
    )
    assert (training_set.row_counts, per_chunk_spy.call_count) == (
        [*fold_ends, NUM_ROWS],
        2,
    )
