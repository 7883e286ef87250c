"""Tests for the registered studies and related queries, run against the supplied tables."""

import numpy as np
import pytest

from plugcast.features.catalog import CORE_FEATURES
from plugcast.queries import features, forecasts, models, segments
from plugcast.queries.tables import load_network
from tests.comparing import assert_columns_and_unique_key, run_sql
from tests.samples import SERIES

LEADERBOARD_SCHEMA = (
    "model_name string, train_rows long, test_rows long, cv_mae_mean double, cv_rmse_mean double, cv_r2_mean double,"
    " mae double, rmse double, mape_nonzero_pct double, wmape_pct double, r2 double, kept boolean,"
    " is_winner boolean, error_text string"
)
OUTPUT_SCHEMAS = {
    features.feature_audit: "feature string, non_null_fraction double, n_unique long, status string",
    features.feature_groups: "feature string, feature_group string, feature_count long",
    models.top_features: "feature_rank int, feature string, importance_mean double",
    segments.choose_cluster_count: (
        "k int, driver_count long, within_ss double, silhouette double, k_rank int, selected boolean"
    ),
}


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS)
def test_query_has_expected_schema_and_unique_key(spark, data_dir, query):
    assert_columns_and_unique_key(
        query(spark, data_dir), OUTPUT_SCHEMAS[query], OUTPUT_SCHEMAS[query].split()[0]
    )


def test_next_hour_features_has_one_row_per_series(spark, data_dir):
    next_hour_df = forecasts.next_hour_features(spark, data_dir)
    assert next_hour_df.columns == [*SERIES, "forecast_hour_ts", *CORE_FEATURES]
    assert next_hour_df.count() == len(
        run_sql("station_hour_panel", data_dir).group_by(SERIES).aggregate([])
    )


def test_one_hour_lag_is_among_top_features(spark, data_dir):
    schema = "feature string, is_core boolean, importance_mean double, importance_std double, selected boolean"
    selection = assert_columns_and_unique_key(
        models.select_features(spark, data_dir), schema, "feature"
    )
    assert "lag_1h_sessions" in set(selection.nlargest(10, "importance_mean").feature)
