"""Queries that build and audit feature tables."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.columns import HISTORY_HOURS, PANEL_KEY, SERIES
from plugcast.features import audit, catalog, naming
from plugcast.features.kinds import FeatureSet
from plugcast.features.table import add_features
from plugcast.plans.publishing import publish_feature_groups
from plugcast.plans.studies import PREDICTED_DEMAND_FEATURE
from plugcast.queries.tables import load_network, load_partitioned_panel
from plugcast.runtime import checkpoint
from plugcast.sources.results import ResultFolder


def _series_features(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame:
    return add_features(
        load_partitioned_panel(spark, data_dir, len(features)), features
    )


def _keyed_features(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame:
    return _series_features(spark, data_dir, features).select(*PANEL_KEY, *features)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar fields, holiday and rush-hour flags and cyclical encodings per station-hour."""
    return _keyed_features(spark, data_dir, catalog.CALENDAR_FEATURES)


def series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's demand, energy and occupancy at lags from one hour to two weeks."""
    return _keyed_features(spark, data_dir, catalog.SERIES_LAGS)


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean, standard deviation, min, max and sum of demand over windows of 6 hours to 2 weeks."""
    return _keyed_features(spark, data_dir, catalog.ROLLING_DEMAND)


def rolling_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling statistics of each station's past energy and occupancy."""
    return _keyed_features(spark, data_dir, catalog.ROLLING_ENERGY)


def ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially weighted moving averages of each station's past demand and energy."""
    return _keyed_features(spark, data_dir, catalog.EWM_FEATURES)


def expanding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's expanding means, overall and per calendar slot."""
    return _keyed_features(spark, data_dir, catalog.EXPANDING_MEANS)


def system_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past network-wide load and each station's share of it."""
    return (
        load_network(spark, data_dir)
        .feature_table(catalog.SYSTEM_LOAD)
        .select(*PANEL_KEY, *catalog.SYSTEM_LOAD)
    )


def momentum_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends, differences and ratios between each station's recent hourly, daily and weekly values."""
    return _keyed_features(spark, data_dir, catalog.MOMENTUM)


def energy_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions of past energy with calendar features, plus energy per session and per occupied minute."""
    return _keyed_features(spark, data_dir, catalog.ENERGY_INTERACTIONS)


def feature_table_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the 86 features used in production."""
    return (
        load_network(spark, data_dir)
        .feature_table(catalog.CORE_FEATURES)
        .drop(HISTORY_HOURS)
    )


def feature_table_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the 188 features used in the studies."""
    return (
        load_network(spark, data_dir)
        .feature_table(catalog.EXTENDED_FEATURES)
        .drop(HISTORY_HOURS)
    )


def lag_alignment_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that the weekly lag equals the demand exactly one week earlier."""
    report = checkpoint(
        audit.check_lag_alignment(
            _series_features(spark, data_dir, catalog.SERIES_LAGS)
        )
    )
    ResultFolder(spark, output_dir).write_csv("lag_alignment_audit", report)
    return report


def lag_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank lagged, rolling and smoothed demand features by their correlation with current demand."""
    correlations = checkpoint(
        audit.compute_target_correlation(
            load_network(spark, data_dir).examples(catalog.CORRELATION_FEATURES)
        )
    )
    ResultFolder(spark, output_dir).write_csv("lag_correlation", correlations)
    return correlations


def feature_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each core feature's coverage and variation on the training set, and its eligibility as a model input."""
    report = load_network(spark, data_dir).core_data.audit.table()
    ResultFolder(spark, output_dir).write_csv("feature_audit", report)
    return report


def _study_audit(spark: SparkSession, data_dir: str) -> audit.FeatureAudit:
    return audit.FeatureAudit(
        load_network(spark, data_dir).train_examples(catalog.STUDY_CANDIDATES),
        audit.STUDY_RULE,
    )


def feature_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the 179 candidate study features and tag each with its family."""
    return _study_audit(spark, data_dir).families()


def feature_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the input features of the demand and energy tasks by group."""
    eligible_features = _study_audit(spark, data_dir).kept
    groups = naming.feature_groups(
        spark, eligible_features, [PREDICTED_DEMAND_FEATURE], SERIES
    )
    return publish_feature_groups(groups, ResultFolder(spark, output_dir))


def approx_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and distinct count of each study feature on the training set in a single pass."""
    return audit.compute_approximate_statistics(
        load_network(spark, data_dir).train_examples(catalog.STUDY_CANDIDATES)
    )
