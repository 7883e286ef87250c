"""Loaders for the tables in a data directory and the intermediate DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plugcast.models.terms import Term, read_terms
from plugcast.operators.cleaning import clean_sessions, fingerprint_sessions
from plugcast.operators.panel import busy_hours, station_hour_panel
from plugcast.plans.inputs import Network, count_panel_rows, panel_with_room
from plugcast.sources.tables import has_table, read_table

SESSION_LOG = "charging_sessions"
SESSION_ARCHIVE = "session_archive"
PORTAL_RECORDS = "portal_records"
EXPORT_FILES = "export_files"
PAST_PREDICTIONS = "past_predictions"
PAST_FORECASTS = "past_forecasts"
SCORING_REQUESTS = "scoring_requests"
FEATURE_REQUESTS = "feature_requests"
MODEL_TERMS = "model_terms"
SEGMENT_CATALOG = "segment_catalog"


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SESSION_LOG)


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = load_log(spark, data_dir)
    return clean_sessions(log_df, log_df.count())


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel without materializing it, for queries that read it only once."""
    return station_hour_panel(load_sessions(spark, data_dir))


def load_partitioned_panel(
    spark: SparkSession, data_dir: str, feature_count: int
) -> DataFrame:
    """Return the unmaterialized panel in partitions of bounded size.

    Duplicates cannot extend a series' time range, so panel rows are counted before deduplication.
    """
    log_df = load_log(spark, data_dir)
    panel_row_count = count_panel_rows(
        fingerprint_sessions(log_df), col("session_start"), col("session_end")
    )
    session_count = log_df.count()
    return panel_with_room(
        busy_hours(clean_sessions(log_df, session_count), session_count),
        panel_row_count,
        feature_count,
    )


def load_network(spark: SparkSession, data_dir: str) -> Network:
    log_df = load_log(spark, data_dir)
    session_count = log_df.count()
    return Network(clean_sessions(log_df, session_count), session_count=session_count)


def load_terms(spark: SparkSession, data_dir: str) -> list[Term]:
    if not has_table(spark, data_dir, MODEL_TERMS):
        raise FileNotFoundError(
            f"No saved model exists: {data_dir} has no table {MODEL_TERMS}"
        )
    return read_terms(read_table(spark, data_dir, MODEL_TERMS))
