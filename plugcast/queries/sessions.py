"""Queries that ingest, clean and profile raw sessions."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.columns import NUMERIC_COLUMNS, SERIES
from plugcast.operators import cleaning, profiling
from plugcast.plans.ingest import ingest_exports, ingest_portal, ingest_wide_log
from plugcast.queries.tables import (
    EXPORT_FILES,
    PORTAL_RECORDS,
    SESSION_ARCHIVE,
    load_log,
    load_sessions,
)
from plugcast.runtime import checkpoint
from plugcast.sources.exports import check_headers
from plugcast.sources.results import ResultFolder
from plugcast.sources.tables import read_table


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV export's normalized header and whether it contains the required columns."""
    return check_headers(read_table(spark, data_dir, EXPORT_FILES))


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all accepted CSV exports and return the clean sessions, deduplicated across files."""
    return ingest_exports(
        read_table(spark, data_dir, EXPORT_FILES), ResultFolder(spark, output_dir)
    )


def ingest_portal_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the JSON records fetched from the portal and return the clean sessions."""
    return ingest_portal(
        read_table(spark, data_dir, PORTAL_RECORDS), ResultFolder(spark, output_dir)
    )


def ingest_session_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive and return the clean sessions, keeping extra columns as part of the deduplication key."""
    return ingest_wide_log(
        read_table(spark, data_dir, SESSION_ARCHIVE), ResultFolder(spark, output_dir)
    )


def parse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row into a typed session, with nulls for unparseable values."""
    return cleaning.parse_sessions(load_log(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with duplicate, incomplete and physically impossible sessions removed."""
    return load_sessions(spark, data_dir)


def rejected_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected rows with their reasons, and publish them with all raw columns so they can be corrected."""
    rejected_df = cleaning.get_rejected_rows(load_log(spark, data_dir))
    stored_df = ResultFolder(spark, output_dir).write_parquet(
        "rejected_sessions", rejected_df
    )
    return cleaning.normalize_raw_columns(stored_df).select(
        "reject_reason",
        "session_date",
        *SERIES,
        "driver_id",
        "connected_time",
        "disconnected_time",
        *NUMERIC_COLUMNS
    )


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many raw rows each cleaning step removes and how many remain."""
    log = load_log(spark, data_dir)
    report = checkpoint(
        cleaning.cleaning_report(cleaning.validate_sessions(log, row_count=log.count()))
    )
    ResultFolder(spark, output_dir).write_json("cleaning_report", report)
    return report


def schema_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw column's type and missing values, and the number of duplicate rows."""
    profile = checkpoint(profiling.schema_profile(load_log(spark, data_dir)))
    ResultFolder(spark, output_dir).write_json("schema_profile", profile)
    return profile


def describe_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts, most frequent values, moments and quartiles of the raw columns."""
    return profiling.describe_columns(load_log(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the raw columns in a single scan."""
    return profiling.approximate_profile(load_log(spark, data_dir))


def monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sessions per calendar month to show network growth."""
    return profiling.monthly_sessions(load_log(spark, data_dir))
