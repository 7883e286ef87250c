"""Ingest raw sessions into a table of clean sessions and report on rejected input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plugcast.operators.cleaning import get_extra_columns
from plugcast.operators.profiling import schema_profile
from plugcast.plans.inputs import CleanedLog
from plugcast.sources.exports import exports_to_session_log, refused_files
from plugcast.sources.portal import fetch_report, portal_log
from plugcast.sources.results import ResultFolder


def ingest_log(
    log: DataFrame, results: ResultFolder, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Publish `clean_sessions` and `cleaning_report`, and return the stored sessions."""
    cleaned = CleanedLog(log, extra_columns, log.count())
    results.write_json("cleaning_report", cleaned.report)
    return results.write_parquet("clean_sessions", cleaned.sessions)


def ingest_wide_log(log: DataFrame, results: ResultFolder) -> DataFrame:
    """Ingest a log, keeping its extra columns as part of the deduplication key, and publish its schema profile."""
    extra_columns = get_extra_columns(log)
    results.write_json("schema_profile", schema_profile(log, extra_columns))
    return ingest_log(log, results, extra_columns)


def ingest_exports(files: DataFrame, results: ResultFolder) -> DataFrame:
    """Ingest operators' CSV exports. Files missing required columns are listed in the `refused_files` report."""
    results.write_json("refused_files", refused_files(files))
    return ingest_log(exports_to_session_log(files), results)


def ingest_portal(records: DataFrame, results: ResultFolder) -> DataFrame:
    """Ingest portal records. Malformed records are counted in `fetch_report`."""
    results.write_json("fetch_report", fetch_report(records))
    return ingest_log(portal_log(records), results)
