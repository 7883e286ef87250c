"""Refresh job run between retrainings: union all sessions, forecast with a saved model, update the served forecast."""

from pyspark.sql import DataFrame

from plugcast.features.catalog import CORE_FEATURES
from plugcast.forecasting.recursive import HORIZON, recursive_forecast
from plugcast.models.fitted import Model
from plugcast.operators.cleaning import select_raw_columns
from plugcast.plans.dashboard import as_next_run
from plugcast.plans.inputs import CleanedLog, Network
from plugcast.plans.publishing import publish_forecast
from plugcast.runtime import run_concurrently
from plugcast.sources.exports import exports_to_session_log, refused_files
from plugcast.sources.portal import fetch_report, portal_log
from plugcast.sources.results import ResultFolder
from plugcast.streaming.served_forecast import ServedForecast


def union_session_sources(
    log: DataFrame,
    files: DataFrame | None,
    records: DataFrame | None,
    results: ResultFolder,
) -> DataFrame:
    """Union the given sources into one raw log, reporting rejected export files and malformed portal records."""
    log = select_raw_columns(log)
    if files is not None:
        results.write_json("refused_files", refused_files(files))
        log = log.unionByName(exports_to_session_log(files))
    if records is not None:
        results.write_json("fetch_report", fetch_report(records))
        log = log.unionByName(portal_log(records))
    return log


def refresh_forecast(
    log: DataFrame,
    model: Model,
    previous_runs: DataFrame,
    results: ResultFolder,
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish the run that follows `previous_runs`, upsert all runs into `served_forecast`, and return that table.

    The new run is empty if there are no clean sessions. The upsert is applied as a single batch and is
    atomic and idempotent.
    """
    cleaned = CleanedLog(log)
    results.write_json("cleaning_report", cleaned.report)
    network = Network(cleaned.sessions, session_count=cleaned.session_count)
    forecast = recursive_forecast(network.panel, model, CORE_FEATURES, horizon)
    new_run = results.write_parquet(
        "new_forecast_run", as_next_run(forecast, previous_runs)
    )
    served_forecast = ServedForecast(results.spark, results.path_of("served_forecast"))
    all_runs = previous_runs.select(new_run.columns).union(new_run)
    run_concurrently(
        results.spark,
        [
            lambda: publish_forecast(new_run, results),
            lambda: served_forecast.apply(all_runs),
        ],
    )
    return served_forecast.read()
