"""Queries that generate multi-step forecasts and aggregate, serve and evaluate stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.features.catalog import CORE_FEATURES
from plugcast.forecasting import recursive
from plugcast.models.terms import terms_to_model
from plugcast.operators import forecast_reports
from plugcast.operators.forecast_reports import RUN, newest_run
from plugcast.queries.tables import PAST_FORECASTS, load_network, load_panel, load_terms
from plugcast.sources.results import ResultFolder
from plugcast.sources.tables import read_table


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's core features for the hour after the panel ends, ready for scoring."""
    return recursive.next_hour_features(
        load_network(spark, data_dir).panel, CORE_FEATURES
    )


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = recursive.HORIZON,
) -> DataFrame:
    """Recursively forecast each station's hourly demand with the saved linear model, one week ahead by default."""
    model = terms_to_model(load_terms(spark, data_dir), CORE_FEATURES)
    forecast = recursive.recursive_forecast(
        load_network(spark, data_dir).panel, model, CORE_FEATURES, horizon
    )
    ResultFolder(spark, output_dir).write_csv("station_hour_forecast", forecast)
    return forecast


def recursive_backtest(
    spark: SparkSession, data_dir: str, horizon: int = recursive.HORIZON
) -> DataFrame:
    """Backtest a multi-step forecast from the training cutoff against actuals, over one week by default."""
    model = terms_to_model(load_terms(spark, data_dir), CORE_FEATURES)
    network = load_network(spark, data_dir)
    forecast = recursive.recursive_forecast(
        network.panel.where(network.split.is_before_cutoff),
        model,
        CORE_FEATURES,
        horizon,
    )
    return forecast_reports.backtest_by_step(
        forecast, network.panel.where(~network.split.is_before_cutoff)
    )


def daily_station_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum stored forecasts by station and day, and rank the totals within each run and date."""
    station_days = forecast_reports.ranked_station_days(
        read_table(spark, data_dir, PAST_FORECASTS)
    )
    ResultFolder(spark, output_dir).write_csv(
        "station_daily_forecast", station_days.orderBy(RUN, "forecast_date", "day_rank")
    )
    return station_days


def system_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored forecasts across the network by run and hour."""
    return forecast_reports.network_forecast(
        read_table(spark, data_dir, PAST_FORECASTS)
    )


def top_station_days(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the busiest station-days in the latest stored forecast."""
    return forecast_reports.top_station_days(
        newest_run(read_table(spark, data_dir, PAST_FORECASTS)), limit
    )


def forecast_head(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the first `limit` rows of the latest stored forecast, as served to clients."""
    return forecast_reports.forecast_head(
        newest_run(read_table(spark, data_dir, PAST_FORECASTS)), limit
    )


def forecast_accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of stored forecasts against actuals for each hourly forecast step."""
    return forecast_reports.accuracy_by_step(
        read_table(spark, data_dir, PAST_FORECASTS), load_panel(spark, data_dir)
    )


def result_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored forecasts to CSV and read them back as the serving layer does."""
    forecasts = read_table(spark, data_dir, PAST_FORECASTS)
    results = ResultFolder(spark, output_dir)
    results.write_csv("published_forecasts", forecasts)
    return results.read_csv(["published_forecasts"], forecasts.schema)
