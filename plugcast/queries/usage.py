"""Queries for the hourly panel and network usage statistics."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.columns import DEMAND, ENERGY, HISTORY_HOURS, PANEL_KEY
from plugcast.operators import panel, usage
from plugcast.operators.ranking import exact_sample
from plugcast.queries.tables import load_network, load_panel, load_sessions
from plugcast.runtime import SEED


def session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned session into one row per clock hour it overlaps."""
    return panel.explode_session_hours(load_sessions(spark, data_dir))


def station_hour_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected vehicles, energy and occupancy per station and hour, with gaps filled."""
    return load_panel(spark, data_dir).drop(HISTORY_HOURS)


def system_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide connected vehicles and energy per hour."""
    return panel.network_load(load_panel(spark, data_dir))


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and hourly energy consumption of each demand level."""
    return usage.demand_histogram(load_panel(spark, data_dir))


def energy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of positive hourly station energy, capped at the 99th percentile."""
    return usage.energy_histogram(load_network(spark, data_dir).busy_hours)


def demand_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean station demand by hour of day and by weekday."""
    return usage.demand_by_hour_and_weekday(load_panel(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday-by-hour grids of mean demand and mean energy."""
    return usage.weekday_hour_heatmap(load_panel(spark, data_dir))


def panel_sample(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of station-hours for plotting demand against energy."""
    panel_df = load_network(spark, data_dir).panel.select(*PANEL_KEY, DEMAND, ENERGY)
    return exact_sample(panel_df, PANEL_KEY, size, seed)
