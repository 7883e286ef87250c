"""Shared column names and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

STATION = "station_name"
LOCATION = "location_name"
HOUR = "hour_ts"

# A series is one station at one location. The panel has one row per series and hour.
SERIES = (STATION, LOCATION)
SERIES_SCHEMA = f"{STATION} string, {LOCATION} string"
PANEL_KEY = (*SERIES, HOUR)

DEMAND = "session_count"
ENERGY = "total_energy_kwh"
OCCUPIED_MINUTES = "occupied_minutes"
OCCUPANCY = "occupancy_rate_proxy"
MEASURES = (
    DEMAND,
    "session_starts",
    ENERGY,
    OCCUPIED_MINUTES,
    "avg_duration_min",
    OCCUPANCY,
)

# Number of panel rows that precede a row in its series.
HISTORY_HOURS = "history_hours"

NETWORK_DEMAND = "global_session_count"
NETWORK_ENERGY = "global_total_energy_kwh"

FORECAST_HOUR = "forecast_hour_ts"
FORECAST_STEP = "forecast_step"
PREDICTED_DEMAND = "predicted_session_count"

# Columns of the raw session log, in source order.
RAW_COLUMNS = (
    "session_date",
    "station_name",
    "location_name",
    "country",
    "charge_box_id",
    "connector_id",
    "driver_id",
    "id_tag",
    "connected_time",
    "disconnected_time",
    "charge_duration_min",
    "connected_duration_min",
    "energy_provided_kwh",
    "session_status",
    "invalidity_reason",
)
NUMERIC_COLUMNS = (
    "charge_duration_min",
    "connected_duration_min",
    "energy_provided_kwh",
)
TEXT_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in NUMERIC_COLUMNS)
REQUIRED_COLUMNS = (
    "session_date",
    "connected_time",
    "disconnected_time",
    *SERIES,
    *NUMERIC_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"Missing required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing all required columns that are missing from `df`."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def delivered_name(cell: str) -> str:
    """Return the source field name that CSV exports and portal records use for a raw column."""
    return "date" if cell == "session_date" else cell
