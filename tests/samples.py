"""Test data builders and helpers. All stations, drivers and sessions are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plugcast.columns import RAW_COLUMNS

START = datetime(2021, 12, 13)
SERIES = ["station_name", "location_name"]
KEY = [*SERIES, "hour_ts"]

VALID_SESSION = {
    "session_date": "01/05/2024",
    "station_name": "A",
    "location_name": "North",
    "driver_id": "d1",
    "connected_time": "08:30:00",
    "disconnected_time": "10:15:00",
    "charge_duration_min": "90",
    "connected_duration_min": "105",
    "energy_provided_kwh": "21",
}


def make_log_table(
    overrides: Iterable[Mapping[str, str | None]],
    base: Mapping[str, str] = VALID_SESSION,
) -> pa.Table:
    """Build a raw session log with one row per set of overrides applied to a valid base session."""
    return pa.Table.from_pylist(
        [{**base, **row} for row in overrides],
        pa.schema(dict.fromkeys(RAW_COLUMNS, pa.string())),
    )


def make_log(
    spark: SparkSession, overrides: Iterable[Mapping[str, str | None]]
) -> DataFrame:
    return spark.createDataFrame(make_log_table(overrides))


def make_session(
    start: datetime,
    minutes: int,
    station: str = "A",
    driver: str = "d1",
    energy: float = 6.0,
) -> dict:
    return {
        "session_date": f"{start:%Y-%m-%d}",
        "connected_time": f"{start:%H:%M:%S}",
        "disconnected_time": f"{start + timedelta(minutes=minutes):%H:%M:%S}",
        "station_name": station,
        "driver_id": driver,
        "charge_duration_min": str(0.75 * minutes),
        "connected_duration_min": str(minutes),
        "energy_provided_kwh": str(energy),
    }


def make_commuter_sessions(days: int = 24, seed: int = 1) -> list[dict]:
    """Generate sessions with a morning peak at three stations, skewed so the first has over half of them."""
    rng = np.random.default_rng(seed)
    sessions = []
    for day in range(days):
        for station, rate in (("Hub", 24), ("Lot", 10), ("Kerb", 5)):
            for _ in range(rng.poisson(rate)):
                start = START + timedelta(
                    days=day, minutes=int(np.clip(rng.normal(600, 180), 0, 1439))
                )
                minutes = int(rng.integers(30, 300))
                driver_id = f"d{rng.integers(30)}"
                energy = round(minutes * rng.uniform(0.05, 0.1), 3)
                sessions.append(
                    make_session(start, minutes, station, driver_id, energy)
                )
    return sessions


def make_panel_frame(
    series: Mapping[tuple[str, str], tuple[int, Sequence[int]]], seed: int = 0
) -> pd.DataFrame:
    """Build a panel from {(station, location): (hours after START, hourly demand)}. Other measures are random."""
    rng = np.random.default_rng(seed)
    series_pdfs = []
    for (station, location), (offset, demand) in series.items():
        demand = np.asarray(demand, np.int64)
        minutes = demand * rng.uniform(10, 60, len(demand))
        columns = {
            "station_name": station,
            "location_name": location,
            "hour_ts": pd.date_range(
                START + timedelta(hours=offset),
                periods=len(demand),
                freq="h",
                unit="us",
            ),
            "session_count": demand,
            "total_energy_kwh": demand * rng.uniform(2, 9, len(demand)),
            "occupied_minutes": minutes,
            "occupancy_rate_proxy": minutes / 60,
            "history_hours": np.arange(len(demand), dtype=np.int32),
        }
        series_pdfs.append(pd.DataFrame(columns))
    return pd.concat(series_pdfs, ignore_index=True)


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null and datetimes to timestamp_ntz."""
    spark_types = {
        "O": "string",
        "M": "timestamp_ntz",
        "f": "double",
        "i": "long",
        "b": "boolean",
    }
    schema = ", ".join(
        f"{name} {spark_types[dtype.kind]}" for name, dtype in pdf.dtypes.items()
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), schema
    )


def to_pandas(
    df: DataFrame, sort_by: Sequence[str] | str | None = None
) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(sort_by, ignore_index=True) if sort_by else pdf


def read_published(output_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a published CSV or JSON result, concatenating its part files in filename order."""
    part_files = [
        path
        for path in sorted(Path(output_dir, name).glob("part-*"))
        if path.stat().st_size
    ]
    pdfs = [
        pd.read_csv(path) if path.suffix == ".csv" else pd.read_json(path, lines=True)
        for path in part_files
    ]
    return pd.concat([pdf for pdf in pdfs if len(pdf)] or pdfs, ignore_index=True)
