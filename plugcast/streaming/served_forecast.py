"""The forecast serving table, in which each new run upserts the station-hours it covers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from plugcast.columns import (
    FORECAST_HOUR,
    FORECAST_STEP,
    PREDICTED_DEMAND,
    SERIES,
    SERIES_SCHEMA,
)
from plugcast.functions.cells import is_finite
from plugcast.operators.forecast_reports import RUN
from plugcast.sources.upserts import UpsertTable

KEY = (*SERIES, FORECAST_HOUR)
SCHEMA = f"{SERIES_SCHEMA}, {FORECAST_HOUR} timestamp_ntz, {RUN} long, {FORECAST_STEP} int, {PREDICTED_DEMAND} double"

# Prefer the latest run, breaking ties by highest prediction and then by lowest step.
PRECEDENCE = (RUN, PREDICTED_DEMAND, f"-bigint({FORECAST_STEP})")


class ServedForecast:
    """Forecast serving table. Conflicts are resolved by row values, so upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = UpsertTable(spark, table_dir, SCHEMA, KEY, PRECEDENCE)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, run_df: DataFrame) -> None:
        """Upsert the finite predictions of a forecast run."""
        best_row = max_by(
            struct(RUN, FORECAST_STEP, PREDICTED_DEMAND), struct(*map(expr, PRECEDENCE))
        )
        updates_df = (
            run_df.where(is_finite(PREDICTED_DEMAND))
            .groupBy(*KEY)
            .agg(best_row.alias("best"))
            .select(*KEY, "best.*")
        )
        self.table.write(self.table.next_batch(), updates_df)
