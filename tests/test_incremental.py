"""Test that streaming jobs and upserts match the batch result regardless of micro-batch boundaries and restarts."""

from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from plugcast.runtime import create_small_dataframe
from plugcast.streaming import jobs
from plugcast.streaming.served_forecast import SCHEMA, ServedForecast
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    START,
    make_commuter_sessions,
    make_log_table,
    make_log,
    make_session,
)


@pytest.fixture(scope="module")
def deliveries() -> list[list[dict]]:
    """Out-of-order batches: middle days first, then earlier and later days, duplicates, a new station and bad rows."""
    early, middle, late = map(list, np.array_split(make_commuter_sessions(days=9), 3))
    reformatted = [
        {**row, "connected_duration_min": f"{row['connected_duration_min']}.0"}
        for row in middle[:20]
    ]
    edge_cases = [
        make_session(START - timedelta(days=40), 30),
        make_session(START, 60, "Hub", None),
        {"session_date": "soon"},
    ]
    return [middle[::2], early + reformatted, late + middle + edge_cases]


def expected_result(name: str, batches: list[list[dict]]):
    return run_sql(
        name,
        {
            "charging_sessions": make_log_table(
                row for batch in batches for row in batch
            )
        },
    )


@pytest.fixture
def open_job(spark, tmp_path):
    """Return a factory that writes batches to the input directory and recreates the job to simulate a restart."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batches_and_create_job(job_type, *new_batches):
        for batch in new_batches:
            pq.write_table(
                make_log_table(batch),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        reader = spark.readStream.schema(make_log(spark, []).schema).option(
            "maxFilesPerTrigger", 1
        )
        return job_type(reader.parquet(str(input_dir)), tmp_path / "job")

    return write_batches_and_create_job


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (jobs.CleanSessionsJob, "clean_sessions"),
        (jobs.DriverProfilesJob, "driver_profiles"),
    ],
)
def test_streaming_matches_batch_result_across_restarts(
    open_job, deliveries, job_type, name
):
    assert open_job(job_type).catch_up().isEmpty()
    assert_same_rows(
        open_job(job_type, deliveries[0]).catch_up(),
        expected_result(name, deliveries[:1]),
    )
    assert_same_rows(
        open_job(job_type, *deliveries[1:]).catch_up(),
        expected_result(name, deliveries),
    )


def test_served_forecast_upserts_are_order_independent(spark, tmp_path):
    hour = datetime(2024, 3, 10, 2)
    next_hour = datetime(2024, 3, 10, 3)
    old_run = [("A", "N", hour, 1, 5, 9.0), ("A", "N", next_hour, 1, 6, 8.0)]
    new_run = [
        ("A", "N", hour, 2, 2, 1.0),
        ("A", "N", hour, 2, 1, 1.0),
        ("A", "N", next_hour, 2, 2, float("nan")),
    ]
    for i, run_order in enumerate(permutations((old_run, new_run))):
        forecast = ServedForecast(spark, tmp_path / str(i))
        for run in (*run_order, old_run):
            forecast.apply(create_small_dataframe(spark, run, SCHEMA))
        assert sorted(forecast.read().collect()) == [new_run[1], old_run[1]]
