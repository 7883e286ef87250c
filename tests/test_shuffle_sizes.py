"""Tests for shuffles in the query plans that build a network's feature tables."""

from pyspark.sql import functions as F

from plugcast.operators import panel
from plugcast.plans import inputs


def make_unordered_sessions(spark, count: int):
    """Build unsorted sessions for stations with different date ranges."""
    start_expr = "TIMESTAMP_NTZ '2022-03-01 00:00:00' + make_dt_interval(int(id % 5 * (id % 5) * 2), int(id * 37 % 120))"
    return spark.range(count).selectExpr(
        "nullif('S' || id % 5, 'S1') AS station_name",
        "'L' || id % 2 AS location_name",
        f"{start_expr} AS session_start",
        f"{start_expr} + INTERVAL 2 HOURS AS session_end",
        "60D AS charge_duration_min",
        "id * 0.5D AS energy_provided_kwh",
    )


def test_large_input_is_sorted_by_station_day_before_shuffle(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(panel, "SESSIONS_PER_TASK", 20)
    busy_hours_df = panel.busy_hours(make_unordered_sessions(spark, 60), 60)
    busy_hours_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "Sort [xxhash64(station_name" in plan.partition("Exchange")[2]
    )
    assert sorted(map(str, busy_hours_df.collect())) == sorted(
        map(str, panel.busy_hours(make_unordered_sessions(spark, 60)).collect())
    )


def test_network_totals_avoid_shuffle_by_series(spark, capsys, monkeypatch):
    network = inputs.Network(make_unordered_sessions(spark, 60))
    monkeypatch.setattr(inputs, "checkpoint", lambda df: df)
    network.hourly.explain()
    assert "Exchange hashpartitioning(station_name" not in capsys.readouterr().out
    expected_df = panel.network_load(
        network.panel, F.max("history_hours").alias("history_hours")
    )
    assert network.hourly.dtypes == expected_df.dtypes
    assert sorted(network.hourly.collect()) == sorted(expected_df.collect())
