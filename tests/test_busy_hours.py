"""Tests for station-hour aggregation that shuffles sessions before exploding them into hours."""

import re

from plugcast.operators import panel
from plugcast.plans import inputs
from plugcast.queries import features, tables


def test_multi_day_sessions_are_counted_once_per_hour(spark):
    start_expr = (
        "TIMESTAMP_NTZ '2022-03-11 22:00:00' + make_dt_interval(0, int(id % 9))"
    )
    sessions_df = spark.range(90).selectExpr(
        "nullif('S' || id % 2, 'S1') AS station_name",
        "'N' AS location_name",
        f"{start_expr} AS session_start",
        f"{start_expr} + make_dt_interval(0, 0, int(id * 45)) AS session_end",
        "double(id) AS charge_duration_min",
        "id * 1.5D AS energy_provided_kwh",
    )

    def collect_rounded(df) -> list[str]:
        return sorted(
            str([*row[:3], *(round(value, 9) for value in row[3:])])
            for row in df.collect()
        )

    assert collect_rounded(panel.busy_hours(sessions_df, 90)) == collect_rounded(
        panel.busy_hours(sessions_df)
    )


def test_feature_tables_shuffle_sessions_into_bounded_partitions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        panel, "SESSIONS_PER_TASK", tables.load_log(spark, data_dir).count() / 6.5
    )
    assert tables.load_network(spark, data_dir).busy_hours.rdd.getNumPartitions() == 7


def test_series_features_shuffle_sessions_before_exploding_to_hours(
    spark, data_dir, capsys, monkeypatch
):
    monkeypatch.setattr(
        panel, "SESSIONS_PER_TASK", tables.load_log(spark, data_dir).count() / 6.5
    )
    features.rolling_energy(spark, data_dir).explain()
    assert re.search(
        r"hashpartitioning\(station_name#\d+, location_name#\d+, day#\d+, 7\)",
        capsys.readouterr().out,
    )
