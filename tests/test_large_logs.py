"""Tests for deduplicating large logs with bounded partition sizes."""

import re

import pytest
from pyspark.sql.functions import explode, lit

from plugcast.operators import cleaning
from plugcast.plans.inputs import CleanedLog
from plugcast.queries import features
from tests.samples import make_commuter_sessions, make_log


@pytest.mark.parametrize("repeats", [2, 300])
def test_repartitioning_does_not_change_validation_results(
    spark, capsys, monkeypatch, repeats
):
    edge_cases = [
        {"station_name": None},
        {"station_name": "NA"},
        {"session_date": None},
        {"energy_provided_kwh": "21.0"},
    ]
    rows = [*make_commuter_sessions(days=6), *edge_cases, *[{}] * repeats]
    monkeypatch.setattr(cleaning, "COMPARED_ROWS_PER_TASK", (len(rows) - repeats) // 2)
    repartitioned_df = cleaning.validate_sessions(
        make_log(spark, rows), row_count=len(rows)
    )
    repartitioned_df.explain()
    assert ("Union" in capsys.readouterr().out) == (repeats == 300)
    expected_df = cleaning.validate_sessions(make_log(spark, rows))
    assert sorted(map(str, repartitioned_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize(
    "query",
    [features.ewm_features, features.momentum_ratio_features, features.rolling_demand],
)
def test_scan_stage_does_not_aggregate_or_sort(
    spark, tmp_path, capsys, monkeypatch, query
):
    rows = make_commuter_sessions()
    make_log(spark, rows).write.parquet(str(tmp_path / "charging_sessions.parquet"))
    monkeypatch.setattr(cleaning, "COMPARED_ROWS_PER_TASK", len(rows) / 4.5)
    query(spark, str(tmp_path)).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange ")[2]
    assert re.match(
        r"hashpartitioning\(station_name#\d+, location_name#\d+, session_date#\d+, 5\)",
        scan_stage,
    )
    assert "Aggregate" not in scan_stage and "Sort" not in scan_stage


def test_log_with_extra_columns_is_cleaned_in_bounded_partitions(spark, monkeypatch):
    rows = make_commuter_sessions(days=6)
    log_df = make_log(spark, rows).withColumn(
        "fee.net", explode(lit(["1", "NA", "n/a"]))
    )
    monkeypatch.setattr(cleaning, "COMPARED_ROWS_PER_TASK", 3 * len(rows) / 3.5)
    validated_df = CleanedLog(log_df, ["fee.net"], 3 * len(rows)).judged
    assert validated_df.rdd.getNumPartitions() == 4
    assert sorted(map(str, validated_df.collect())) == sorted(
        map(str, CleanedLog(log_df, ["fee.net"]).judged.collect())
    )
