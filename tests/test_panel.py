"""Tests for the hourly panel, its derived usage tables and temporal splits."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from plugcast.columns import MEASURES
from plugcast.operators import panel, splits
from plugcast.operators.cleaning import clean_sessions
from tests.samples import (
    KEY,
    START,
    make_commuter_sessions,
    make_log,
    make_panel_frame,
    make_session,
    to_pandas,
    to_spark,
)


def build_panel(spark, sessions):
    return panel.station_hour_panel(clean_sessions(make_log(spark, sessions)))


def test_sessions_are_prorated_and_idle_hours_filled(spark):
    day = datetime(2024, 1, 5)
    sessions = [
        {},
        make_session(day.replace(hour=9), 60),
        make_session(day.replace(hour=13, minute=45), 15, energy=0),
    ]
    panel_pdf = to_pandas(build_panel(spark, sessions), "hour_ts")
    assert panel_pdf.hour_ts.dt.hour.tolist() == [8, 9, 10, 11, 12, 13]
    assert panel_pdf.history_hours.tolist() == [0, 1, 2, 3, 4, 5]
    expected = [
        (1, 1, 6, 30, 90, 0.5),
        (2, 1, 18, 120, 67.5, 2),
        (1, 0, 3, 15, 90, 0.25),
        (0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0),
        (1, 1, 0, 15, 11.25, 0.25),
    ]
    np.testing.assert_allclose(panel_pdf[list(MEASURES)], expected)


@pytest.mark.parametrize(
    "day", [datetime(2024, 3, 10), datetime(2024, 11, 3), datetime(1969, 12, 31)]
)
def test_every_day_has_24_hours(spark, day):
    panel_pdf = to_pandas(build_panel(spark, [make_session(day, 1440)]), "hour_ts")
    assert panel_pdf.hour_ts.dt.hour.tolist() == list(range(24))
    assert set(panel_pdf.occupied_minutes) == {60}


def test_panel_totals_reconcile_with_sessions(spark):
    sessions_df = clean_sessions(make_log(spark, make_commuter_sessions()))
    panel_pdf = to_pandas(panel.station_hour_panel(sessions_df))
    sessions_pdf = to_pandas(sessions_df)
    assert panel_pdf.total_energy_kwh.sum() == pytest.approx(
        sessions_pdf.energy_provided_kwh.sum()
    )
    assert panel_pdf.occupied_minutes.sum() == pytest.approx(
        sessions_pdf.actual_connected_duration_min.sum()
    )
    assert panel_pdf.session_starts.sum() == len(sessions_pdf)
    assert not panel_pdf.duplicated(KEY).any()


def test_duplicate_station_hour_raises(spark):
    busy_hours_df = panel.busy_hours(clean_sessions(make_log(spark, [{}])))
    with pytest.raises(Exception, match="A station-hour occurs twice"):
        panel.fill_idle_hours(busy_hours_df.union(busy_hours_df)).count()


@pytest.mark.parametrize(
    ("hours", "warm_up", "cutoff_hour"),
    [(178, 168, 176), (169, 168, 168), (168, 24, 139), (26, 24, 25), (24, 24, None)],
)
def test_split_is_based_on_longest_series(spark, hours, warm_up, cutoff_hour):
    panel_df = to_spark(
        spark,
        make_panel_frame({("A", "N"): (0, [1] * hours), ("B", "N"): (500, [1] * 20)}),
    )
    cutoff = cutoff_hour and START + timedelta(hours=cutoff_hour)
    assert splits.plan_temporal_split(panel_df) == splits.TemporalSplit(warm_up, cutoff)


def test_summary_handles_empty_split(spark):
    panel_df = to_spark(spark, make_panel_frame({("A", "N"): (0, [1])}))
    summary = splits.summarize_split(
        splits.plan_temporal_split(panel_df).label(panel_df)
    ).collect()
    assert [tuple(row)[1:] for row in summary] == [
        (0, 0, 0, None, None, None, None)
    ] * 3


def test_fold_predicates_match_fold_assignments(spark):
    panel_df = to_spark(
        spark,
        make_panel_frame({(name, "N"): (0, [1] * 50) for name in ("a", "B", "é", "Z")}),
    )
    splitter = splits.ExpandingFolds(panel_df, fold_cap=5)
    assignments = to_pandas(splitter.assignments(), "row_position")
    assert assignments.station_name[:4].tolist() == ["B", "Z", "a", "é"]
    assert assignments.validation_fold.tolist() == [0] * 68 + [1] * 66 + [2] * 66
    for fold in splitter.folds():
        flags_df = (
            splitter.assignments()
            .select("validation_fold", fold.is_train, fold.is_valid)
            .distinct()
        )
        assert set(flags_df.collect()) == {
            (block, block < fold.number, block == fold.number) for block in range(3)
        }


def test_folds_require_minimum_train_rows(spark):
    with pytest.raises(ValueError, match="at least 3 train rows"):
        splits.ExpandingFolds(
            to_spark(spark, make_panel_frame({("A", "N"): (0, [1, 1])})), fold_cap=5
        ).folds()
