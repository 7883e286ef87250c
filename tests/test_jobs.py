"""End-to-end tests that run the CLI jobs on synthetic sessions with daily seasonality."""

import json

import numpy as np
import pyarrow.csv
import pytest

from plugcast import cli
from plugcast.columns import delivered_name
from plugcast.sources.results import ResultFolder
from tests.comparing import run_sql
from tests.samples import make_commuter_sessions, make_log_table, read_published

LOG = make_log_table([*make_commuter_sessions(), {"session_date": "never"}])
TABLES = {"charging_sessions": LOG}


def run_job(job: str, input_path, output_dir, *options) -> None:
    cli.main(
        [
            job,
            "--input",
            str(input_path),
            "--output",
            str(output_dir),
            *map(str, options),
        ]
    )


@pytest.fixture(scope="module")
def csv_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "sessions.csv"
    pyarrow.csv.write_csv(
        LOG.rename_columns(
            [name.replace("_", " ").title() for name in LOG.column_names]
        ),
        path,
    )
    return path


@pytest.fixture(scope="module")
def trained(spark, csv_file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    ResultFolder(spark, output_dir).write_csv("station_hour_forecast", spark.range(3))
    run_job(
        "train", csv_file, output_dir, "--format", "csv", "--horizon", 30, "--folds", 2
    )
    return output_dir


@pytest.fixture(scope="module")
def analyzed(spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("analyzed")
    records = LOG.rename_columns(
        list(map(delivered_name, LOG.column_names))
    ).to_pylist()
    (work_dir / "records.json").write_text("\n".join(map(json.dumps, records)))
    run_job(
        "analyze", work_dir / "records.json", work_dir / "out", "--format", "json-lines"
    )
    return work_dir / "out"


@pytest.mark.parametrize("task", ["demand", "energy"])
def test_studies_rank_models_against_exact_baselines(analyzed, task):
    comparison = read_published(analyzed, f"{task}_model_comparison").set_index(
        "model_name"
    )
    baselines = (
        run_sql("baseline_backtest", TABLES)
        .to_pandas()
        .query("task_name == @task")
        .set_index("model_name")
    )
    np.testing.assert_allclose(
        comparison.loc[baselines.index, ["mae", "r2"]], baselines[["mae", "r2"]]
    )

    fitted = comparison.drop(index=baselines.index)
    assert (
        len(fitted) == {"demand": 5, "energy": 4}[task]
        and fitted.error_text.isna().all()
    )
    assert (
        fitted.kept.equals(fitted.r2 > baselines.r2.max())
        and fitted.cv_rmse_mean.notna().sum() == 4
    )
    assert comparison.index[comparison.is_winner].tolist() == [fitted.rmse.idxmin()]
    assert fitted.rmse.min() < baselines.rmse["baseline_lag_1h"]

    station_metrics, network_totals = (
        read_published(analyzed, f"{task}_{table}")
        for table in ("station_metrics", "network_totals")
    )
    assert station_metrics.rmse.is_monotonic_decreasing
    assert station_metrics.predicted_total.sum() == pytest.approx(
        network_totals.predicted_total.sum()
    )
    gain = (
        read_published(analyzed, "gain_over_baseline").set_index("task_name").loc[task]
    )
    assert gain.best_r2 == pytest.approx(comparison.r2.max(), abs=1e-3)


def test_analyze_selects_features_and_stacks_demand_predictions_into_energy_model(
    analyzed,
):
    selection = read_published(analyzed, "feature_selection")
    assert (
        selection.selected.sum() == 100 and selection.selected[selection.is_core].all()
    )
    assert "lag_1h_sessions" in selection.feature[:10].tolist()
    expected_features = {
        *selection.feature,
        "station_name",
        "location_name",
        "predicted_session_count_feature",
    }
    assert (
        set(read_published(analyzed, "energy_feature_importance").feature)
        == expected_features
    )
    assert set(read_published(analyzed, "feature_groups").feature) == expected_features
    assert read_published(analyzed, "feature_group_counts").feature_count.sum() == len(
        expected_features
    )
    assert read_published(analyzed, "lag_alignment_audit").status.tolist() == ["ok"]


def test_analyze_reports_usage_and_forecasts_one_week(analyzed):
    summary = read_published(analyzed, "panel_summary").iloc[0]
    panel = run_sql("station_hour_panel", TABLES).to_pandas()
    assert (summary.panel_rows, summary.stations, summary.duplicate_station_hours) == (
        len(panel),
        3,
        0,
    )
    assert read_published(analyzed, "demand_histogram").station_hours.sum() == len(
        panel
    )

    hourly = read_published(analyzed, "station_hour_forecast").predicted_session_count
    assert len(hourly) == 3 * 168 and hourly.min() >= 0
    assert read_published(
        analyzed, "station_daily_forecast"
    ).predicted_sessions.sum() == pytest.approx(hourly.sum())
    assert read_published(
        analyzed, "network_hour_forecast"
    ).predicted_session_count.sum() == pytest.approx(hourly.sum())
    assert read_published(analyzed, "labelled_segment_summary").user_count.sum() == 30
