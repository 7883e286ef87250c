"""Reports on the stored test predictions from previous studies."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.columns import PANEL_KEY
from plugcast.operators import evaluation
from plugcast.plans.publishing import publish_gain, publish_task_comparison
from plugcast.queries.tables import PAST_PREDICTIONS
from plugcast.sources.results import ResultFolder
from plugcast.sources.tables import read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five regression metrics for each stored model and task."""
    return evaluation.model_metrics(read_table(spark, data_dir, PAST_PREDICTIONS))


def station_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute error metrics per station, ranked worst first for each model."""
    metrics = evaluation.station_metrics(read_table(spark, data_dir, PAST_PREDICTIONS))
    ResultFolder(spark, output_dir).write_csv(
        "station_metrics", metrics.orderBy(*evaluation.MODEL_KEY, "worst_rank")
    )
    return metrics


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations where each model performs worst."""
    return evaluation.worst_stations(read_table(spark, data_dir, PAST_PREDICTIONS))


def system_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted network-wide totals for each test hour."""
    return evaluation.network_totals(read_table(spark, data_dir, PAST_PREDICTIONS))


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded MAE, RMSE, R-squared and WMAPE for the reported models, in display order."""
    return evaluation.performance_table(regression_metrics(spark, data_dir))


def task_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a summary table of the reported models' accuracy on the demand and energy tasks."""
    return publish_task_comparison(
        regression_metrics(spark, data_dir), ResultFolder(spark, output_dir)
    )


def gain_over_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the improvement of each task's best stored model over the previous-hour baseline."""
    return publish_gain(
        regression_metrics(spark, data_dir), ResultFolder(spark, output_dir)
    )


def improvement_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R-squared of each task's baseline and best model in long format, one row each."""
    return evaluation.r2_long_form(
        evaluation.gain_over_baseline(regression_metrics(spark, data_dir))
    )


def blend_predictions(
    spark: SparkSession,
    data_dir: str,
    squared_weight: float = 1.0,
    wide_weight: float = 1.0,
) -> DataFrame:
    """Compute the weighted mean of the two boosted models' stored demand predictions."""
    weights = {"boosted_squared": squared_weight, "boosted_wide": wide_weight}
    blended = evaluation.blend_stored_predictions(
        read_table(spark, data_dir, PAST_PREDICTIONS), "demand", weights
    )
    return blended.withColumnsRenamed(
        {"boosted_squared": "squared_prediction", "boosted_wide": "wide_prediction"}
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours with more than one stored prediction row for the same model."""
    key_columns = (*evaluation.MODEL_KEY, *PANEL_KEY)
    return evaluation.find_duplicate_keys(
        read_table(spark, data_dir, PAST_PREDICTIONS),
        key_columns,
        ("actual", "predicted"),
    )
