"""Reports on test predictions in long form: task, model, station-hour, `actual` and `predicted`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    col,
    count,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    nanvl,
    row_number,
    struct,
    when,
)

from plugcast.columns import HOUR, PANEL_KEY, SERIES
from plugcast.functions.cells import is_finite
from plugcast.functions.metrics import round_for_ranking, build_error_metrics
from plugcast.operators.ranking import Order, with_rank

MODEL_KEY = ("task_name", "model_name")
LAST_HOUR_BASELINE = "baseline_lag_1h"

# Display names. Presentation tables list these tasks and models only, in this order.
TASK_LABELS = {"demand": "Demand Forecasting", "energy": "Energy Forecasting"}
MODEL_LABELS = {
    "baseline_lag_1h": "Lag-1h Baseline",
    "baseline_blend": "Recent/Daily/Weekly Baseline",
    "ridge": "Ridge Regression",
    "lasso": "Lasso Regression",
    "boosted_squared": "boosted_squared",
    "boosted_wide": "boosted_wide",
    "boosted_shallow": "boosted_shallow",
    "model_blend": "Model Blend",
}


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """The rows whose actual and predicted values are both finite."""
    return predictions.where(is_finite("actual") & is_finite("predicted"))


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.sum("actual").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"),
    ]


def with_errors(predictions: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add `error`, which is predicted minus actual, and `abs_error`."""
    error = col(predicted) - col(actual)
    return predictions.withColumns({"error": error, "abs_error": F.abs(error)})


def model_metrics(predictions: DataFrame) -> DataFrame:
    """Five error measures per task and model."""
    return (
        filter_finite_predictions(predictions)
        .groupBy(*MODEL_KEY)
        .agg(count("*").alias("row_count"), *build_error_metrics())
    )


def with_model_rank(metrics: DataFrame) -> DataFrame:
    """Rank each task's few models by RMSE, then MAE, then name."""
    best_first = Window.partitionBy("task_name").orderBy(
        round_for_ranking("rmse"), round_for_ranking("mae"), "model_name"
    )
    return metrics.withColumn("model_rank", row_number().over(best_first))


def _aggregate_by_series(predictions: DataFrame) -> DataFrame:
    return (
        filter_finite_predictions(predictions)
        .groupBy(*MODEL_KEY, *SERIES)
        .agg(*_total_aggregates(), *build_error_metrics())
    )


def _worst_first_order() -> Order:
    return [round_for_ranking("rmse").desc(), round_for_ranking("mae").desc(), *SERIES]


def station_metrics(predictions: DataFrame) -> DataFrame:
    """Totals and error measures per series, with `worst_rank` 1 where a model does worst."""
    ranked = with_rank(
        _aggregate_by_series(predictions),
        _worst_first_order(),
        "worst_rank",
        within=MODEL_KEY,
    )
    return ranked.withColumn("worst_rank", col("worst_rank").cast("int"))


def worst_stations(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """The first rows of `station_metrics` for each model. Each task passes on only its own worst few."""
    rank = row_number().over(
        Window.partitionBy(*MODEL_KEY).orderBy(*_worst_first_order())
    )
    return (
        _aggregate_by_series(predictions)
        .withColumn("worst_rank", rank)
        .where(col("worst_rank") <= limit)
    )


def network_totals(predictions: DataFrame) -> DataFrame:
    """Actual and predicted values of all stations together, per task, model and hour."""
    return (
        filter_finite_predictions(predictions)
        .groupBy(*MODEL_KEY, HOUR)
        .agg(*_total_aggregates())
    )


def find_duplicate_keys(
    table: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The keys that occur more than once. Several `versions` of the numeric values mean a conflict."""
    versions = table.groupBy(*key, *(nanvl(name, lit(None)) for name in values)).count()
    return (
        versions.groupBy(*key)
        .agg((F.sum("count") - 1).alias("surplus_rows"), count("*").alias("versions"))
        .where("surplus_rows > 0")
    )


def normalize_weights(weights: Sequence[float]) -> list[float]:
    """Blend weights scaled to a sum of 1."""
    total = sum(weights)
    if not 0 < total < float("inf"):
        raise ValueError("Blend weights need a positive sum")
    return [weight / total for weight in weights]


def blend_stored_predictions(
    predictions: DataFrame, task: str, weights: Mapping[str, float]
) -> DataFrame:
    """Blend the stored predictions of several models wherever all of them have one.

    The result has a column per model, its mean where a key repeats, and the weighted mean floored at 0.
    """
    shares = normalize_weights(list(weights.values()))
    model = col("model_name")
    side_by_side = (
        predictions.where(
            (col("task_name") == task)
            & model.isin(list(weights))
            & is_finite("predicted")
        )
        .groupBy(*PANEL_KEY)
        .agg(
            *(
                avg(when(model == name, col("predicted"))).alias(name)
                for name in weights
            )
        )
        .dropna(subset=list(weights))
    )
    blended = sum(col(name) * share for name, share in zip(weights, shares))
    return side_by_side.withColumn("blended_prediction", greatest(blended, lit(0.0)))


def _filter_reported_models(metrics: DataFrame) -> DataFrame:
    is_listed = col("task_name").isin(list(TASK_LABELS)) & col("model_name").isin(
        list(MODEL_LABELS)
    )
    order = array_position(lit(list(MODEL_LABELS)), col("model_name"))
    return metrics.where(is_listed).withColumn("model_order", order.cast("int"))


def _lookup_label(labels: Mapping[str, str], name: str) -> Column:
    return map_from_arrays(lit(list(labels)), lit(list(labels.values())))[col(name)]


def performance_table(metrics: DataFrame) -> DataFrame:
    """The four headline measures of the listed models, in listing order."""
    return (
        _filter_reported_models(metrics)
        .orderBy("task_name", "model_order")
        .select(*MODEL_KEY, "mae", "rmse", "r2", "wmape_pct")
    )


def task_comparison(metrics: DataFrame) -> DataFrame:
    """The listed models of both tasks with display names and rounded measures."""
    return _filter_reported_models(metrics).select(
        *MODEL_KEY,
        _lookup_label(TASK_LABELS, "task_name").alias("task_label"),
        _lookup_label(MODEL_LABELS, "model_name").alias("model_label"),
        "model_order",
        bround("mae", 3).alias("mae"),
        bround("rmse", 3).alias("rmse"),
        bround(100 * col("r2"), 2).alias("r2_pct"),
        bround("wmape_pct", 2).alias("wmape_pct"),
    )


def gain_over_baseline(
    metrics: DataFrame, baseline: str = LAST_HOUR_BASELINE
) -> DataFrame:
    """How each task's listed model with the highest R² compares with the baseline."""
    scores = struct("model_name", "mae", "rmse", "r2")
    highest_r2_first = struct(
        col("r2").isNull(), -round_for_ranking("r2"), "model_name"
    )
    rivals = (
        _filter_reported_models(metrics)
        .groupBy("task_name")
        .agg(
            min_by(scores, highest_r2_first).alias("best"),
            F.max(when(col("model_name") == baseline, scores)).alias("baseline"),
        )
    )
    return rivals.where("baseline IS NOT NULL").selectExpr(
        "task_name",
        "best.model_name AS best_model",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("mae", "rmse", "r2")
            for side in ("baseline", "best")
        ),
        "100 * (best.r2 - baseline.r2) AS r2_gain_points",
        "try_divide(100 * (best.mae - baseline.mae), baseline.mae) AS mae_change_pct",
        "try_divide(100 * (baseline.rmse - best.rmse), baseline.rmse) AS rmse_reduction_pct",
    )


def round_gain(gain: DataFrame) -> DataFrame:
    """The gain table for display: measures to 3 decimals, percentages to 2."""
    numbers = [name for name, kind in gain.dtypes if kind == "double"]
    return gain.withColumns(
        {
            name: bround(name, 2 if name.endswith(("_pct", "_points")) else 3)
            for name in numbers
        }
    )


def r2_long_form(gain: DataFrame) -> DataFrame:
    """Baseline and best R² as two rows per task, ready for a grouped bar chart."""
    sides = gain.selectExpr("task_name", "baseline_r2 AS baseline", "best_r2 AS best")
    return sides.unpivot("task_name", ["baseline", "best"], "model_role", "r2")
