"""Queries that fit, compare, explain and apply one-hour-ahead models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plugcast.columns import (
    DEMAND,
    ENERGY,
    FORECAST_HOUR,
    PANEL_KEY,
    PREDICTED_DEMAND,
    SERIES,
)
from plugcast.features.catalog import CORE_FEATURES, pick
from plugcast.features.examples import FeatureDataset
from plugcast.forecasting.recursive import next_hour_features
from plugcast.models import baselines, importance, presets, selection, terms
from plugcast.models.answering import answer_requests
from plugcast.models.comparison import CV_METRICS, Contest, Problem, cross_validate
from plugcast.models.fitted import Learner, Model, clip_prediction, predict
from plugcast.models.preparation import TrainingSet, compute_prediction_cap
from plugcast.models.store import load_model, save_model
from plugcast.operators import evaluation
from plugcast.plans.production import compare_production_models
from plugcast.plans.studies import PREDICTED_DEMAND_FEATURE, with_predicted_demand
from plugcast.queries.tables import SCORING_REQUESTS, load_network, load_terms
from plugcast.runtime import create_small_dataframe
from plugcast.sources.results import ResultFolder
from plugcast.sources.tables import read_table


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period demand and energy using the values from one hour, one day and one week earlier."""
    network = load_network(spark, data_dir)
    return baselines.naive_baselines(network.panel, network.split)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the naive baselines and rank them within each task."""
    network = load_network(spark, data_dir)
    predictions = baselines.baseline_predictions(network.panel, network.split)
    return evaluation.with_model_rank(evaluation.model_metrics(predictions))


def _predict_test_rows(
    test: FeatureDataset, model: Model, *extra_columns: str
) -> DataFrame:
    prediction_col = f"predicted_{model.target}"
    return predict(test, {prediction_col: model}).rows.select(
        *PANEL_KEY,
        model.target,
        *extra_columns,
        clip_prediction(prediction_col).alias(prediction_col),
    )


def _fit_demand(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    data = load_network(spark, data_dir).core_data
    return _predict_test_rows(
        data.test, learner.fit(TrainingSet(data.train, data.audit.kept, DEMAND))
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression to hourly demand and return its test predictions."""
    return _fit_demand(spark, data_dir, presets.RIDGE)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso regression to hourly demand and return its test predictions and final training objective."""
    data = load_network(spark, data_dir).core_data
    model, objective = presets.DEMAND_LASSO.solve(
        TrainingSet(data.train, data.audit.kept, DEMAND)
    )
    return _predict_test_rows(data.test, model).withColumn(
        "train_objective", lit(objective)
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees to hourly demand with squared loss and return their test predictions."""
    return _fit_demand(spark, data_dir, presets.BOOSTED_SQUARED)


def fit_poisson_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with Poisson loss, which suits sparse counts, and return their test predictions."""
    return _fit_demand(spark, data_dir, presets.BOOSTED_POISSON)


def fit_energy_from_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an hourly energy model that uses predicted demand as a feature and return its test predictions."""
    data = load_network(spark, data_dir).study_data
    demand_model = presets.BOOSTED_SQUARED.fit(
        TrainingSet(data.train, data.audit.kept, DEMAND)
    )
    train, test = (
        with_predicted_demand(dataset, demand_model)
        for dataset in (data.train, data.test)
    )
    energy_model = presets.BOOSTED_SQUARED.fit(
        TrainingSet(train, [*data.audit.kept, PREDICTED_DEMAND_FEATURE], ENERGY)
    )
    return _predict_test_rows(test, energy_model, PREDICTED_DEMAND_FEATURE)


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge model on expanding-window folds, refitting all preprocessing in each fold."""
    data = load_network(spark, data_dir).core_data
    comparison_config = Contest(
        {"ridge": presets.RIDGE}, presets.DEMAND_MODEL_SELECTION.fold_cap
    )
    rows = []
    for fold, result in enumerate(
        cross_validate(
            comparison_config, Problem(data.train, data.test, data.audit.kept, DEMAND)
        ),
        1,
    ):
        if error := result.attempts["ridge"].error:
            raise RuntimeError(f"Fold {fold} could not be fitted: {error}")
        rows.append(
            (
                fold,
                result.train_rows,
                result.test_rows,
                *(result.metrics["ridge"][name] for name in CV_METRICS),
            )
        )
    return create_small_dataframe(
        spark,
        rows,
        "fold int, train_rows long, valid_rows long, mae double, rmse double, r2 double",
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate three demand models, test them against the previous-week baseline, and flag the best model."""
    comparison = compare_production_models(
        load_network(spark, data_dir).core_data, ResultFolder(spark, output_dir)
    )
    return comparison.table.select(
        "model_name",
        "train_rows",
        "test_rows",
        "cv_r2_mean",
        *CV_METRICS,
        "model_rank",
        "is_winner",
        "error_text",
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the importance of the audited study features and select up to 100 for the demand models."""
    data = load_network(spark, data_dir).study_data
    selection_df = selection.select_features(data.train, data.audit.kept).table
    ResultFolder(spark, output_dir).write_csv("feature_selection", selection_df)
    return selection_df.drop("family")


def model_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each station's next hour with the ridge model, before and after saving and reloading it."""
    network = load_network(spark, data_dir)
    training_set = TrainingSet(
        network.core_data.train, network.core_data.audit.kept, DEMAND
    )
    fitted_model = presets.RIDGE.fit(training_set)
    path = ResultFolder(spark, output_dir).path_of("demand_model")
    metadata = {
        "model": "ridge",
        "train_rows": training_set.row_counts[-1],
        "cutoff": network.split.cutoff,
    }
    save_model(spark, fitted_model, path, metadata)
    loaded_model = load_model(spark, path)

    next_hour_dataset = FeatureDataset.assemble(
        next_hour_features(network.panel, pick(CORE_FEATURES, loaded_model.features)),
        loaded_model.features,
    )
    models = {"predicted_before": fitted_model, "predicted_after": loaded_model}
    return predict(next_hour_dataset, models).rows.select(
        *SERIES,
        FORECAST_HOUR,
        *(clip_prediction(name).alias(name) for name in models),
        lit(loaded_model.target).alias("target_name"),
        lit(len(loaded_model.features)).alias("numeric_feature_count"),
    )


def score_test_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test period with the saved linear model, adding error columns and a capped prediction."""
    model_terms = load_terms(spark, data_dir)
    network = load_network(spark, data_dir)
    features = pick(
        CORE_FEATURES,
        (term.feature for term in model_terms if term.feature in CORE_FEATURES),
    )
    cap = compute_prediction_cap(network.panel.where(network.split.is_train), DEMAND)
    test = network.feature_table(features).where(network.split.is_test)
    scored = test.select(
        *PANEL_KEY,
        DEMAND,
        clip_prediction(terms.weighted_sum(model_terms, features)).alias(
            PREDICTED_DEMAND
        ),
    )
    scored_with_errors = evaluation.with_errors(scored, DEMAND, PREDICTED_DEMAND)
    predictions = scored_with_errors.withColumn(
        "capped_prediction", clip_prediction(PREDICTED_DEMAND, cap)
    )
    return ResultFolder(spark, output_dir).write_parquet(
        "scored_test_rows", predictions
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the increase in the saved linear model's test error when each feature is permuted."""
    model = terms.terms_to_model(load_terms(spark, data_dir), CORE_FEATURES)
    network = load_network(spark, data_dir)
    test = (
        network.examples(pick(CORE_FEATURES, model.features))
        .where(network.split.is_test)
        .checkpointed()
    )
    importance_df = importance.importance_table(
        spark, importance.permutation_importance(model, test)
    )
    ResultFolder(spark, output_dir).write_csv("feature_importance", importance_df)
    return importance_df


def top_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 15
) -> DataFrame:
    """Return the saved linear model's top features by permutation importance."""
    importance_df = permutation_importance(spark, data_dir, output_dir)
    return importance_df.where(col("feature_rank") <= limit).select(
        "feature_rank", "feature", "importance_mean"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per scoring request, with the saved model's prediction or a rejection reason."""
    model_terms = load_terms(spark, data_dir)
    return answer_requests(
        read_table(spark, data_dir, SCORING_REQUESTS), model_terms
    ).distinct()
