"""Single-machine reference implementations of the distributed algorithms."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pandas as pd

from plugcast.features import kinds
from tests.samples import SERIES


def design_matrix(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Build the intercept, imputed and standardized features, and one-hot columns, all fitted on `train_pdf`."""
    medians = train_pdf[list(features)].median().dropna()
    imputed_pdf = train_pdf[medians.index].fillna(medians)
    stds = imputed_pdf.std(ddof=0).mask(lambda std: std < 1e-12, 1)
    columns = [
        np.ones(len(pdf)),
        (pdf[medians.index].fillna(medians) - imputed_pdf.mean()) / stds,
    ]
    for key in SERIES:
        counts = train_pdf[key].value_counts()
        columns += [pdf[key] == name for name in counts.index[counts >= 3]] + [
            pdf[key].isin(counts.index[counts < 3])
        ]
    return np.column_stack(columns).astype(float)


def ridge_predictions(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features: Sequence[str], penalty: float
) -> np.ndarray:
    x = design_matrix(train_pdf, train_pdf, features)
    penalty_matrix = np.diag([0] + [penalty] * (x.shape[1] - 1))
    return design_matrix(train_pdf, pdf, features) @ np.linalg.solve(
        x.T @ x + penalty_matrix, x.T @ train_pdf.session_count
    )


def solve_lasso(
    train_pdf: pd.DataFrame, features: Sequence[str], penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a lasso model by cyclic coordinate descent and return its coefficients and objective value."""
    x = design_matrix(train_pdf, train_pdf, features)
    y = train_pdf.session_count.to_numpy()
    gram = x.T @ x / len(x)
    xty = x.T @ y / len(x)
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        for column in np.flatnonzero(np.diag(gram) > 1e-20):
            rho = (
                xty[column]
                - gram[column] @ weights
                + gram[column, column] * weights[column]
            )
            weights[column] = (
                np.sign(rho)
                * max(abs(rho) - (penalty if column else 0), 0)
                / gram[column, column]
            )
    return (
        weights,
        np.mean((x @ weights - y) ** 2) / 2 + penalty * np.abs(weights[1:]).sum(),
    )


_SLOT_FUNCTIONS = {
    kinds.ANY_HOUR: lambda ts: ts.hour * 0,
    kinds.HOUR_OF_DAY: lambda ts: ts.hour,
    kinds.HOUR_OF_WEEK: lambda ts: ts.hour + 100 * ts.dayofweek,
    kinds.HOUR_OF_DAY_TYPE: lambda ts: ts.hour + 100 * (ts.dayofweek >= 5),
    kinds.HOUR_IN_MONTH: lambda ts: ts.hour + 100 * ts.month,
}


_STATISTICS = {
    "mean": np.mean,
    "std": partial(np.std, ddof=1),
    "min": np.min,
    "max": np.max,
    "sum": np.sum,
}


def next_feature_value(feature, inputs: dict, hour: pd.Timestamp) -> float:
    """Compute one feature for `hour`. `inputs` holds that hour's calendar values and the series and network history."""
    if isinstance(feature, kinds.Calendar):
        return inputs[feature]
    if isinstance(feature, kinds.Formula | kinds.MeanOfNonNull):
        operands = [
            next_feature_value(operand, inputs, hour) for operand in feature.operands
        ]
        return (
            feature.compute(*operands)
            if isinstance(feature, kinds.Formula)
            else pd.Series(operands).mean()
        )
    history = inputs[feature.measure].astype(float)
    if isinstance(feature, kinds.Lag):
        return history[-feature.hours] if len(history) >= feature.hours else np.nan
    if isinstance(feature, kinds.Rolling):
        has_min_periods = len(history) >= feature.min_hours_ahead
        return (
            _STATISTICS[feature.statistic](history[-feature.hours :])
            if has_min_periods
            else np.nan
        )
    if isinstance(feature, kinds.ExponentialMean):
        alpha = 2 / (feature.span + 1)
        return (
            reduce(lambda acc, x: acc + alpha * (x - acc), history.tolist())
            if len(history) > 1
            else np.nan
        )
    slot_values = history[
        _SLOT_FUNCTIONS[feature.slots](pd.DatetimeIndex(inputs["hour_ts"]))
        == _SLOT_FUNCTIONS[feature.slots](hour)
    ]
    return (
        slot_values.mean()
        if len(slot_values) > (feature.slots == kinds.ANY_HOUR)
        else np.nan
    )


def next_hour_table(
    history_pdf: pd.DataFrame, features: kinds.FeatureSet, calendar_at: Callable
) -> pd.DataFrame:
    hour = history_pdf.hour_ts.max() + timedelta(hours=1)
    network_pdf = (
        history_pdf.groupby("hour_ts")[["session_count", "total_energy_kwh"]]
        .sum()
        .add_prefix("global_")
    )
    rows = []
    for series_key, series_pdf in history_pdf.sort_values("hour_ts").groupby(SERIES):
        inputs = calendar_at(hour) | {
            name: values.to_numpy()
            for name, values in (*series_pdf.items(), *network_pdf.items())
        }
        rows.append(
            (
                *series_key,
                hour,
                *(
                    next_feature_value(feature, inputs, hour)
                    for feature in features.values()
                ),
            )
        )
    return pd.DataFrame(rows, columns=[*SERIES, "hour_ts", *features])


def stepwise_forecast(
    history_pdf: pd.DataFrame,
    features: kinds.FeatureSet,
    calendar_at: Callable,
    predict: Callable,
    horizon: int,
) -> pd.DataFrame:
    """Forecast recursively, one hour at a time, and return the forecast rows ordered by hour and series."""
    metric_columns = [
        "session_count",
        "total_energy_kwh",
        "occupied_minutes",
        "occupancy_rate_proxy",
    ]
    extended_pdf = history_pdf[[*SERIES, "hour_ts", *metric_columns]]
    for _ in range(horizon):
        features_pdf = next_hour_table(extended_pdf, features, calendar_at)
        predictions_pdf = features_pdf[[*SERIES, "hour_ts"]].assign(
            session_count=np.maximum(predict(features_pdf), 0)
        )
        extended_pdf = pd.concat(
            [extended_pdf, predictions_pdf], ignore_index=True
        ).fillna(0)
    return extended_pdf[len(history_pdf) :].reset_index(drop=True)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from its distances to all other points."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        if sizes[label] > 1:
            intra_dist = distance_sums[label] / (sizes[label] - 1)
            inter_dist = np.delete(distance_sums / sizes, label).min()
            scores[index] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores


def lowest_kmeans_cost(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest sum of squared distances over `n_init` independent, converged k-means++ runs."""
    rng, costs = np.random.default_rng(7), []

    def squared_distances(centers) -> np.ndarray:
        return np.sum((points[:, None] - np.asarray(centers)) ** 2, axis=2)

    for _ in range(n_init):
        centers = [rng.choice(points)]
        while len(centers) < k:
            min_sq_distances = squared_distances(centers).min(axis=1)
            centers.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        labels, previous_labels = squared_distances(centers).argmin(axis=1), None
        while not np.array_equal(labels, previous_labels):
            centers = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
            labels, previous_labels = squared_distances(centers).argmin(axis=1), labels
        costs.append(squared_distances(centers).min(axis=1).sum())
    return min(costs)
