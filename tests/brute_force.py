"""In-memory NumPy reference implementations of the library's computations."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import numpy as np

from tests.tables import read_rows

FEATURES = ("x0", "x1", "x2")
COLUMNS = (*FEATURES, "label")


def all_finite(values: Iterable[float | None]) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def filter_usable(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if all_finite(row[name] for name in COLUMNS)]


def usable_observations(data_dir: str) -> list[dict]:
    return filter_usable(read_rows(data_dir, "observations"))


def matrix(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Convert observations to a feature matrix and a label vector."""
    values = np.array([[row[name] for name in COLUMNS] for row in rows]).reshape(
        -1, len(COLUMNS)
    )
    return values[:, :-1], values[:, -1]


def wide_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and ids of the valid dense samples."""
    rows = [
        row
        for row in read_rows(data_dir, "wide_samples")
        if len(row["features"] or []) == 32
        and all_finite([*row["features"], row["label"]])
    ]
    column_names = ("features", "label", "sample_id")
    return tuple(np.array([row[name] for row in rows]) for name in column_names)


def with_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(with_intercept_column(features), labels)[0]


def has_unique_fit(features: np.ndarray) -> bool:
    return (
        len(features) > 0
        and np.linalg.matrix_rank(with_intercept_column(features)) > features.shape[1]
    )


def residuals(
    features: np.ndarray, labels: np.ndarray, coefs: Iterable[float]
) -> np.ndarray:
    return with_intercept_column(features) @ np.array(coefs) - labels


def rmse(features: np.ndarray, labels: np.ndarray, coefs: Iterable[float]) -> float:
    return math.sqrt(np.mean(residuals(features, labels, coefs) ** 2))


def sample_stddevs(features: np.ndarray) -> np.ndarray:
    """Return each feature's sample standard deviation, or exactly 0 if it is constant."""
    return features.std(axis=0, ddof=1) * (np.ptp(features, axis=0) > 0)


def standardized(features: np.ndarray) -> np.ndarray:
    stddevs = sample_stddevs(features)
    return (features - features.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)


def _to_original_scale(
    features: np.ndarray, labels: np.ndarray, scaled_weights: np.ndarray
) -> np.ndarray:
    stddevs = sample_stddevs(features)
    weights = scaled_weights / np.where(stddevs > 0, stddevs, np.inf)
    return np.append(weights, labels.mean() - features.mean(axis=0) @ weights)


def ridge(features: np.ndarray, labels: np.ndarray, l2: float) -> np.ndarray:
    """Solve ridge regression in closed form, penalizing the standardized weights."""
    scaled = standardized(features)
    n_rows, n_features = features.shape
    weights = np.linalg.solve(
        scaled.T @ scaled + n_rows * l2 * np.eye(n_features), labels @ scaled
    )
    return _to_original_scale(features, labels, weights)


def elastic_net(
    features: np.ndarray, labels: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Fit an elastic net by coordinate descent, penalizing the standardized weights."""
    scaled = standardized(features)
    stddevs = sample_stddevs(features)
    weights = np.zeros(len(stddevs))
    residual = labels - labels.mean()
    for index in np.tile(np.flatnonzero(stddevs), 400):
        column = scaled[:, index]
        residual += column * weights[index]
        covariance = np.mean(column * residual)
        weights[index] = (
            np.sign(covariance)
            * max(abs(covariance) - l1, 0)
            / (np.mean(column**2) + l2)
        )
        residual -= column * weights[index]
    return _to_original_scale(features, labels, weights)


def huber(features: np.ndarray, labels: np.ndarray, threshold: float) -> np.ndarray:
    """Fit a Huber regression by iteratively reweighted least squares."""
    design = with_intercept_column(features)
    coefs = np.zeros(features.shape[1] + 1)
    for _ in range(200):
        weighted = (
            design.T
            * threshold
            / np.maximum(np.abs(design @ coefs - labels), threshold)
        )
        coefs = np.linalg.solve(weighted @ design, weighted @ labels)
    return coefs


def week_start_of(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())
