"""Cross-validation and learning curves in a single pass.

Spark's `CrossValidator` works with the estimator too, but it reads the table for each fold and
scores each model separately. For squared error, the moments of each fold are enough to train and
score every candidate.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from slopefit.errors import InvalidParams, NoTrainingRowsError
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.operators.examples import Batching, Examples, ColumnRoles
from slopefit.operators.moments import Moments
from slopefit.operators.training_data import can_reduce, moments_by_part

_COLUMN_PARAMS = ("featuresCol", "labelCol", "weightCol")

# Learning curves split the rows into 40 random slices: up to 32 for training and 8 for testing.
_CURVE_SLICES = 40
_TRAINING_SLICES = (1, 2, 4, 8, 16, 32)


class CrossValidationResult(NamedTuple):
    """Holds `rmse[candidate, fold]`, the best candidate's index and its model refit on all rows."""

    rmse: np.ndarray
    best_index: int
    best_model: GradientDescentRegressionModel


class CurvePoint(NamedTuple):
    """Train and test RMSE of a model fitted on a fraction (about `share`) of the training set."""

    share: float
    n_train: int
    n_test: int
    train_rmse: float
    test_rmse: float


def _moments_by_fold(
    estimator: GradientDescentRegression,
    df: DataFrame,
    key: str,
    num_folds: int,
    hash_key: bool,
) -> dict[int, Moments]:
    columns = map(estimator.settings().get, _COLUMN_PARAMS)
    roles = ColumnRoles(*columns, key=key, hash_key=hash_key, seed=estimator.getSeed())
    examples = Examples.of(df, roles)
    batching = Batching(num_folds, num_folds)
    if not can_reduce(examples, batching):
        raise InvalidParams(
            "these rows are sparse or too wide to be reduced to moments"
        )
    return moments_by_part(examples, batching)


def cross_validate_grid(
    estimator: GradientDescentRegression,
    param_grid: Sequence[dict],
    df: DataFrame,
    fold_col: str,
    num_folds: int = 5,
) -> CrossValidationResult:
    """Score each parameter map on each held-out fold, and refit the best on all rows.

    A row's fold is the integer column `fold_col` modulo `num_folds`. Ties in mean RMSE go to the
    first candidate. Held-out rows are excluded from both fitting and feature scaling.
    """
    if num_folds < 2:
        raise InvalidParams(f"cross-validation needs at least 2 folds, got {num_folds}")
    if any(
        param.name in _COLUMN_PARAMS for overrides in param_grid for param in overrides
    ):
        raise InvalidParams(
            "candidates share one pass, so the grid can't vary their columns"
        )
    moments = _moments_by_fold(estimator, df, fold_col, num_folds, hash_key=False)
    if empty_folds := sorted(set(range(num_folds)) - moments.keys()):
        raise NoTrainingRowsError(f"folds {empty_folds} are empty")

    candidates = [estimator.copy(overrides) for overrides in param_grid]
    rmse = np.empty((len(candidates), num_folds))
    for fold in range(num_folds):
        train = Moments.merge(
            [moments[other] for other in range(num_folds) if other != fold]
        )
        for index, candidate in enumerate(candidates):
            rmse[index, fold] = moments[fold].rmse(
                np.array(candidate.fitMoments(train).terms)
            )
    best_index = int(np.argmin(rmse.mean(axis=1)))
    all_moments = Moments.merge([moments[fold] for fold in range(num_folds)])
    return CrossValidationResult(
        rmse, best_index, candidates[best_index].fitMoments(all_moments)
    )


def compute_learning_curve(
    estimator: GradientDescentRegression, df: DataFrame, id_col: str
) -> list[CurvePoint]:
    """Hold out a random 20% of the ids, and fit on subsets of the rest that double in size."""
    slice_moments = _moments_by_fold(
        estimator, df, id_col, _CURVE_SLICES, hash_key=True
    )
    max_train_slices = max(_TRAINING_SLICES)

    def merge_slices(start: int, stop: int) -> Moments | None:
        non_empty = [
            slice_moments[index]
            for index in range(start, stop)
            if index in slice_moments
        ]
        return Moments.merge(non_empty) if non_empty else None

    test = merge_slices(max_train_slices, _CURVE_SLICES)
    if not test or not merge_slices(0, max_train_slices):
        raise NoTrainingRowsError("both training rows and test rows are needed")
    curve = []
    for size in _TRAINING_SLICES:
        if train := merge_slices(0, size):
            terms = np.array(estimator.fitMoments(train).terms)
            errors = train.rmse(terms), test.rmse(terms)
            curve.append(
                CurvePoint(size / max_train_slices, int(train.n), int(test.n), *errors)
            )
    return curve
