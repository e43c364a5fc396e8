"""Test evaluation, retraining, imputation and feature selection against brute-force references."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from slopefit import GradientDescentRegressionModel, StoredTable, plans
from slopefit.errors import (
    NoTrainingRowsError,
    NoUniqueSolutionError,
    NoUsableModelError,
)
from slopefit.sources.tables import read_table
from tests.brute_force import (
    COLUMNS,
    FEATURES,
    all_finite,
    least_squares,
    matrix,
    residuals,
    rmse,
    standardized,
    filter_usable,
    usable_observations,
    wide_matrix,
    with_intercept_column,
)
from tests.compare import assert_same_rows
from tests.tables import (
    at,
    make_noisy_matrix,
    make_observations,
    make_outcome,
    read_rows,
    make_request,
    make_saved_model,
    wide_samples,
)


def test_train_and_evaluate(spark, data_dir):
    timestamped_rows = [
        row for row in usable_observations(data_dir) if row["observed_at"]
    ]
    training = matrix(
        [row for row in timestamped_rows if row["observed_at"] < at(weeks=6)]
    )
    test = matrix(
        [row for row in timestamped_rows if row["observed_at"] >= at(weeks=6)]
    )
    terms = least_squares(*training)

    def compute_metrics(features: np.ndarray, labels: np.ndarray) -> tuple:
        mse = rmse(features, labels, terms) ** 2
        mae = np.abs(residuals(features, labels, terms)).mean()
        return len(labels), mse, mse**0.5, mae, 1 - mse / labels.var()

    n, mse, *_ = compute_metrics(*training)
    gram_inverse = np.linalg.inv(
        with_intercept_column(training[0]).T @ with_intercept_column(training[0])
    )
    expected = [
        (
            "train",
            *compute_metrics(*training),
            *np.sqrt(np.diag(gram_inverse) * mse * n / (n - 4)),
        ),
        ("test", *compute_metrics(*test), *[None] * 4),
    ]
    assert_same_rows(plans.train_and_evaluate(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("train", "test", "error"),
    [(4, 1, NoUniqueSolutionError), (9, 0, NoTrainingRowsError)],
)
def test_evaluation_requires_five_training_rows_and_one_test_row(
    spark, make_data, train, test, error
):
    rows = make_observations(*make_noisy_matrix(train)) + make_observations(
        *make_noisy_matrix(test), observed_at=at(weeks=7)
    )
    with pytest.raises(error):
        plans.train_and_evaluate(spark, make_data(observations=rows))


@pytest.mark.parametrize("weeks", [3, 6])
def test_train_from_feedback(spark, data_dir, tmp_path, weeks):
    cutoff = at(weeks=weeks)
    outcomes = [
        row for row in read_rows(data_dir, "outcomes") if row["reported_at"] < cutoff
    ]
    outcomes.sort(key=lambda row: (row["reported_at"], row["outcome_id"]))
    labels = {row["request_id"]: row["label"] for row in outcomes}
    requests = read_rows(data_dir, "score_requests")
    eligible_requests = {
        row["request_id"]: row for row in requests if row["requested_at"] < cutoff
    }
    labelled = [
        row | {"label": labels[key]}
        for key, row in eligible_requests.items()
        if key in labels
    ]
    training_rows = filter_usable(labelled)
    terms = least_squares(*matrix(training_rows))

    actual = plans.train_from_feedback(
        spark, data_dir, cutoff.isoformat(), str(tmp_path)
    )
    counts = (
        len(training_rows),
        len(labelled) - len(training_rows),
        len(eligible_requests) - len(labelled),
    )
    assert_same_rows(actual, [(*terms, *counts)])
    assert GradientDescentRegressionModel.load(f"{tmp_path}/model").terms == approx(
        terms
    )
    stored_df = StoredTable(spark, f"{tmp_path}/training").read()
    assert_same_rows(
        stored_df,
        [(row["request_id"], *map(row.get, COLUMNS)) for row in training_rows],
    )


def test_train_from_feedback_saves_no_model_without_unique_solution(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        score_requests=[make_request(key) for key in range(9)],
        outcomes=[make_outcome(key, key, at(days=1), 1.0) for key in range(9)],
    )
    with pytest.raises(NoUniqueSolutionError):
        plans.train_from_feedback(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out" / "model").exists()


def test_impute_train_and_score(spark, data_dir, tmp_path):
    def to_masked_features(rows: list[dict]) -> np.ndarray:
        return np.ma.masked_invalid(
            np.array([list(map(row.get, FEATURES)) for row in rows], float)
        )

    training = [
        row for row in read_rows(data_dir, "observations") if all_finite([row["label"]])
    ]
    means = to_masked_features(training).mean(axis=0)
    terms = least_squares(
        to_masked_features(training).filled(means), [row["label"] for row in training]
    )
    requests_by_id = {
        row["request_id"]: row for row in read_rows(data_dir, "score_requests")
    }
    raw = to_masked_features(list(requests_by_id.values()))
    imputed = raw.filled(means)
    expected = list(
        zip(
            requests_by_id,
            raw.mask.sum(axis=1),
            *imputed.T,
            with_intercept_column(imputed) @ terms,
        )
    )
    actual = plans.impute_train_and_score(spark, data_dir, f"{tmp_path}/chain")
    assert_same_rows(actual, expected)
    requests_df = read_table(spark, data_dir, "score_requests").distinct()
    rescored_df = PipelineModel.load(f"{tmp_path}/chain").transform(requests_df)
    assert_same_rows(rescored_df.select(actual.columns), expected)


@pytest.mark.parametrize(
    ("value", "error"), [(np.inf, NoTrainingRowsError), (0.1, NoUniqueSolutionError)]
)
def test_imputation_rejects_all_invalid_or_constant_feature(
    spark, make_data, value, error
):
    features, labels = make_noisy_matrix(40)
    features[:, 1] = np.where(np.arange(40) % 4, value, np.nan)
    data_dir = make_data(
        observations=make_observations(features, labels), score_requests=[]
    )
    with pytest.raises(error):
        plans.impute_train_and_score(spark, data_dir)


def test_select_features_and_train(spark, data_dir, tmp_path):
    features, labels, _ = wide_matrix(data_dir)
    scaled = standardized(features)
    selected = []
    expected = []

    def mse(indices: list[int]) -> float:
        return (
            rmse(scaled[:, indices], labels, least_squares(scaled[:, indices], labels))
            ** 2
        )

    while (
        max(gains := [mse(selected) - mse([*selected, i]) for i in range(32)])
        > 0.001 * labels.var()
    ):
        selected.append(
            next(i for i in range(32) if gains[i] >= max(gains) - 1e-9 * labels.var())
        )
        expected.append(
            (
                len(selected),
                selected[-1],
                mse(selected),
                1 - mse(selected) / labels.var(),
            )
        )
    actual = plans.select_features_and_train(
        spark, data_dir, output_dir=f"{tmp_path}/model"
    )
    assert_same_rows(actual, expected)
    model = GradientDescentRegressionModel.load(f"{tmp_path}/model")
    assert model.getSelectedFeatures() == selected
    assert rmse(features, labels, model.terms) ** 2 == approx(mse(selected))


@pytest.mark.parametrize(("slope", "chosen"), [(1.0, [3]), (0.0, [])])
def test_selection_skips_constant_and_collinear_features(
    spark, make_data, slope, chosen
):
    features = np.random.default_rng(0).integers(0, 64, (60, 32)).astype(float)
    features[:, 0], features[:, 9] = 1.0, 1024 * features[:, 3]
    data_dir = make_data(
        wide_samples=wide_samples(features, slope * features[:, 9] + 0.1)
    )
    actual = plans.select_features_and_train(spark, data_dir).collect()
    assert [row.feature_index for row in actual] == chosen


def test_shadow_scoring_has_zero_diff_for_equal_models_and_requires_two(
    spark, make_data, tmp_path
):
    models = [make_saved_model(key, [0.1, 0.2, 0.3], 1 / 3, at()) for key in (1, 2)]
    data_dir = make_data(
        saved_models=models, score_requests=[make_request(1), make_request(1)]
    )
    actual = plans.shadow_scoring(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(actual, [(at().date(), 1, 2, 1, 1, 0.0, 0.0, 0.0)], tolerance=0)
    stored_row = StoredTable(spark, f"{tmp_path}/out").read().first()
    assert stored_row.old_prediction == stored_row.new_prediction == approx(0.3 + 1 / 3)
    with pytest.raises(NoUsableModelError):
        plans.shadow_scoring(
            spark, make_data(saved_models=models[:1], score_requests=[])
        )
