"""Tests for the results and persisted outputs of training, scoring and promotion jobs."""

import re

import numpy as np
import pytest
from pytest import approx

from slopefit import (
    GradientDescentRegression,
    GradientDescentRegressionModel,
    ModelRegistry,
    StoredTable,
    plans,
)
from slopefit.errors import (
    DivergenceError,
    InvalidInputError,
    NotConvergedError,
    NoTrainingRowsError,
)
from slopefit.plans import inputs
from slopefit.plans.promotion import train_and_promote
from slopefit.plans.scoring import score_table
from slopefit.plans.training import train_lines, train_table
from slopefit.sources.tables import create_dataframe, table_path
from tests.brute_force import (
    COLUMNS,
    FEATURES,
    all_finite,
    least_squares,
    matrix,
    ridge,
    rmse,
    usable_observations,
    wide_matrix,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.faults import SimulatedCrash, stopping_before_commit
from tests.tables import (
    at,
    make_noisy_matrix,
    make_observation,
    make_observations,
    read_rows,
    make_request,
)

CUTOFF = at(days=42)


def split_by_time(data_dir: str) -> tuple[list[dict], list[dict]]:
    timestamped_rows = [
        row for row in usable_observations(data_dir) if row["observed_at"]
    ]
    train_rows = [row for row in timestamped_rows if row["observed_at"] < CUTOFF]
    return train_rows, [row for row in timestamped_rows if row["observed_at"] >= CUTOFF]


def test_train_and_save_model(spark, data_dir):
    features, labels = matrix(usable_observations(data_dir))
    terms = least_squares(features, labels)
    n_total = len(read_rows(data_dir, "observations"))
    expected = (
        *terms,
        rmse(features, labels, terms),
        len(labels),
        n_total - len(labels),
    )
    assert_same_rows(plans.train_and_save_model(spark, data_dir), [expected])


@pytest.fixture
def train(spark, make_data, tmp_path):
    def run(rows: list[dict], **options):
        input_path = table_path(make_data(observations=rows), "observations")
        return train_table(
            spark, input_path, f"{tmp_path}/model", f"{tmp_path}/quarantine", **options
        )

    return run


def test_invalid_rows_are_quarantined_with_reason(spark, train, tmp_path):
    invalid_rows = [
        make_observation(-1, (None, 0.0, 0.0), None),
        make_observation(-2, (0.0, 0.0, 0.0), np.inf),
    ]
    estimator = GradientDescentRegression(maxIter=3, numBatches=2)
    result = train(
        make_observations(*make_noisy_matrix(40)) + invalid_rows, estimator=estimator
    )
    quarantined_df = (
        StoredTable(spark, f"{tmp_path}/quarantine").read().select("obs_id", "reason")
    )
    assert_same_rows(quarantined_df, [(-1, "bad_feature"), (-2, "bad_label")])
    assert (result.n_quarantined, result.model.getNumBatches()) == (2, 2)
    with pytest.raises(FileExistsError):
        train(invalid_rows)


def test_failed_run_saves_no_model_and_can_be_retried(train, tmp_path):
    rows = make_observations(*make_noisy_matrix(40))
    with pytest.raises(
        InvalidInputError, match="'x9' is missing.*'received_at' is timestamp"
    ):
        train(rows, feature_cols=["x9", "received_at"])
    with pytest.raises(NoTrainingRowsError):
        train([make_observation(1, (None, 0.0, 0.0), 1.0)])
    with pytest.raises(DivergenceError):
        train(rows, estimator=GradientDescentRegression(stepSize=5.0))
    with pytest.raises(NotConvergedError):
        train(rows, estimator=GradientDescentRegression.converging(maxIter=2))
    assert not (tmp_path / "model").exists()
    assert train(rows).n_quarantined == 0


def test_train_from_text_lines(spark, data_dir):
    number_pattern = re.compile(r"[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?")
    lines = read_rows(data_dir, "matrix_lines")
    valid_rows = []
    n_skipped = 0
    for line in lines:
        fields = [field.strip(" \t\r") for field in (line["raw_text"] or "").split(",")]
        if fields in ([""], list(COLUMNS)):
            n_skipped += 1
        elif (
            len(fields) == 4
            and all(map(number_pattern.fullmatch, fields))
            and all_finite(map(float, fields))
        ):
            valid_rows.append(dict(zip(COLUMNS, map(float, fields))))
    expected = (
        *least_squares(*matrix(valid_rows)),
        len(valid_rows),
        n_skipped,
        len(lines) - len(valid_rows) - n_skipped,
    )
    assert_same_rows(plans.train_from_text_lines(spark, data_dir), [expected])


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    # The fourth line is deliberately corrupted.
    raw_lines = ["size,price", "1,3", "2,5", "3;7", "", "4e0 , +9.0"]
    rows = [("a.csv", line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    lines_df = create_dataframe(
        spark, rows, "file_name string, line_no bigint, raw_text string"
    )
    result = train_lines(
        lines_df, f"{tmp_path}/model", f"{tmp_path}/bad", "size double, price double"
    )
    assert result.model.terms == approx([2.0, 1.0])
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/bad").read(), [("a.csv", 4, "3;7")]
    )


def test_fit_transform_holdout(spark, data_dir):
    terms = least_squares(*matrix(split_by_time(data_dir)[0]))
    expected = []
    for row in read_rows(data_dir, "observations"):
        if row["observed_at"] and row["observed_at"] >= CUTOFF:
            values = [*map(row.get, FEATURES), 1.0]
            label = row["label"]
            prediction = terms @ values if all_finite(values) else None
            expected.append(
                (row["obs_id"], label if all_finite([label]) else None, prediction)
            )
    assert_same_rows(plans.fit_transform_holdout(spark, data_dir), expected)


def test_scoring_partitions_by_day_overwrites_and_validates_feature_count(
    spark, make_data, tmp_path
):
    def score(model_name: str, coefficients: list[float], requests: list[dict]):
        GradientDescentRegressionModel.of(coefficients, modelId=7).save(
            f"{tmp_path}/{model_name}"
        )
        input_path = table_path(make_data(score_requests=requests), "score_requests")
        return score_table(
            spark, f"{tmp_path}/{model_name}", input_path, f"{tmp_path}/out"
        )

    score(
        "first", [1.0] * 3, [make_request(1), make_request(2, requested_at=at(days=1))]
    )
    partitions = {path.name for path in (tmp_path / "out").rglob("request_day=*")}
    assert partitions == {"request_day=2025-01-06", "request_day=2025-01-07"}
    score("second", [2.0] * 3, [make_request(1)])
    with pytest.raises(InvalidInputError, match="takes 2 features, but got 3"):
        score("narrow", [1.0] * 2, [make_request(1)])
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out").read(), [(1, at().date(), 7, 3.0)]
    )


def test_retrain_and_promote(spark, data_dir, make_data):
    train_rows, test_rows = split_by_time(data_dir)
    released_models = [
        (row["released_at"], row["model_id"], *row["coefficients"], row["intercept"])
        for row in read_rows(data_dir, "saved_models")
        if row["released_at"] and len(row["coefficients"] or []) == 3
    ]
    models = {
        "current": max(model for model in released_models if all_finite(model[2:]))[2:],
        "candidate": least_squares(*matrix(train_rows)),
    }
    rmse_by_role = {
        role: rmse(*matrix(test_rows), terms) for role, terms in models.items()
    }
    expected = [
        (
            role,
            *models[role],
            len(test_rows),
            error,
            error == min(rmse_by_role.values()),
        )
        for role, error in rmse_by_role.items()
    ]
    assert_same_rows(plans.retrain_and_promote(spark, data_dir), expected)
    no_models_dir = make_data(observations=train_rows + test_rows, saved_models=[])
    assert_same_rows(
        plans.retrain_and_promote(spark, no_models_dir), [(*expected[1][:-1], True)]
    )


def test_candidate_is_published_only_if_committed_with_lower_rmse(
    spark, make_data, tmp_path
):
    rows = make_observations(*make_noisy_matrix(50)) + make_observations(
        *make_noisy_matrix(20, 1), observed_at=CUTOFF
    )
    history_df = inputs.usable_observations(spark, make_data(observations=rows))
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.publish(registry.register(GradientDescentRegressionModel.of([0.0] * 3)))

    with pytest.raises(NoTrainingRowsError):
        train_and_promote(
            registry, history_df.filter(~inputs.is_held_out()), inputs.is_held_out()
        )
    with pytest.raises(SimulatedCrash), stopping_before_commit():
        train_and_promote(registry, history_df, inputs.is_held_out())
    assert registry.published_version() == 1

    _, candidate = train_and_promote(
        registry, history_df, inputs.is_held_out()
    ).collect()
    assert candidate.published and registry.load().terms == list(candidate[1:5])
    assert registry.details(2) == {"rmse": candidate.rmse, "n_test": 20}
    assert registry.load(1).terms == [0.0] * 4

    tied_rows = collect_tuples(
        train_and_promote(registry, history_df, inputs.is_held_out())
    )
    assert [(row[0], row[-1]) for row in tied_rows] == [
        ("current", True),
        ("candidate", False),
    ]
    assert registry.published_version() == 2


def test_saved_models_match_reported_results(spark, awkward_dir, tmp_path):
    features, labels, ids = wide_matrix(awkward_dir)

    def load_terms(model_name: str) -> list[float]:
        return GradientDescentRegressionModel.load(f"{tmp_path}/{model_name}").terms

    cv_df = plans.cross_validate(spark, awkward_dir, output_dir=f"{tmp_path}/tuned")
    penalty = 10.0 ** cv_df.filter("is_best").first().log_penalty
    assert load_terms("tuned") == approx(ridge(features, labels, penalty), abs=1e-8)

    early_stopping_df = plans.early_stopping_fit(
        spark, awkward_dir, 0.6, f"{tmp_path}/stopped"
    )
    best_row = early_stopping_df.filter("is_best").first()
    validation_set = features[ids % 5 == 0], labels[ids % 5 == 0]
    assert best_row.step < early_stopping_df.count() - 1
    assert rmse(*validation_set, load_terms("stopped")) ** 2 == approx(
        best_row.validation_mse
    )

    loss_curves_df = plans.momentum_fit(spark, awkward_dir, output_dir=str(tmp_path))
    for final_row in loss_curves_df.filter("step = 30").collect():
        assert rmse(features, labels, load_terms(final_row.method)) ** 2 / 2 == approx(
            final_row.loss
        )

    warm_start_df = plans.warm_start_fit(
        spark, awkward_dir, output_dir=f"{tmp_path}/continued"
    )
    assert load_terms("continued") == list(warm_start_df.first()[2:6])
