"""Tests for how each job handles empty or degenerate input tables."""

import pytest

from slopefit.errors import NoTrainingRowsError, NoUsableModelError
from slopefit.jobs import JOBS
from tests.compare import assert_matches_statement, collect_tuples
from tests.tables import (
    ALL_SCHEMAS,
    at,
    make_observation,
    make_request,
    make_saved_model,
    write_tables,
)

JOBS_REQUIRING_MODEL = {
    "explain_predictions",
    "predict_dense",
    "predict_sparse",
    "saved_model_scoring",
    "shadow_scoring",
    "stream_scoring",
    "warm_start_fit",
}
JOBS_WITH_EMPTY_OUTPUT = {
    "assemble_features",
    "block_gradient",
    "compare_saved_models",
    "error_by_segment",
    "evaluate_late_labels",
    "feature_collinearity",
    "feature_scales",
    "hidden_model_labels",
    "incremental_refit",
    "minibatch_assign",
    "moment_matrix",
    "per_source_fit",
    "prediction_intervals",
    "residual_quantiles",
    "residuals_by_decile",
    "score_with_model_in_force",
    "step_size_limit",
    "stream_label_join",
    "stream_online_descent",
    "stream_source_fits",
    "stream_window_error",
    "upsert_predictions",
    "validate_training_rows",
    "walk_forward_backtest",
    "worst_residuals",
}
JOBS_REQUIRING_ROWS = (
    JOBS.keys() - JOBS_REQUIRING_MODEL - JOBS_WITH_EMPTY_OUTPUT - {"loss_gradient"}
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(ALL_SCHEMAS, [])
    )


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_ROWS))
def test_training_jobs_raise_on_empty_input(spark, empty_dir, name):
    with pytest.raises(NoTrainingRowsError):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_MODEL))
def test_jobs_raise_on_missing_model(spark, empty_dir, name):
    with pytest.raises(NoUsableModelError):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_EMPTY_OUTPUT))
def test_reports_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_loss_gradient_returns_zero_count_and_nulls_on_empty_input(spark, empty_dir):
    assert collect_tuples(JOBS["loss_gradient"](spark, empty_dir)) == [(0, *[None] * 5)]


@pytest.mark.parametrize(
    "name",
    [
        "compare_saved_models",
        "evaluate_recovery",
        "gd_fit_converged",
        "gd_fit_through_origin",
        "line_search_fit",
        "minibatch_gd_fit",
        "prediction_intervals",
        "residuals_by_decile",
        "score_with_model_in_force",
        "warm_start_fit",
    ],
)
def test_single_all_zero_row_predating_model_matches_reference_sql(
    spark, make_data, name
):
    data_dir = make_data(
        observations=[make_observation(3, (0.0, 0.0, 0.0), 0.0)],
        score_requests=[make_request(1)],
        saved_models=[make_saved_model(1, [1.0, 2.0, 3.0], 4.0, at(days=1))],
    )
    assert_matches_statement(JOBS[name](spark, data_dir), name, data_dir)
