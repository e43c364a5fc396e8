"""Test resuming an interrupted training run from a checkpoint."""

from itertools import islice

import pytest
from pytest import approx

from slopefit import GradientDescentRegression, plans
from slopefit.errors import StateMismatchError
from tests.compare import assert_matches_statement
from tests.faults import SimulatedCrash, stopping_after_commit
from tests.tables import make_labelled_df, make_noisy_matrix


@pytest.fixture
def rows(spark):
    return make_labelled_df(spark, *make_noisy_matrix(60)).selectExpr(
        "*", "id % 4 = 0 AS held_out"
    )


def interrupt_fit_after(num_steps: int, rows, **params) -> None:
    with GradientDescentRegression(**params).start(rows) as run:
        list(islice(run, num_steps))


@pytest.mark.parametrize(
    "params",
    [
        {"momentum": 0.6, "numBatches": 3, "tol": 0.05},
        {"optimizer": "adagrad", "validationIndicatorCol": "held_out"},
        {"optimizer": "spectral"},
    ],
    ids=["momentum", "adagrad", "spectral"],
)
def test_resumed_run_matches_uninterrupted_run(rows, tmp_path, params):
    uninterrupted = GradientDescentRegression(**params).fit(rows)
    interrupt_fit_after(4, rows, statePath=str(tmp_path), **params)
    resumed = GradientDescentRegression(statePath=str(tmp_path), **params).fit(rows)
    assert resumed.summary.resumedAfter == 4 < resumed.summary.totalIterations
    assert resumed.terms == approx(uninterrupted.terms, abs=1e-12)
    assert resumed.summary.objectiveHistory == approx(
        uninterrupted.summary.objectiveHistory
    )


def test_resume_skips_checkpointed_steps(rows, tmp_path):
    params = {"maxIter": 9, "statePath": str(tmp_path), "stateInterval": 3}
    interrupt_fit_after(7, rows, **params)
    for remaining in ([7, 8, 9], []):
        with GradientDescentRegression(**params).start(rows) as run:
            assert [step.number for step in run] == remaining


def test_ignores_partially_written_checkpoint(rows, tmp_path):
    interrupt_fit_after(2, rows, statePath=str(tmp_path))
    # Simulate a crashed writer that left a temporary file and a truncated checkpoint.
    truncated_json = (tmp_path / "0000000002.json").read_text()[:200]
    (tmp_path / "_draft-0").write_text(truncated_json)
    (tmp_path / "0000000003.json").write_text(truncated_json)
    resumed = GradientDescentRegression(statePath=str(tmp_path)).fit(rows)
    assert resumed.summary.resumedAfter == 2
    assert resumed.terms == approx(
        GradientDescentRegression().fit(rows).terms, abs=1e-12
    )


def test_rejects_checkpoint_with_mismatched_params_or_data(rows, tmp_path):
    interrupt_fit_after(2, rows, statePath=str(tmp_path))
    estimator = GradientDescentRegression(statePath=str(tmp_path))
    with pytest.raises(StateMismatchError, match="stepSize"):
        estimator.fit(rows, {estimator.stepSize: 0.4})
    with pytest.raises(StateMismatchError, match="rows"):
        estimator.fit(rows.withColumn("label", rows.label + 1))


@pytest.mark.parametrize("saved_steps", [5, 11])
def test_resume_training_is_restartable_after_crash(
    spark, awkward_dir, tmp_path, saved_steps
):
    with pytest.raises(SimulatedCrash), stopping_after_commit(saved_steps):
        plans.resume_training(spark, awkward_dir, output_dir=str(tmp_path))
    for _ in range(2):
        actual = plans.resume_training(spark, awkward_dir, output_dir=str(tmp_path))
        assert_matches_statement(actual, "resume_training", awkward_dir)
