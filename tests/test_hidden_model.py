"""Test recovery of the true weights (1.5, 0.3, -0.7) from a synthetic 100,000 x 3 dataset."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from slopefit import (
    FeatureAssembler,
    GradientDescentRegression,
    evaluate,
    random_matrix,
    with_linear_label,
)
from slopefit.errors import DivergenceError
from slopefit.functions.hashing import portable_uniform
from slopefit.operators.gradients import gradient_by_columns
from tests.brute_force import FEATURES

HIDDEN = [1.5, 0.3, -0.7, 0.0]
UNSCALED = {"standardization": False, "tol": 0.0}
both_solvers = pytest.mark.parametrize("solver", ["moments", "scan"])


@pytest.fixture(scope="module")
def exact(spark):
    labelled_df = with_linear_label(random_matrix(spark), FEATURES)
    df = FeatureAssembler(inputCols=FEATURES).transform(labelled_df).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def noisy(exact):
    noise = 0.2 * (portable_uniform(F.col("id"), "noise") - 0.5)
    return exact.withColumn("label", F.col("label") + 2.0 + noise)


def test_random_matrix_matches_known_values(exact):
    assert exact.count() == 100_000
    first_row = exact.filter("id = 0").select(*FEATURES, "label").first()
    assert list(first_row) == approx(
        [0.2570303143, 0.8456474242, 0.7712413673, 0.0993707416]
    )


def test_random_matrix_depends_on_seed_but_not_partitioning(spark):
    rows = random_matrix(spark, 50, width=5, partitions=1).collect()
    assert rows == random_matrix(spark, 50, width=5, partitions=7).collect()
    assert rows != random_matrix(spark, 50, width=5, seed=1).collect()


def test_gradient_at_zero_weights(exact):
    actual = gradient_by_columns(exact, FEATURES, [0, 0, 0]).first()
    assert actual.loss == approx(0.2689522442)
    expected = [-0.4003080889, -0.3014131040, -0.2185451089, -0.5514955581]
    assert [*actual.grad, actual.grad_intercept] == approx(expected)


@both_solvers
def test_five_full_batch_steps(exact, solver):
    model = GradientDescentRegression(maxIter=5, solver=solver, **UNSCALED).fit(exact)
    assert model.terms == approx(
        [0.4035212070, 0.1762484906, -0.0143746882, 0.2813321466]
    )


@both_solvers
def test_ten_mini_batch_steps(exact, solver):
    df = exact.withColumn("batch", F.floor(portable_uniform(F.col("id"), "batch") * 10))
    batch_params = {"numBatches": 10, "idCol": "batch", "batchBy": "modulo"}
    model = GradientDescentRegression(
        maxIter=10, solver=solver, **batch_params, **UNSCALED
    ).fit(df)
    assert model.terms == approx(
        [0.5956763323, 0.1849078400, -0.1599555634, 0.2483558598]
    )


@both_solvers
def test_default_params_recover_true_coefficients_in_twenty_steps(exact, solver):
    model = GradientDescentRegression(solver=solver).fit(exact)
    assert (model.summary.totalIterations, model.summary.converged) == (20, True)
    assert model.terms == approx(HIDDEN, abs=2e-6)


def test_mini_batches_recover_true_coefficients(exact):
    assert GradientDescentRegression(numBatches=10).fit(exact).terms == approx(
        HIDDEN, abs=1e-4
    )


@pytest.mark.parametrize(("batches", "tolerance"), [(1, 1e-4), (10, 1e-2)])
def test_noisy_fit_matches_spark_linear_regression(noisy, batches, tolerance):
    reference = LinearRegression(solver="normal").fit(noisy)
    model = GradientDescentRegression(numBatches=batches).fit(noisy)
    assert model.terms == approx(
        [*reference.coefficients, reference.intercept], abs=tolerance
    )


def test_metrics_match_spark_regression_evaluator(noisy):
    scored_df = GradientDescentRegression().fit(noisy).transform(noisy)
    actual = evaluate(scored_df).first()
    assert (actual.n, actual.rmse) == (100_000, approx(0.0577294436))
    for name in ("mse", "rmse", "mae", "r2"):
        assert actual[name] == approx(
            RegressionEvaluator(metricName=name).evaluate(scored_df)
        )


def test_step_size_above_stability_limit_raises_divergence_error(exact):
    GradientDescentRegression(stepSize=1.1, **UNSCALED).fit(exact)
    with pytest.raises(DivergenceError, match="stepSize"):
        GradientDescentRegression(stepSize=1.2, **UNSCALED).fit(exact)
