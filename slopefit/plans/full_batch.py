"""Full-batch gradient descent training jobs."""

from pyspark.sql import DataFrame, SparkSession

from slopefit.errors import NoTrainingRowsError
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.operators.moment_tables import moments_of_arrays
from slopefit.plans.inputs import (
    TERM_COLUMNS,
    make_fixed_step_estimator,
    indexed_terms,
    usable_observations,
    usable_wide_samples,
)
from slopefit.sources.files import work_folder
from slopefit.sources.tables import create_dataframe


def gd_fit(
    spark: SparkSession,
    data_dir: str,
    steps: int = 20,
    step_size: float = 0.5,
    solver: str = "auto",
) -> DataFrame:
    """Train on unscaled observations and return the initial and per-step coefficients and loss."""
    estimator = make_fixed_step_estimator(
        steps, stepSize=step_size, standardization=False, solver=solver
    )
    with estimator.start(usable_observations(spark, data_dir)) as run:
        history = [(0, *run.terms, run.loss(), run.n)]
        history += [(step.number, *run.terms, run.loss(), run.n) for step in run]
    return create_dataframe(
        spark, history, f"step int, {TERM_COLUMNS}, loss double, n bigint"
    )


def gd_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on standardized observations until convergence and report the iteration count."""
    estimator = GradientDescentRegression(failOnDivergence=False)
    model = estimator.fit(usable_observations(spark, data_dir))
    result = (model.summary.totalIterations, model.summary.converged, *model.terms)
    return create_dataframe(
        spark, [result], f"n_steps int, converged boolean, {TERM_COLUMNS}"
    )


def gd_fit_through_origin(
    spark: SparkSession, data_dir: str, steps: int = 30
) -> DataFrame:
    """Fit weights without an intercept, so features are scaled but not centred.

    `r2` is uncentred: its baseline predicts zero rather than the mean.
    """
    model = make_fixed_step_estimator(steps, fitIntercept=False).fit(
        usable_observations(spark, data_dir)
    )
    summary = model.summary
    r2 = 1 - summary.loss / summary.initialLoss if summary.initialLoss else None
    return create_dataframe(
        spark,
        [(*model.terms[:-1], summary.loss, r2, summary.numInstances)],
        "w0 double, w1 double, w2 double, loss double, r2 double, n bigint",
    )


def wide_gd_fit(
    spark: SparkSession,
    data_dir: str,
    steps: int = 30,
    step_size: float = 0.2,
    solver: str = "auto",
) -> DataFrame:
    """Train on dense samples, standardized because feature scales span five orders of magnitude."""
    estimator = make_fixed_step_estimator(steps, stepSize=step_size, solver=solver)
    model = estimator.fit(usable_wide_samples(spark, data_dir))
    return create_dataframe(
        spark,
        [
            (*term, model.summary.loss, model.summary.numInstances)
            for term in indexed_terms(model)
        ],
        "feature_index int, coefficient double, loss double, n bigint",
    )


def momentum_fit(
    spark: SparkSession,
    data_dir: str,
    steps: int = 30,
    step_size: float = 0.1,
    momentum: float = 0.7,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare gradient descent with and without momentum at each step, and save both models."""
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    if moments is None:
        raise NoTrainingRowsError("there are no usable dense samples")
    base_dir = output_dir or work_folder(spark, "momentum-models")
    history = []
    for method, momentum_factor in {"plain": 0.0, "momentum": momentum}.items():
        estimator = make_fixed_step_estimator(
            steps, stepSize=step_size, momentum=momentum_factor
        )
        run = estimator.startOnMoments(moments)
        history += [
            (method, step.number, run.loss(), step.gradient_norm) for step in run
        ]
        estimator.modelOf(run).save(f"{base_dir}/{method}")
    return create_dataframe(
        spark, history, "method string, step int, loss double, gradient_norm double"
    )


def line_search_fit(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Train on unscaled observations with exact line search and return the per-step history."""
    estimator = make_fixed_step_estimator(
        steps, optimizer="lineSearch", standardization=False
    )
    with estimator.start(usable_observations(spark, data_dir)) as run:
        history = [
            (step.number, step.step_size, *run.terms, run.loss()) for step in run
        ]
    return create_dataframe(
        spark, history, f"step int, step_size double, {TERM_COLUMNS}, loss double"
    )
