"""Mini-batch gradient descent training jobs."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from slopefit.functions.hashing import DEFAULT_SEED
from slopefit.operators.local_descent import LocalDescent
from slopefit.operators.moment_tables import column_moments
from slopefit.operators.sampled_descent import fit_sampled
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    TERM_COLUMNS,
    make_fixed_step_estimator,
    indexed_terms,
    usable_observations,
    usable_wide_samples,
)
from slopefit.sources.files import work_folder
from slopefit.sources.journal import Journal
from slopefit.sources.tables import create_dataframe


def minibatch_gd_fit(
    spark: SparkSession,
    data_dir: str,
    steps: int = 30,
    num_batches: int = 10,
    solver: str = "auto",
) -> DataFrame:
    """Cycle through fixed batches of unscaled observations, one per step; return the history."""
    estimator = make_fixed_step_estimator(
        steps,
        numBatches=num_batches,
        idCol="obs_id",
        batchBy="modulo",
        standardization=False,
        solver=solver,
    )
    with estimator.start(usable_observations(spark, data_dir)) as run:
        history = [
            (step.number, step.batch, step.n, step.loss_before, *run.terms)
            for step in run
        ]
    return create_dataframe(
        spark,
        history,
        f"step int, batch int, n_batch bigint, batch_loss double, {TERM_COLUMNS}",
    )


def sampled_gd_fit(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run SGD to within 0.5% of the minimum error, drawing a new random sample for each step."""
    fit = fit_sampled(
        usable_observations(spark, data_dir), FEATURES_AND_LABEL, fraction, seed=seed
    )
    return create_dataframe(
        spark,
        [(*fit.terms, fit.steps, fit.n, fit.mse)],
        f"{TERM_COLUMNS}, n_steps int, n bigint, mse double",
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    steps: int = 24,
    stop_after: int = 11,
    output_dir: str | None = None,
) -> DataFrame:
    """Interrupt a mini-batch run on the dense samples and resume from its checkpoint in a new run.

    Each step multiplies its batch's row blocks on the cluster, making the run expensive enough to
    be worth resuming. The two runs share only the state directory. The job is idempotent: rerunning
    it with the same `output_dir` repeats no steps and returns the same model.
    """
    samples_df = usable_wide_samples(spark, data_dir)
    base_dir = output_dir or work_folder(spark, "resumed-training")
    estimator = make_fixed_step_estimator(
        steps,
        stepSize=0.05,
        numBatches=8,
        idCol="sample_id",
        batchBy="modulo",
        solver="scan",
        statePath=f"{base_dir}/state",
    )
    with estimator.start(samples_df) as interrupted_run:
        list(
            islice(interrupted_run, max(stop_after - interrupted_run.resumed_after, 0))
        )
    # A completed run's state doesn't include the step it resumed from, so record that separately.
    restarts = Journal(spark, f"{base_dir}/restarts")
    if not interrupted_run.progress.stop_reason or not restarts.latest():
        restarts.append({"after": interrupted_run.progress.steps})
    model = estimator.fit(samples_df)
    model.write().saveOnce(f"{base_dir}/model")
    progress = restarts.latest()["after"], model.summary.totalIterations
    return create_dataframe(
        spark,
        [(*term, *progress) for term in indexed_terms(model)],
        "feature_index int, coefficient double, resumed_after int, n_steps int",
    )


def local_descent_averaging(
    spark: SparkSession,
    data_dir: str,
    num_rounds: int = 8,
    local_steps: int = 5,
    step_size: float = 0.2,
) -> DataFrame:
    """Run federated averaging: each round takes local steps per source and averages the models."""
    observations_df = usable_observations(spark, data_dir)
    source_moments_df = column_moments(
        observations_df, FEATURES_AND_LABEL, ["source_id"]
    )
    optimizer = LocalDescent.of(
        source_moments_df, len(FEATURES), local_steps, step_size
    )
    return create_dataframe(
        spark,
        [
            (round_no, *terms, optimizer.moments.gradient(terms).loss, optimizer.groups)
            for round_no, terms in enumerate(
                optimizer.shared_models(num_rounds), start=1
            )
        ],
        f"round_no int, {TERM_COLUMNS}, loss double, n_groups bigint",
    )
