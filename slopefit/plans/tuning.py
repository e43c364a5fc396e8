"""Hyperparameter tuning: table-driven trials, cross-validation and early stopping."""

from collections.abc import Sequence

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError
from slopefit.functions.checks import is_finite
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.tuning import cross_validate_grid, compute_learning_curve
from slopefit.operators.group_fits import term_names
from slopefit.operators.trials import fit_trials
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    usable_observations,
    usable_wide_samples,
)
from slopefit.sources.files import work_folder
from slopefit.sources.tables import read_table, create_dataframe

# Maps each hyperparameter column of the `param_maps` table to its estimator parameter.
TRIAL_PARAMS = {
    "step_size": "stepSize",
    "max_iter": "maxIter",
    "num_batches": "numBatches",
    "fit_intercept": "fitIntercept",
}


def run_trials(
    base_estimator: GradientDescentRegression,
    observations_df: DataFrame,
    trials_df: DataFrame,
) -> DataFrame:
    """Run gradient descent on unscaled observations once per trial, batching by `obs_id`.

    Null hyperparameters default to the `TRIAL_PARAMS` values of `base_estimator`. A trial is
    `invalid` if the estimator would reject its parameters, `diverged` if its final loss exceeds its
    initial loss, and `ok` otherwise. Trials run in Spark tasks, so their number is not limited.
    """
    if observations_df.isEmpty():
        raise NoTrainingRowsError("there are no rows to train on")
    defaults = base_estimator.settings()
    filled_df = trials_df.withColumns(
        {
            column: F.coalesce(column, F.lit(defaults[name]))
            for column, name in TRIAL_PARAMS.items()
        }
    )
    is_valid = is_finite("step_size") & F.expr(
        "step_size > 0 AND max_iter >= 0 AND num_batches >= 1"
    )
    fits_df = fit_trials(
        observations_df, FEATURES_AND_LABEL, "obs_id", filled_df.filter(is_valid)
    )
    is_ok = is_finite("loss") & (F.col("loss") <= F.col("initial_loss"))
    status = (
        F.when(F.isnull("terms"), "invalid").when(is_ok, "ok").otherwise("diverged")
    )
    result_cols = {
        name: F.get("terms", i) for i, name in enumerate(term_names(len(FEATURES)))
    }
    result_cols["loss"] = F.col("loss")
    return trials_df.join(fits_df, "trial_id", "left").select(
        "trial_id",
        status.alias("status"),
        *(F.when(is_ok, value).alias(name) for name, value in result_cols.items()),
    )


def fit_param_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the observations once per `param_maps` row. Failed trials don't stop the others."""
    trials_df = read_table(spark, data_dir, "param_maps")
    return run_trials(
        GradientDescentRegression(), usable_observations(spark, data_dir), trials_df
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    log_penalties: Sequence[int] = (-2, -1, 0),
    num_folds: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the ridge penalty on the dense samples and save the best model, refit on all rows."""
    log_penalties_desc = sorted(log_penalties, reverse=True)
    estimator = GradientDescentRegression.converging()
    penalties = [10.0**log_penalty for log_penalty in log_penalties_desc]
    grid = ParamGridBuilder().addGrid(estimator.regParam, penalties).build()
    samples_df = usable_wide_samples(spark, data_dir)
    result = cross_validate_grid(estimator, grid, samples_df, "sample_id", num_folds)
    result.best_model.save(output_dir or work_folder(spark, "cross-validated-model"))
    return create_dataframe(
        spark,
        [
            (log_penalty, scores.mean(), scores.max(), index == result.best_index)
            for index, (log_penalty, scores) in enumerate(
                zip(log_penalties_desc, result.rmse)
            )
        ],
        "log_penalty int, mean_rmse double, worst_rmse double, is_best boolean",
    )


def early_stopping_fit(
    spark: SparkSession,
    data_dir: str,
    step_size: float = 0.2,
    output_dir: str | None = None,
) -> DataFrame:
    """Train until a step improves loss on a 20% holdout by at most 1%, and save the best model."""
    df = usable_wide_samples(spark, data_dir).withColumn(
        "validates", F.col("sample_id") % 5 == 0
    )
    estimator = GradientDescentRegression(
        stepSize=step_size,
        tol=0.0,
        validationIndicatorCol="validates",
        failOnDivergence=False,
    )
    with estimator.start(df) as run:
        train_losses = [run.loss(), *(run.loss() for _ in run)]
        model = estimator.modelOf(run)
    model.save(output_dir or work_folder(spark, "early-stopped-model"))
    losses = zip(train_losses, model.summary.validationHistory, strict=True)
    return create_dataframe(
        spark,
        [
            (
                step,
                2 * train_loss,
                2 * validation_loss,
                step == model.summary.bestIteration,
            )
            for step, (train_loss, validation_loss) in enumerate(losses)
        ],
        "step int, train_mse double, validation_mse double, is_best boolean",
    )


def learning_curve(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Compute a ridge model's train and test RMSE on the dense samples by training set size."""
    estimator = GradientDescentRegression.converging(regParam=penalty)
    curve = compute_learning_curve(
        estimator, usable_wide_samples(spark, data_dir), "sample_id"
    )
    schema = "share double, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    return create_dataframe(spark, curve, schema)
