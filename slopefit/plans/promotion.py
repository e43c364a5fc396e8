"""Model retraining and promotion."""

from contextlib import suppress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError, NoUsableModelError
from slopefit.ml.catalog import get_latest_release, get_serving_model
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.ml.registry import ModelRegistry
from slopefit.operators.moment_tables import collect_moments, column_moments
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    TERM_COLUMNS,
    make_fixed_step_estimator,
    is_held_out,
    usable_observations,
)
from slopefit.sources.files import work_folder
from slopefit.sources.tables import read_table, create_dataframe


def train_and_promote(
    registry: ModelRegistry, df: DataFrame, is_test: Column
) -> DataFrame:
    """Train a candidate and publish it if its test RMSE is lower than the published model's.

    Train and test moments are computed in one pass. The candidate is registered with its test
    RMSE whether or not it is promoted. Rows where `is_test` is null are ignored.
    """
    moments = collect_moments(
        column_moments(df, FEATURES_AND_LABEL, [is_test.alias("part")])
    )
    if not {True, False} <= moments.keys():
        raise NoTrainingRowsError("both training rows and test rows are needed")
    train = moments[False]
    test = moments[True]
    models = {}
    if registry.published_version():
        models["current"] = registry.load()
    models["candidate"] = GradientDescentRegression.converging().fitMoments(train)
    errors = {
        role: float(test.rmse(np.array(model.terms))) for role, model in models.items()
    }
    best_role = min(errors, key=errors.get)

    version = registry.register(
        models["candidate"], rmse=errors["candidate"], n_test=int(test.n)
    )
    if best_role == "candidate":
        registry.publish(version)
    return create_dataframe(
        df.sparkSession,
        [
            (role, *models[role].terms, test.n, errors[role], role == best_role)
            for role in models
        ],
        f"model_role string, {TERM_COLUMNS}, n_test bigint, rmse double, published boolean",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on a time-based split and publish the model only if it lowers the holdout error.

    A new registry is initialized with the serving model, if there is one.
    """
    registry = ModelRegistry(spark, output_dir or work_folder(spark, "registry"))
    if not registry.published_version():
        with suppress(NoUsableModelError):
            current = get_serving_model(
                read_table(spark, data_dir, "saved_models"), len(FEATURES)
            )
            registry.publish(registry.register(current))
    return train_and_promote(
        registry, usable_observations(spark, data_dir), is_held_out()
    )


def warm_start_fit(
    spark: SparkSession, data_dir: str, steps: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Warm-start from the serving model on rows received since its release; save a new model."""
    catalog = read_table(spark, data_dir, "saved_models")
    current, released_at = get_latest_release(catalog, len(FEATURES))
    recent_df = usable_observations(spark, data_dir).filter(
        F.col("received_at") >= released_at
    )
    estimator = make_fixed_step_estimator(
        steps, standardization=False, initialTerms=current.terms
    )
    try:
        model = estimator.fit(recent_df)
        n = model.summary.numInstances
        losses = (model.summary.initialLoss, model.summary.loss)
    except NoTrainingRowsError:
        model = GradientDescentRegressionModel.of(
            current.coefficients, current.intercept
        )
        n = 0
        losses = (None, None)
    model.save(output_dir or work_folder(spark, "continued-model"))
    return create_dataframe(
        spark,
        [(current.getModelId(), n, *model.terms, *losses)],
        f"model_id bigint, n bigint, {TERM_COLUMNS}, loss_before double, loss_after double",
    )
