"""Feature selection and per-prediction feature attribution."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError
from slopefit.functions.vectors import Features
from slopefit.ml.catalog import get_serving_model
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.operators.moment_tables import moments_of_arrays
from slopefit.operators.moments import Moments
from slopefit.operators.selection import forward_selection
from slopefit.plans.inputs import WIDE_WIDTH, usable_wide_samples, valid_vectors
from slopefit.sources.files import work_folder
from slopefit.sources.tables import read_table, create_dataframe


def fit_selected(
    moments: Moments, selected: list[int]
) -> GradientDescentRegressionModel:
    """Fit on the selected features and return a full-width model whose other coefficients are 0."""
    terms = np.append(np.zeros(moments.width), moments.mean[-1])
    if selected:
        submodel = GradientDescentRegression.converging().fitMoments(
            moments.of_features(selected)
        )
        terms[[*selected, -1]] = submodel.terms
    return GradientDescentRegressionModel.of(
        terms[:-1], terms[-1], selectedFeatures=selected
    )


def explain(
    df: DataFrame, model: GradientDescentRegressionModel, top_k: int = 3
) -> DataFrame:
    """Return each row's `top_k` features by absolute contribution. Expects valid dense `features`.

    A feature's `contribution` is its coefficient times its deviation from its mean over `df`. The
    contributions of all features sum to `prediction` minus `baseline` (the mean prediction). The
    means take one pass, and the attributions are then a projection that needs no shuffle.
    """
    *weights, intercept = model.terms
    moments = moments_of_arrays(df.select("features", F.lit(0.0).alias("label")))
    means = moments.mean[:-1] if moments else np.zeros(len(weights))
    centred = F.zip_with(
        "features", F.lit(means.tolist()), lambda value, mean: value - mean
    )
    # Adding 0.0 normalizes the -0.0 produced by a negative weight on a constant feature.
    contributions = F.zip_with(
        centred, F.lit(weights), lambda value, weight: value * weight + 0.0
    )
    attributions = F.transform(
        contributions,
        lambda value, index: F.struct(
            (-F.abs(value)).alias("rank"),
            index.alias("feature_index"),
            value.alias("contribution"),
        ),
    )
    top_attributions = F.slice(F.sort_array(attributions), 1, top_k)
    scored_df = df.withColumn("prediction", Features.of(df).dot(weights) + intercept)
    return (
        scored_df.select(
            "*", F.posexplode_outer(top_attributions).alias("position", "reason")
        )
        .select("*", "reason.feature_index", "reason.contribution")
        .withColumns(
            {"place": F.col("position") + 1, "baseline": F.lit(model.predict(means))}
        )
        .drop("position", "reason")
    )


def select_features_and_train(
    spark: SparkSession,
    data_dir: str,
    min_gain: float = 0.001,
    output_dir: str | None = None,
) -> DataFrame:
    """Forward-select dense features with an R^2 gain threshold of `min_gain` and save the model."""
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    if moments is None:
        raise NoTrainingRowsError("there are no usable dense samples")
    selections = list(forward_selection(moments, min_gain))
    model = fit_selected(moments, [selection.feature for selection in selections])
    model.save(output_dir or work_folder(spark, "selected-model"))
    steps = [(step, *selection) for step, selection in enumerate(selections, start=1)]
    return create_dataframe(
        spark, steps, "step int, feature_index int, mse double, r2 double"
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, top_k: int = 3
) -> DataFrame:
    """Return the top feature contributions to the serving model's prediction per dense sample."""
    model = get_serving_model(read_table(spark, data_dir, "saved_models"), WIDE_WIDTH)
    samples_df = read_table(spark, data_dir, "wide_samples").select(
        "sample_id", "features"
    )
    attributions_df = explain(
        valid_vectors(samples_df, WIDE_WIDTH, label_col=None), model, top_k
    )
    columns = [
        "sample_id",
        "place",
        "feature_index",
        "contribution",
        "prediction",
        "baseline",
    ]
    return attributions_df.select(columns)
