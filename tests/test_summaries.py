"""Tests comparing training and evaluation summaries with Spark ML's LinearRegression."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pytest import approx

from slopefit import (
    FeatureAssembler,
    GradientDescentRegression,
    GradientDescentRegressionModel,
)
from slopefit.errors import InvalidInputError, NoTrainingRowsError
from slopefit.ml.summaries import two_sided_p_value
from slopefit.sources.tables import create_dataframe
from tests.tables import make_noisy_matrix

ERROR_METRICS = (
    "numInstances degreesOfFreedom meanSquaredError rootMeanSquaredError meanAbsoluteError "
    "explainedVariance r2 r2adj"
).split()
ASSEMBLER = FeatureAssembler(inputCols=["a", "b", "c"])


def vectors(spark, seed: int):
    values = np.column_stack([*make_noisy_matrix(80, seed), 1.0 + np.arange(80) % 3])
    return ASSEMBLER.transform(
        create_dataframe(
            spark, values, "a double, b double, c double, label double, weight double"
        )
    )


def get_summary_values(summary, metrics: list[str]) -> np.ndarray:
    return np.hstack([getattr(summary, metric) for metric in metrics])


@pytest.mark.parametrize("params", [{}, {"fitIntercept": False}], ids=str)
def test_summaries_match_spark_ml(spark, tmp_path, params):
    train_df = vectors(spark, 0)
    test_df = vectors(spark, 1)
    reference = LinearRegression(solver="normal", **params).fit(train_df)
    model = GradientDescentRegression.converging(**params).fit(train_df)
    model.save(f"{tmp_path}/model")
    expected = get_summary_values(reference.evaluate(test_df), ERROR_METRICS)
    for model_under_test in (
        model,
        GradientDescentRegressionModel.load(f"{tmp_path}/model"),
    ):
        assert get_summary_values(
            model_under_test.evaluate(test_df), ERROR_METRICS
        ) == approx(expected)
    metrics = [*ERROR_METRICS, "coefficientStandardErrors", "tValues", "pValues"]
    assert get_summary_values(model.summary, metrics) == approx(
        get_summary_values(reference.summary, metrics)
    )
    residuals = [
        np.sort(fit.summary.residuals.toArrow()["residuals"])
        for fit in (model, reference)
    ]
    assert residuals[0] == approx(residuals[1], abs=1e-7)


def test_weighted_summary_matches_spark_ml_and_r2_matches_repeated_rows(spark):
    df = vectors(spark, 0)
    actual = GradientDescentRegression.converging(weightCol="weight").fit(df).summary
    expected = LinearRegression(solver="normal", weightCol="weight").fit(df).summary
    metrics = [*ERROR_METRICS[:-2], "coefficientStandardErrors", "tValues"]
    assert get_summary_values(actual, metrics) == approx(
        get_summary_values(expected, metrics)
    )
    repeated_df = df.selectExpr("*", "explode(sequence(1, int(weight)))")
    assert actual.r2 == approx(
        LinearRegression(solver="normal").fit(repeated_df).summary.r2
    )


def test_p_values_of_uninformative_features_match_spark_ml(spark):
    df = vectors(spark, 0).selectExpr("features", "sin(1000 * label) AS label")
    expected = LinearRegression(solver="normal").fit(df).summary.pValues
    assert max(expected) > 0.1
    assert GradientDescentRegression.converging().fit(df).summary.pValues == approx(
        expected
    )


@pytest.mark.parametrize("t", [0, 0.3, -2, 9, 30])
def test_p_values_match_closed_form_from_one_dof_to_normal_limit(t):
    expected = {
        1: 1 - math.atan(abs(t)) * 2 / math.pi,
        2: 1 - abs(t) / math.sqrt(2 + t * t),
        10**15: math.erfc(abs(t) / math.sqrt(2)),
    }
    assert {dof: two_sided_p_value(t, dof) for dof in expected} == approx(
        expected, rel=1e-8, abs=0
    )
    assert math.isnan(two_sided_p_value(math.nan, 5))


def test_undefined_summary_statistics_raise_or_return_none(spark):
    df = vectors(spark, 0)
    model = GradientDescentRegression.converging(regParam=0.1).fit(df)
    with pytest.raises(RuntimeError, match="penalty"):
        get_summary_values(model.summary, ["coefficientStandardErrors"])
    with pytest.raises(NoTrainingRowsError):
        model.evaluate(df.filter("a < 0"))
    assert model.evaluate(df.withColumn("label", df.a * 0 + 0.1)).r2 is None


def test_transform_rejects_existing_output_column(spark):
    model = GradientDescentRegressionModel.of([1.0] * 3)
    scored_df = model.transform(vectors(spark, 0)).withColumnRenamed(
        "prediction", "Prediction"
    )
    for stage in (ASSEMBLER, model):
        with pytest.raises(InvalidInputError, match="already exists"):
            stage.transform(scored_df)
    assert model.transform(scored_df, {model.predictionCol: "again"}).columns == [
        *scored_df.columns,
        "again",
    ]
