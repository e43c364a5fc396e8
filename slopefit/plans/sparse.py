"""Training on high-dimensional sparse vectors.

Vectors are never densified. Each step sends the weights to the tasks and collects one gradient per
partition, so frequent features add no more shuffle cost than rare ones.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.plans.inputs import (
    INTERCEPT_INDEX,
    make_fixed_step_estimator,
    usable_sparse_samples,
)
from slopefit.sources.tables import create_dataframe


def seen_feature_coefficients(
    spark: SparkSession, model: GradientDescentRegressionModel
) -> DataFrame:
    """Return the intercept, plus the coefficient and row count of each feature seen in training."""
    terms = model.terms
    counts = model.summary.featureCounts
    rows = [(INTERCEPT_INDEX, terms[-1], model.summary.numInstances)]
    rows += [
        (index, terms[index], counts[index])
        for index in np.flatnonzero(counts).tolist()
    ]
    return create_dataframe(
        spark, rows, "feature_index int, coefficient double, n_rows bigint"
    )


def sparse_gd_fit(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Run full-batch gradient descent on the unscaled sparse samples."""
    estimator = make_fixed_step_estimator(steps, standardization=False)
    return seen_feature_coefficients(
        spark, estimator.fit(usable_sparse_samples(spark, data_dir))
    )


def sparse_adaptive_fit(
    spark: SparkSession, data_dir: str, steps: int = 15, num_batches: int = 5
) -> DataFrame:
    """Fit with mini-batch AdaGrad, whose per-feature step sizes help rare features converge."""
    batch_params = {
        "numBatches": num_batches,
        "idCol": "sample_id",
        "batchBy": "modulo",
    }
    estimator = make_fixed_step_estimator(
        steps, optimizer="adagrad", standardization=False, **batch_params
    )
    model = estimator.fit(usable_sparse_samples(spark, data_dir))
    return seen_feature_coefficients(spark, model).drop("n_rows")


def sparse_ridge_fit(
    spark: SparkSession, data_dir: str, reg_param: float = 0.001
) -> DataFrame:
    """Fit ridge regression until its objective is provably within 0.05% of the minimum."""
    estimator = GradientDescentRegression.converging(
        regParam=reg_param,
        standardization=False,
        gapTol=5e-4,
        accuracy=0.0,
        maxIter=2000,
    )
    model = estimator.fit(usable_sparse_samples(spark, data_dir))
    coefficients = seen_feature_coefficients(spark, model).drop("n_rows")
    return coefficients.withColumn("objective", F.lit(model.summary.objective))
