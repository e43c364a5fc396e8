"""Diagnostics to run before training: feature scales, gradients and loss curvature."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.metrics import rmse
from slopefit.operators.gradients import gradient_by_blocks, gradient_by_columns
from slopefit.operators.moment_tables import moments_of_arrays
from slopefit.operators.moments import COLLINEARITY_TOLERANCE, Moments
from slopefit.plans.inputs import (
    FEATURES,
    INTERCEPT_INDEX,
    WIDE_WIDTH,
    usable_observations,
    usable_wide_samples,
)
from slopefit.plans.recovery import repeated_weights
from slopefit.sources.synthetic import HIDDEN_WEIGHTS
from slopefit.sources.tables import create_dataframe


def describe_features(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Compute summary statistics for each feature in an array column."""
    exploded_df = df.select(F.posexplode(features_col).alias("feature_index", "value"))
    value = F.col("value").cast("double")
    is_constant = F.min(value) == F.max(value)
    return exploded_df.groupBy("feature_index").agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("stddev"),
        rmse(value).alias("rms"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        is_constant.alias("is_constant"),
    )


def largest_curvatures(moments: Moments) -> dict[str, float]:
    """Return the top Hessian eigenvalue for `raw` and `standardized` features with an intercept."""
    max_eigenvalue = np.linalg.eigvalsh(moments.correlation[:-1, :-1])[-1]
    # Centring decouples the intercept, which has a curvature of 1.
    standardized = max(max_eigenvalue * (moments.n - 1) / moments.n, 1.0)
    return {
        "raw": np.linalg.eigvalsh(moments.hessian)[-1],
        "standardized": standardized,
    }


def _column_pairs(moments: Moments) -> Iterator[tuple]:
    covariance = moments.scatter / (moments.n - 1)
    correlation = moments.correlation.clip(-1.0, 1.0)
    np.fill_diagonal(correlation, 1.0)
    for a, b in combinations_with_replacement(range(len(covariance)), 2):
        is_defined = moments.varies[a] and moments.varies[b]
        yield a, b, moments.n, covariance[a, b], (
            correlation[a, b] if is_defined else None
        )


def variance_inflation(moments: Moments) -> np.ndarray:
    """Return each feature's variance inflation factor, 1 / (1 - R^2), or infinity if collinear."""
    eigvals, eigvecs = np.linalg.eigh(moments.correlation[:-1, :-1])
    near_zero = eigvals <= COLLINEARITY_TOLERANCE
    is_collinear = np.sum(eigvecs[:, near_zero] ** 2, axis=1) > COLLINEARITY_TOLERANCE
    return np.where(
        is_collinear, np.inf, eigvecs[:, ~near_zero] ** 2 @ (1 / eigvals[~near_zero])
    )


def _most_correlated_features(moments: Moments) -> Iterator[tuple]:
    vif = variance_inflation(moments)
    correlation = moments.correlation.clip(-1.0, 1.0)
    non_constant = np.flatnonzero(moments.varies[:-1]).tolist()
    for index in non_constant:
        candidates = [
            (other, correlation[index, other])
            for other in non_constant
            if other != index
        ]
        most_correlated = max(
            candidates, key=lambda pair: abs(pair[1]), default=(None, None)
        )
        yield index, vif[index], *most_correlated


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardization statistics for each dense feature and flag constant features."""
    return describe_features(usable_wide_samples(spark, data_dir))


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared loss and its gradient on the observations at the ground-truth weights."""
    gradient_df = gradient_by_columns(
        usable_observations(spark, data_dir), FEATURES, HIDDEN_WEIGHTS
    )
    grad_cols = (
        F.get("grad", index).alias(f"grad_w{index}") for index in range(len(FEATURES))
    )
    return gradient_df.select("n", "loss", *grad_cols, "grad_intercept")


def block_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared loss and its gradient on the dense samples using matrix products."""
    gradient_df = gradient_by_blocks(
        usable_wide_samples(spark, data_dir), repeated_weights(WIDE_WIDTH)
    )
    terms = F.posexplode(F.array_prepend("grad", F.col("grad_intercept"))).alias(
        "at", "gradient"
    )
    index = (F.col("at") + INTERCEPT_INDEX).alias("feature_index")
    return gradient_df.select(terms, "loss", "n").select(index, "gradient", "loss", "n")


def step_size_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step size above which descent on the dense samples diverges: 2 / curvature."""
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    curvatures = largest_curvatures(moments) if moments else {}
    return create_dataframe(
        spark,
        [
            (scaling, curvature, 2 / curvature, moments.n)
            for scaling, curvature in curvatures.items()
        ],
        "scaling string, curvature double, max_step double, n bigint",
    )


def moment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the dense features and label (last index)."""
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    pairs = _column_pairs(moments) if moments and moments.n > 1 else []
    return create_dataframe(
        spark,
        pairs,
        "index_a int, index_b int, n bigint, covariance double, correlation double",
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multicollinearity in dense features, which slows convergence and destabilizes weights.

    Returns the variance inflation factor (VIF) and the most strongly correlated feature for each
    non-constant feature.
    """
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    return create_dataframe(
        spark,
        _most_correlated_features(moments) if moments else [],
        "feature_index int, variance_inflation double, closest_index int, correlation double",
    )
