"""Uncertainty estimates for coefficients and predictions."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError, NoUniqueSolutionError
from slopefit.functions.hashing import DEFAULT_SEED, seeded_hash
from slopefit.functions.vectors import weighted_sum
from slopefit.operators.moment_tables import moments_of_arrays
from slopefit.operators.moments import Moments
from slopefit.operators.ranks import order_statistics
from slopefit.operators.resampling import poisson_counts, sampled_moments
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    INTERCEPT_INDEX,
    distinct_requests,
    require_unique_fit,
    served_prediction,
    served_residual,
    uniquely_fitted_moments,
    usable_observations,
    usable_wide_samples,
)
from slopefit.sources.tables import create_dataframe

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96

# A fraction of unexplained label variance below this is treated as rounding error.
_PERFECT_FIT_TOLERANCE = 1e-14


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _residual_sum_of_squares(moments: Moments, terms: np.ndarray) -> float:
    """Return the residual sum of squares, or exactly 0 for a perfect fit."""
    rss = moments.n * moments.mse(terms)
    return rss if rss > _PERFECT_FIT_TOLERANCE * moments.scatter[-1, -1] else 0.0


def summarize_fit(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return OLS estimates for non-constant features, with standard errors and fit statistics."""
    nonconstant_indices = np.flatnonzero(moments.varies[:-1]).tolist()
    basis, rank = moments.whitening()
    dof = moments.n - len(nonconstant_indices) - 1
    if dof < 1 or rank < len(nonconstant_indices):
        raise NoUniqueSolutionError(
            "there are too few rows, or some features are collinear"
        )
    terms = moments.least_squares()
    tss = moments.scatter[-1, -1]
    rss = _residual_sum_of_squares(moments, terms)
    # Standard errors use the diagonal of (X^T X)^-1, with the intercept last, as in `terms`.
    intercept_diag = 1 / moments.n + np.sum((moments.mean[:-1] @ basis) ** 2)
    std_errors = np.sqrt(
        rss / dof * np.append(np.sum(basis**2, axis=1), intercept_diag)
    )
    r2 = _safe_divide(tss - rss, tss)
    adjusted_r2 = _safe_divide(tss - rss * (moments.n - 1) / dof, tss)
    return create_dataframe(
        spark,
        [
            (
                index,
                terms[i],
                std_errors[i],
                _safe_divide(terms[i], std_errors[i]),
                dof,
                r2,
                adjusted_r2,
            )
            for index, i in [
                (INTERCEPT_INDEX, moments.width),
                *zip(nonconstant_indices, nonconstant_indices),
            ]
        ],
        "feature_index int, estimate double, std_error double, t_value double, dof bigint, "
        "r2 double, adjusted_r2 double",
    )


def conformal_margin(df: DataFrame, residual: Column, coverage: float) -> float | None:
    """Return the half-width of a conformal prediction interval with the given `coverage`.

    This is the ceil(coverage * (n + 1))-th smallest absolute residual, or None if n is too small.
    """
    exact_coverage = Fraction(str(coverage))
    return order_statistics(
        df, F.abs(residual), lambda n: [math.ceil(exact_coverage * (n + 1))]
    )[0]


def with_influence(df: DataFrame, moments: Moments) -> DataFrame:
    """Add each observation's `leverage`, `residual` and `cooks_distance` under least squares.

    Cook's distance measures how much the predictions would change if the row were left out, without
    refitting. It is null where undefined, such as for a perfect fit.
    """
    terms = moments.least_squares()
    basis, _ = moments.whitening()
    *weights, intercept = terms.tolist()
    centred = [
        F.col(name) - mean for name, mean in zip(FEATURES, moments.mean.tolist())
    ]
    whitened = [weighted_sum(centred, direction) for direction in basis.T.tolist()]
    diagnostics_df = df.withColumns(
        {
            "leverage": weighted_sum(whitened, whitened) + 1 / int(moments.n),
            "residual": F.col("label") - (weighted_sum(FEATURES, weights) + intercept),
        }
    )
    variance = (
        _safe_divide(_residual_sum_of_squares(moments, terms), moments.n - len(terms))
        or 0.0
    )
    loo_residual = F.try_divide("residual", 1 - F.col("leverage"))
    distance = F.try_divide(
        loo_residual * loo_residual * F.col("leverage"), F.lit(len(terms) * variance)
    )
    return diagnostics_df.withColumn("cooks_distance", distance)


def least_squares_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact OLS fit of the dense samples, with standard errors and fit statistics."""
    moments = moments_of_arrays(usable_wide_samples(spark, data_dir))
    if moments is None:
        raise NoTrainingRowsError("there are no usable dense samples")
    return summarize_fit(spark, moments)


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return 95% bootstrap confidence intervals for the coefficients fitted on the observations.

    The sampling key includes each row's file and row index, so duplicates are drawn independently.
    """
    df = usable_observations(spark, data_dir)
    key = seeded_hash(
        "_metadata.file_name", "_metadata.row_index", *FEATURES_AND_LABEL, seed=seed
    )
    moments, bootstrap_moments = sampled_moments(
        df, FEATURES_AND_LABEL, key, poisson_counts(), resamples
    )
    estimates = require_unique_fit(moments).least_squares()
    std_errors = bootstrap_moments.least_squares().std(axis=0, ddof=1)
    return create_dataframe(
        spark,
        [
            (
                term,
                moments.n,
                estimate,
                se,
                estimate - _Z_95 * se,
                estimate + _Z_95 * se,
            )
            for term, estimate, se in zip(
                [*FEATURES, "intercept"], estimates, std_errors
            )
        ],
        "term string, n bigint, estimate double, std_error double, lower_bound double, "
        "upper_bound double",
    )


def influential_rows(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the `top_n` observations by Cook's distance, which are the first ones to review."""
    df = usable_observations(spark, data_dir)
    influence_df = with_influence(df, uniquely_fitted_moments(df))
    result_df = influence_df.select(
        "obs_id", "source_id", "leverage", "residual", "cooks_distance"
    )
    return result_df.orderBy(F.desc("cooks_distance"), "obs_id").limit(top_n)


def prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Return a conformal prediction interval for each request, calibrated on the observations."""
    margin = conformal_margin(
        usable_observations(spark, data_dir), served_residual(), coverage
    )
    half_width = F.lit(margin).cast("double")
    scored_df = distinct_requests(spark, data_dir).withColumn(
        "prediction", served_prediction()
    )
    return scored_df.select(
        "request_id",
        "prediction",
        (F.col("prediction") - half_width).alias("lower_bound"),
        (F.col("prediction") + half_width).alias("upper_bound"),
    )
