"""Input datasets, column expressions and model helpers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError, NoUniqueSolutionError
from slopefit.functions.checks import all_finite
from slopefit.functions.vectors import (
    Features,
    feature_array,
    linear_prediction,
    weighted_sum,
    width_metadata,
)
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.operators.moment_tables import moments_of_columns
from slopefit.operators.moments import Moments
from slopefit.sources.tables import read_table

FEATURES = ("x0", "x1", "x2")
FEATURES_AND_LABEL = (*FEATURES, "label")
WIDE_WIDTH = 32
SPARSE_WIDTH = 50_000

# Reports use one column per coefficient for narrow models, otherwise one row per feature index.
TERM_COLUMNS = "w0 double, w1 double, w2 double, intercept double"
INTERCEPT_INDEX = -1

# The serving model evaluated by the monitoring jobs.
SERVED_WEIGHTS = (1.5, 0.3, -0.7)
SERVED_INTERCEPT = 2.0

# Rows observed at or after this timestamp are held out for testing.
HOLDOUT_START = "2025-02-17T00:00:00Z"

UNKNOWN_KIND = "unknown"


def usable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations with finite features and label, and add a `features` array column."""
    df = read_table(spark, data_dir, "observations").filter(
        all_finite(FEATURES_AND_LABEL)
    )
    return df.select("*", feature_array(FEATURES))


def uniquely_fitted_moments(observations_df: DataFrame) -> Moments:
    """Compute the moments of usable observations, requiring a unique least-squares solution."""
    return require_unique_fit(moments_of_columns(observations_df, FEATURES_AND_LABEL))


def require_unique_fit(moments: Moments | None) -> Moments:
    """Return `moments`, or raise if there are no rows or no unique least-squares solution."""
    if moments is None:
        raise NoTrainingRowsError("there are no usable rows")
    if not moments.has_unique_fit():
        raise NoUniqueSolutionError("some features are constant or collinear")
    return moments


def valid_vectors(
    df: DataFrame, width: int, label_col: str | None = "label"
) -> DataFrame:
    """Filter to rows the estimator accepts at `width`, and record it in the `features` metadata."""
    valid_df = df.filter(Features.of(df).is_valid(width, label_col))
    return valid_df.withMetadata("features", width_metadata(width))


def usable_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dense samples with a finite label and the expected number of finite features."""
    return valid_vectors(read_table(spark, data_dir, "wide_samples"), WIDE_WIDTH)


def usable_sparse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sparse samples with a finite label and a well-formed vector."""
    return valid_vectors(read_table(spark, data_dir, "sparse_samples"), SPARSE_WIDTH)


def distinct_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read each request's ID, features and `extra_cols`, deduplicated by `request_id`."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests_df.select("request_id", *FEATURES, *extra_cols).dropDuplicates(
        ["request_id"]
    )


def with_source_kind(per_source_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add the trimmed, lower-cased `kind` of each row's source, or `unknown` if there is none.

    Aggregate by `source_id` first, so that the join has no hot key.
    """
    trimmed = F.trim("kind")
    kinds_df = sources_df.filter(trimmed != "").select(
        "source_id", F.lower(trimmed).alias("kind")
    )
    return per_source_df.join(kinds_df, "source_id", "left").fillna(
        {"kind": UNKNOWN_KIND}
    )


def served_prediction() -> Column:
    """Return the serving model's prediction, or null if any feature isn't finite."""
    return linear_prediction(FEATURES, SERVED_WEIGHTS, SERVED_INTERCEPT)


def served_residual() -> Column:
    """Return the label minus the serving model's prediction. Assumes finite inputs."""
    return F.col("label") - (weighted_sum(FEATURES, SERVED_WEIGHTS) + SERVED_INTERCEPT)


def is_held_out() -> Column:
    """Return whether a row falls in the holdout period, or null if `observed_at` is null."""
    return F.col("observed_at") >= F.to_timestamp_ltz(F.lit(HOLDOUT_START))


def make_fixed_step_estimator(steps: int, **params) -> GradientDescentRegression:
    """Create an estimator that runs exactly `steps` iterations and doesn't raise on divergence."""
    return GradientDescentRegression(
        maxIter=steps, tol=0.0, failOnDivergence=False, **params
    )


def indexed_terms(model: GradientDescentRegressionModel) -> list[tuple[int, float]]:
    """Return (feature index, coefficient) pairs, with the intercept first."""
    *coefficients, intercept = model.terms
    return [(INTERCEPT_INDEX, intercept), *enumerate(coefficients)]
