"""Training with sample weights, regularization, a robust loss and categorical features."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.checks import is_finite
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.offsets import CategoryOffsetRegression
from slopefit.operators.moment_tables import column_moments, merge_moments
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    TERM_COLUMNS,
    indexed_terms,
    usable_observations,
    usable_wide_samples,
    with_source_kind,
)
from slopefit.sources.tables import read_table, create_dataframe

# L1 ratio (elasticNetParam) for each kind of penalty.
PENALTY_KINDS = {"ridge": 0.0, "elastic_net": 0.5, "lasso": 1.0}


def weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weighted least squares on rows with a finite, positive weight (1 if null)."""
    df = usable_observations(spark, data_dir).withColumn(
        "weight", F.nvl("weight", F.lit(1.0))
    )
    df = df.filter(is_finite("weight") & (F.col("weight") > 0))
    model = GradientDescentRegression.converging(weightCol="weight").fit(df)
    summary = model.summary
    return create_dataframe(
        spark,
        [
            (
                *model.terms,
                summary.numInstances,
                summary.weightSum,
                summary.rootMeanSquaredError,
            )
        ],
        f"{TERM_COLUMNS}, n bigint, weight_sum double, rmse double",
    )


def elastic_net_path(
    spark: SparkSession, data_dir: str, log_penalties: Sequence[int] = (-2, -1, 0)
) -> DataFrame:
    """Fit ridge, elastic-net and lasso models at several regularization strengths in one pass."""
    estimator = GradientDescentRegression.converging()
    settings = list(product(PENALTY_KINDS, log_penalties))
    param_grid = [
        {
            estimator.elasticNetParam: PENALTY_KINDS[kind],
            estimator.regParam: 10.0**log_penalty,
        }
        for kind, log_penalty in settings
    ]
    models = estimator.fit(usable_wide_samples(spark, data_dir), param_grid)
    return create_dataframe(
        spark,
        [
            (*setting, *term, model.summary.objective)
            for setting, model in zip(settings, models)
            for term in indexed_terms(model)
        ],
        "penalty_kind string, log_penalty int, feature_index int, coefficient double, "
        "objective double",
    )


def huber_fit(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Fit with Huber loss, which caps the influence of residuals beyond `threshold`."""
    estimator = GradientDescentRegression.converging(
        loss="huber", huberThreshold=threshold, accuracy=1e-7, maxIter=2000
    )
    model = estimator.fit(usable_observations(spark, data_dir))
    row = (*model.terms, model.summary.loss, model.summary.numInstances)
    return create_dataframe(spark, [row], f"{TERM_COLUMNS}, loss double, n bigint")


def fit_with_source_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit shared slopes and one offset per source kind."""
    df = usable_observations(spark, data_dir)
    by_source = with_source_kind(
        column_moments(df, FEATURES_AND_LABEL, ["source_id"]),
        read_table(spark, data_dir, "sources"),
    )
    by_kind = merge_moments(by_source, F.col("kind")).withColumnRenamed("part", "kind")
    model = CategoryOffsetRegression(inputCols=FEATURES, categoryCol="kind").fitMoments(
        by_kind
    )
    n = model.offsets.agg(F.sum("n")).first()[0]
    slopes = create_dataframe(
        spark,
        [(name, slope, n) for name, slope in zip(FEATURES, model.getSlopes())],
        "term string, coefficient double, n bigint",
    )
    return slopes.union(
        model.offsets.select(F.concat(F.lit("kind="), "kind"), "offset", "n")
    )
