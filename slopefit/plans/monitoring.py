"""Error and drift monitoring for the serving model."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError
from slopefit.functions.checks import all_finite, is_finite
from slopefit.functions.dates import utc_day, utc_week
from slopefit.functions.metrics import mae, rmse
from slopefit.operators.moment_tables import moments_of_columns
from slopefit.operators.ranks import approximate_quantiles, order_statistics
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    distinct_requests,
    served_prediction,
    served_residual,
    usable_observations,
    with_source_kind,
)
from slopefit.sources.tables import read_table


def _weekly_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = usable_observations(spark, data_dir).filter(F.isnotnull("observed_at"))
    return df.withColumns(
        {"week_start": utc_week("observed_at"), "residual": served_residual()}
    )


def quantile_bucket(df: DataFrame, value: Column, num_buckets: int) -> Column:
    """Assign a quantile bucket (1 to `num_buckets`) by the fraction of strictly smaller values.

    Ties share a bucket. The exact split points are computed without a global sort.
    """
    quantiles = [Fraction(bucket, num_buckets) for bucket in range(1, num_buckets)]
    splits = order_statistics(
        df, value, lambda n: [math.ceil(q * n) for q in quantiles]
    )
    return reduce(
        add,
        ((value > split).cast("int") for split in splits if split is not None),
        F.lit(1),
    )


def evaluate_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics against each request's latest label, if that label is finite."""
    latest_label = F.max_by("label", F.struct("reported_at", "outcome_id")).alias(
        "label"
    )
    labels = (
        read_table(spark, data_dir, "outcomes").groupBy("request_id").agg(latest_label)
    )
    # Both sides are already aggregated by request_id, so this join has no skew and no shuffle.
    joined = (
        distinct_requests(spark, data_dir, "requested_at")
        .withColumn("prediction", served_prediction())
        .join(labels.filter(is_finite("label")), "request_id", "left")
    )
    residual = F.col("label") - F.col("prediction")
    return joined.groupBy(utc_day("requested_at").alias("request_day")).agg(
        F.count("*").alias("n_requests"),
        F.count("prediction").alias("n_scored"),
        F.count(residual).alias("n_evaluated"),
        rmse(residual).alias("rmse"),
        mae(residual).alias("mae"),
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by source kind and week. Null in either column marks a subtotal."""
    df = _weekly_residuals(spark, data_dir)
    residual = F.col("residual")
    by_source = df.groupBy("source_id", "week_start").agg(
        F.count("*").alias("rows"),
        F.sum(residual).alias("signed"),
        F.sum(residual * residual).alias("squared"),
        F.sum(F.abs(residual)).alias("absolute"),
    )
    enriched = with_source_kind(by_source, read_table(spark, data_dir, "sources"))
    n = F.sum("rows")
    return enriched.cube("kind", "week_start").agg(
        n.alias("n"),
        (F.sum("signed") / n).alias("bias"),
        F.sqrt(F.sum("squared") / n).alias("rmse"),
        (F.sum("absolute") / n).alias("mae"),
    )


def residuals_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with labels by prediction decile to reveal nonlinearity."""
    df = usable_observations(spark, data_dir).withColumn(
        "prediction", served_prediction()
    )
    prediction = F.col("prediction")
    return df.groupBy(quantile_bucket(df, prediction, 10).alias("decile")).agg(
        F.count("*").alias("n"),
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        rmse(F.col("label") - prediction).alias("rmse"),
    )


def worst_residuals(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the `top_n` largest absolute residuals per source, deduplicated by `obs_id`."""
    by_id = usable_observations(spark, data_dir).groupBy("source_id", "obs_id")
    errors = by_id.agg(F.max(F.abs(served_residual())).alias("abs_residual"))
    # Spark applies the top-N limit in each partition before the shuffle, which mitigates skew.
    row_num = F.row_number().over(
        Window.partitionBy("source_id").orderBy(F.desc("abs_residual"), "obs_id")
    )
    ranked = errors.select(
        "source_id", row_num.alias("place"), "obs_id", "abs_residual"
    )
    return ranked.filter(F.col("place") <= top_n)


def residual_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate weekly percentiles of the absolute error using mergeable sketches."""
    residuals = _weekly_residuals(spark, data_dir)
    quantiles = approximate_quantiles(
        residuals, "week_start", F.abs("residual"), percentiles
    )
    return quantiles.withColumnRenamed("value", "abs_residual")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly request features with the training data to detect drift before labels arrive.

    `shift` is the difference in means, in training standard deviations. `share_outside` is the
    fraction of values outside the training range, where the model extrapolates.
    """
    moments = moments_of_columns(
        usable_observations(spark, data_dir), FEATURES_AND_LABEL
    )
    if moments is None:
        raise NoTrainingRowsError("there are no usable observations")
    baselines = zip(
        FEATURES, moments.mean, moments.profile().stddev, moments.low, moments.high
    )
    metrics = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n"),
            F.avg(name).alias("mean"),
            F.try_divide(F.avg(name) - mean, F.lit(stddev)).alias("shift"),
            F.avg((~F.col(name).between(low, high)).cast("int")).alias("share_outside"),
        )
        for name, mean, stddev, low, high in baselines
    ]
    requests = distinct_requests(spark, data_dir, "requested_at").filter(
        all_finite(FEATURES)
    )
    by_week = requests.groupBy(utc_week("requested_at").alias("week_start"))
    return by_week.agg(F.array(*metrics).alias("found")).select(
        "week_start", F.inline("found")
    )
