"""Backtests that compare models and training strategies on labelled historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.dates import utc_day
from slopefit.functions.metrics import mae, rmse
from slopefit.functions.vectors import weighted_sum
from slopefit.ml.catalog import filter_usable_models
from slopefit.operators.evaluation import evaluate_catalog
from slopefit.operators.group_fits import solve_groups, term_names
from slopefit.operators.joins import lookup_join
from slopefit.operators.moment_tables import column_moments, merge_moments
from slopefit.operators.ranks import with_rank
from slopefit.plans.inputs import FEATURES, FEATURES_AND_LABEL, usable_observations
from slopefit.sources.files import materialize
from slopefit.sources.tables import read_table


def _fit_daily_models(
    dated_df: DataFrame, window_days: int, min_rows: int
) -> DataFrame:
    """Fit a least-squares model for each `day` on the data available at the start of that day.

    Rows are pre-aggregated by observation day and first available day, so only the small moments
    table is exploded into the training windows.
    """
    day = F.col("day")
    known_from = F.greatest(day, F.unix_date(utc_day("received_at"))) + 1
    on_time_df = dated_df.withColumn("known_from", known_from).filter(
        known_from <= day + window_days
    )
    moments_df = column_moments(on_time_df, FEATURES_AND_LABEL, ["day", "known_from"])
    windows_df = moments_df.withColumn(
        "test_day", F.explode(F.sequence("known_from", day + window_days))
    )
    merged_df = merge_moments(windows_df, F.col("test_day")).filter(
        F.col("n") >= min_rows
    )
    models_df = solve_groups(merged_df, ["part"], len(FEATURES))
    return models_df.withColumnsRenamed({"part": "day", "n": "n_train"})


def walk_forward(df: DataFrame, window_days: int = 14, min_rows: int = 30) -> DataFrame:
    """Evaluate each day with a model fitted on the trailing window's rows received by then."""
    dated_df = df.withColumn("day", F.unix_date(utc_day("observed_at"))).filter(
        F.isnotnull("day")
    )
    models_df = materialize(
        _fit_daily_models(dated_df, window_days, min_rows), "daily-models"
    )
    *weights, intercept = map(F.col, term_names(len(FEATURES)))
    residual = F.col("label") - (weighted_sum(FEATURES, weights) + intercept)
    metrics = rmse(residual).alias("rmse"), mae(residual).alias("mae")
    return (
        lookup_join(dated_df, models_df, "day")
        .filter(F.isnotnull("n_train"))
        .groupBy(F.date_from_unix_date("day").alias("test_day"), "n_train")
        .agg(F.count("*").alias("n_test"), *metrics)
    )


def rank_models(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Evaluate every usable catalog model on `df` and rank by MSE. Ties share a rank."""
    terms = F.array_append("coefficients", F.col("intercept")).alias("terms")
    models_df = filter_usable_models(catalog_df, len(FEATURES)).select(
        "model_id", terms
    )
    ranked_df = with_rank(
        evaluate_catalog(df, FEATURES_AND_LABEL, models_df), "mse", "model_rank"
    )
    rank = F.col("model_rank").cast("int")
    return ranked_df.select("model_id", "n", "mse", "rmse", "mae", "r2", rank)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on a rolling two-week window and report each day's test error."""
    return walk_forward(usable_observations(spark, data_dir))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all usable three-feature models, released or not, by their error on the observations."""
    catalog_df = read_table(spark, data_dir, "saved_models")
    return rank_models(usable_observations(spark, data_dir), catalog_df)
