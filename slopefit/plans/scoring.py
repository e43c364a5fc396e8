"""Batch scoring with saved models."""

from itertools import count, takewhile

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from slopefit.functions.checks import all_finite
from slopefit.functions.dates import utc_day
from slopefit.functions.vectors import (
    BAD_FEATURE,
    OK,
    Features,
    feature_array,
    linear_prediction,
)
from slopefit.ml.catalog import (
    get_latest_releases,
    get_serving_model,
    filter_usable_models,
)
from slopefit.ml.features import FeatureAssembler
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.operators.joins import lookup_join
from slopefit.operators.releases import with_active_release
from slopefit.plans.inputs import FEATURES, SPARSE_WIDTH, WIDE_WIDTH, distinct_requests
from slopefit.sources.files import work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.sources.tables import read_table, require_columns, table_path

NO_MODEL = "no_model"


def score(df: DataFrame, model: GradientDescentRegressionModel) -> DataFrame:
    """Score `features` and add `prediction` and `model_id`, overriding the model's column names."""
    params = {model.featuresCol: "features", model.predictionCol: "prediction"}
    model_id = F.lit(model.settings()["modelId"]).cast("long")
    return model.transform(df, params).withColumn("model_id", model_id)


def score_requests(
    requests: DataFrame, model: GradientDescentRegressionModel
) -> DataFrame:
    """Score a table or stream on `x0`, `x1`, ...; the feature count must match the model's."""
    feature_cols = list(
        takewhile(requests.columns.__contains__, (f"x{i}" for i in count()))
    )
    require_columns(requests, feature_cols or ["x0"])
    return score(requests.select("*", feature_array(feature_cols)), model).drop(
        "features"
    )


def score_table(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Score a Parquet table of requests with a saved model and return the written rows.

    The output is a stored table partitioned by `request_day`. A rerun overwrites it atomically,
    and a failed run leaves it unchanged.
    """
    requests = spark.read.parquet(input_path)
    require_columns(requests, ["request_id"])
    require_columns(requests, ["requested_at"], TimestampType)
    scored = score_requests(
        requests, GradientDescentRegressionModel.load(model_path)
    ).select(
        "request_id",
        utc_day("requested_at").alias("request_day"),
        "model_id",
        "prediction",
    )
    # Rebalance to avoid small files while still splitting skewed days across tasks.
    rebalanced = scored.hint("rebalance", "request_day")
    return StoredTable(spark, output_path).replace(
        rebalanced, partition_by=["request_day"]
    )


def score_with_model_routing(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score each request with its pinned model or, if unpinned, the model active at request time.

    `status` is `no_model` if that model is missing or unusable, otherwise `bad_feature` or `ok`.
    """
    models = filter_usable_models(catalog, len(FEATURES))
    enriched = with_active_release(requests, "requested_at", models)
    routed = enriched.withColumn(
        "model_id", F.coalesce("pinned_model_id", "model_in_force")
    )
    joined = lookup_join(
        routed, models.select("model_id", "coefficients", "intercept"), "model_id"
    )
    weights = [F.get("coefficients", index) for index in range(len(FEATURES))]
    has_model = F.isnotnull("intercept")
    status = (
        F.when(~has_model, NO_MODEL)
        .when(all_finite(FEATURES), OK)
        .otherwise(BAD_FEATURE)
    )
    return joined.select(
        "request_id",
        F.when(has_model, F.col("model_id")).alias("model_id"),
        status.alias("status"),
        linear_prediction(FEATURES, weights, F.col("intercept")).alias("prediction"),
    )


def _score_samples(
    spark: SparkSession, data_dir: str, table: str, num_features: int
) -> DataFrame:
    model = get_serving_model(read_table(spark, data_dir, "saved_models"), num_features)
    return score(read_table(spark, data_dir, table), model.setHandleInvalid("keep"))


def export_active_model(spark: SparkSession, data_dir: str) -> str:
    """Save the three-feature serving model as a Spark ML stage and return its path."""
    path = work_folder(spark, "model")
    get_serving_model(read_table(spark, data_dir, "saved_models"), len(FEATURES)).save(
        path
    )
    return path


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and reload the serving model, then score all requests into a day-partitioned table."""
    model_path = export_active_model(spark, data_dir)
    input_path = table_path(data_dir, "score_requests")
    return score_table(
        spark, model_path, input_path, output_dir or work_folder(spark, "predictions")
    )


def predict_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dense samples, adding a validation status that explains null predictions."""
    scored = _score_samples(spark, data_dir, "wide_samples", WIDE_WIDTH)
    status = Features.of(scored).verdict(WIDE_WIDTH).alias("status")
    return scored.select("sample_id", "model_id", status, "prediction")


def predict_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sparse samples without densifying them; malformed vectors get a null prediction."""
    scored = _score_samples(spark, data_dir, "sparse_samples", SPARSE_WIDTH)
    return scored.select("sample_id", "model_id", "prediction")


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the point-in-time prediction for each request."""
    requests = distinct_requests(spark, data_dir, "pinned_model_id", "requested_at")
    return score_with_model_routing(
        requests, read_table(spark, data_dir, "saved_models")
    )


def shadow_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the two latest models and summarize prediction differences by day.

    The requests are stored with `old_prediction` and `new_prediction` in the table at `output_dir`.
    """
    catalog = read_table(spark, data_dir, "saved_models")
    (new, _), (old, _) = get_latest_releases(catalog, len(FEATURES), 2)
    models = [
        old.setPredictionCol("old_prediction"),
        new.setPredictionCol("new_prediction"),
    ]
    pipeline_model = PipelineModel([FeatureAssembler(inputCols=FEATURES), *models])
    scored = pipeline_model.transform(
        distinct_requests(spark, data_dir, "requested_at")
    )
    table = StoredTable(spark, output_dir or work_folder(spark, "shadow-predictions"))
    predictions = table.replace(scored.drop("features"))
    by_day = predictions.groupBy(utc_day("requested_at").alias("request_day"))
    shift = F.col("new_prediction") - F.col("old_prediction")
    return by_day.agg(
        F.lit(old.getModelId()).cast("long").alias("old_model_id"),
        F.lit(new.getModelId()).cast("long").alias("new_model_id"),
        F.count("*").alias("n_requests"),
        F.count(shift).alias("n_scored"),
        F.avg(shift).alias("mean_shift"),
        F.avg(F.abs(shift)).alias("mean_abs_shift"),
        F.max(F.abs(shift)).alias("max_abs_shift"),
    )
