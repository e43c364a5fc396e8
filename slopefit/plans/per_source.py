"""Per-source model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.vectors import linear_prediction
from slopefit.operators.group_fits import (
    fit_groups_by_descent,
    solve_groups,
    term_names,
)
from slopefit.operators.joins import lookup_join
from slopefit.operators.moment_tables import column_moments, total_moments
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    distinct_requests,
    require_unique_fit,
    usable_observations,
)
from slopefit.sources.files import materialize, work_folder
from slopefit.sources.stored_table import StoredTable


def source_moments(df: DataFrame, min_rows: int) -> DataFrame:
    """Compute moments per non-null source with at least `min_rows` rows (batch or streaming)."""
    non_null_df = df.filter(F.isnotnull("source_id"))
    return column_moments(non_null_df, FEATURES_AND_LABEL, ["source_id"]).filter(
        F.col("n") >= min_rows
    )


def score_by_source(
    requests: DataFrame, train_df: DataFrame, min_rows: int
) -> DataFrame:
    """Score requests with per-source least-squares models, falling back to the global model."""
    moments = materialize(
        column_moments(train_df, FEATURES_AND_LABEL, ["source_id"]), "moments"
    )
    global_moments = require_unique_fit(total_moments(moments))
    eligible_sources = moments.filter(
        F.isnotnull("source_id") & (F.col("n") >= min_rows)
    )
    source_models = solve_groups(eligible_sources, ["source_id"], len(FEATURES))
    joined = lookup_join(
        requests, materialize(source_models, "source-models"), "source_id"
    )
    *weights, intercept = (
        F.coalesce(name, F.lit(fallback))
        for name, fallback in zip(
            term_names(len(FEATURES)), global_moments.least_squares().tolist()
        )
    )
    return joined.select(
        "request_id",
        F.when(F.isnull("n"), "overall").otherwise("source").alias("model_scope"),
        F.coalesce("n", F.lit(int(global_moments.n))).alias("n_train"),
        linear_prediction(FEATURES, weights, intercept).alias("prediction"),
    )


def per_source_fit(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = 10,
    steps: int = 20,
    step_size: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize and run gradient descent per source, then store the models by `source_id`."""
    moments = source_moments(usable_observations(spark, data_dir), min_rows)
    models = fit_groups_by_descent(
        moments, ["source_id"], len(FEATURES), steps, step_size
    )
    return StoredTable(
        spark, output_dir or work_folder(spark, "source-models")
    ).replace(models)


def per_source_scoring(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Score each request with its source's model, or the global model if data is insufficient."""
    requests = distinct_requests(spark, data_dir, "source_id")
    return score_by_source(requests, usable_observations(spark, data_dir), min_rows)
