"""Feedback training on scoring requests joined to their delayed labels."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.checks import all_finite
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    HOLDOUT_START,
    TERM_COLUMNS,
    uniquely_fitted_moments,
)
from slopefit.sources.files import SharedPath, work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.sources.tables import read_table, create_dataframe


def labelled_as_of(
    requests_df: DataFrame, outcomes_df: DataFrame, cutoff: str
) -> DataFrame:
    """Join deduplicated requests to their latest `label`, using only records before `cutoff`.

    `has_outcome` distinguishes requests with no outcome from those whose latest label is null. Both
    sides are reduced to one row per request before the join, so it has no hot key.
    """
    cutoff_ts = F.to_timestamp_ltz(F.lit(cutoff))
    features_df = requests_df.filter(F.col("requested_at") < cutoff_ts).select(
        "request_id", *FEATURES
    )
    latest_label = F.max_by("label", F.struct("reported_at", "outcome_id")).alias(
        "label"
    )
    labels = outcomes_df.filter(F.col("reported_at") < cutoff_ts).groupBy("request_id")
    labels = labels.agg(latest_label, F.lit(True).alias("has_outcome"))
    joined_df = features_df.dropDuplicates(["request_id"]).join(
        labels, "request_id", "left"
    )
    return joined_df.fillna({"has_outcome": False})


def train_from_feedback(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the requests labelled as of `cutoff`, then train a model on them and save it.

    Writes the rows to the `training` table and the model to `model`, both under `output_dir`.
    """
    base_dir = output_dir or work_folder(spark, "feedback-training")
    if SharedPath(spark, f"{base_dir}/model").exists():
        raise FileExistsError(f"{base_dir}/model already exists")
    tables = (
        read_table(spark, data_dir, name) for name in ("score_requests", "outcomes")
    )
    is_usable = all_finite(FEATURES_AND_LABEL)
    counts = Observation()
    observed_df = labelled_as_of(*tables, cutoff).observe(
        counts,
        F.count_if(F.col("has_outcome") & ~is_usable).alias("bad"),
        F.count_if(~F.col("has_outcome")).alias("unlabelled"),
    )
    train_df = observed_df.filter(is_usable).drop("has_outcome")
    moments = uniquely_fitted_moments(
        StoredTable(spark, f"{base_dir}/training").replace(train_df)
    )
    model = GradientDescentRegression.converging().fitMoments(moments)
    model.save(f"{base_dir}/model")
    return create_dataframe(
        spark,
        [(*model.terms, int(moments.n), counts.get["bad"], counts.get["unlabelled"])],
        f"{TERM_COLUMNS}, n_used bigint, n_bad bigint, n_unlabelled bigint",
    )
