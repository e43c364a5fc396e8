"""End-to-end training jobs, from raw input to a saved model."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopefit.functions.checks import all_finite, is_finite
from slopefit.functions.vectors import BAD_FEATURE, BAD_LABEL, feature_array
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.features import FeatureAssembler
from slopefit.ml.imputer import MeanImputer
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.ml.summaries import RegressionSummary, TrainingSummary
from slopefit.plans.inputs import (
    FEATURES,
    FEATURES_AND_LABEL,
    TERM_COLUMNS,
    distinct_requests,
    is_held_out,
    require_unique_fit,
    usable_observations,
)
from slopefit.sources.files import SharedPath, work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.sources.tables import (
    read_table,
    create_dataframe,
    require_columns,
    table_path,
)
from slopefit.sources.text_lines import MALFORMED, USED, parse_lines

MATRIX_SCHEMA = "x0 double, x1 double, x2 double, label double"


class TrainingResult(NamedTuple):
    """The reloaded model, its training summary and the number of quarantined rows."""

    model: GradientDescentRegressionModel
    summary: TrainingSummary
    n_quarantined: int


def _quarantine_and_train(
    valid_df: DataFrame,
    invalid_df: DataFrame,
    estimator: GradientDescentRegression,
    model_path: str,
    quarantine_path: str,
) -> TrainingResult:
    spark = valid_df.sparkSession
    if SharedPath(spark, model_path).exists():
        raise FileExistsError(f"{model_path} already exists")
    quarantined = StoredTable(spark, quarantine_path).replace(invalid_df)
    model = estimator.fit(valid_df)
    model.save(model_path)
    loaded_model = GradientDescentRegressionModel.load(model_path)
    return TrainingResult(loaded_model, model.summary, quarantined.count())


def train_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    quarantine_path: str,
    feature_cols: Sequence[str] = FEATURES,
    estimator: GradientDescentRegression | None = None,
) -> TrainingResult:
    """Train on a Parquet table and save the model to a new directory.

    Rows with a non-finite feature or label are written to the table at `quarantine_path` with a
    `reason`. `estimator` holds the training parameters; the default converges to the least-squares
    solution. No model is saved if there are no valid rows or training diverges.
    """
    estimator = estimator or GradientDescentRegression.converging()
    df = spark.read.parquet(input_path)
    required_cols = [*feature_cols, estimator.getLabelCol()]
    require_columns(df, required_cols)
    is_valid = all_finite(required_cols)
    vector_col = estimator.getFeaturesCol()
    reason = F.when(all_finite(feature_cols), BAD_LABEL).otherwise(BAD_FEATURE)
    valid_df = (
        df.filter(is_valid)
        .drop(vector_col)
        .select("*", feature_array(feature_cols, vector_col))
    )
    invalid_df = df.filter(~is_valid).withColumn("reason", reason)
    return _quarantine_and_train(
        valid_df, invalid_df, estimator, model_path, quarantine_path
    )


def train_lines(
    lines: DataFrame, model_path: str, quarantine_path: str, schema: str = MATRIX_SCHEMA
) -> TrainingResult:
    """Train on `file_name, line_no, raw_text` rows, using the last parsed field as the label.

    Malformed lines are written to `quarantine_path`; headers and blank lines are skipped.
    """
    *feature_cols, label_col = StructType.fromDDL(schema).names
    parsed = parse_lines(lines, schema)
    valid_df = parsed.filter(F.col("status") == USED).select(
        feature_array(feature_cols), label_col
    )
    invalid_df = parsed.filter(F.col("status") == MALFORMED).select(
        "file_name", "line_no", "raw_text"
    )
    estimator = GradientDescentRegression.converging(labelCol=label_col)
    return _quarantine_and_train(
        valid_df, invalid_df, estimator, model_path, quarantine_path
    )


def regression_chain(
    feature_cols: Sequence[str],
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> Pipeline:
    """Build an ML pipeline that assembles a feature vector and fits a model by gradient descent."""
    estimator = GradientDescentRegression.converging(
        labelCol=label_col, predictionCol=prediction_col
    )
    return Pipeline(stages=[FeatureAssembler(inputCols=feature_cols), estimator])


def train_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid observations, train on the rest, then save and summarize the model."""
    base_dir = output_dir or work_folder(spark, "training")
    input_path = table_path(data_dir, "observations")
    model, summary, n_quarantined = train_table(
        spark, input_path, f"{base_dir}/model", f"{base_dir}/quarantine"
    )
    return create_dataframe(
        spark,
        [
            (
                *model.terms,
                summary.rootMeanSquaredError,
                summary.numInstances,
                n_quarantined,
            )
        ],
        f"{TERM_COLUMNS}, rmse double, n_used bigint, n_quarantined bigint",
    )


def train_from_text_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the text matrix, quarantine malformed lines, and train and save a model on the rest."""
    base_dir = output_dir or work_folder(spark, "text-training")
    lines = read_table(spark, data_dir, "matrix_lines")
    model, summary, n_malformed = train_lines(
        lines, f"{base_dir}/model", f"{base_dir}/quarantine"
    )
    n_skipped = lines.count() - summary.numInstances - n_malformed
    return create_dataframe(
        spark,
        [(*model.terms, summary.numInstances, n_skipped, n_malformed)],
        f"{TERM_COLUMNS}, n_used bigint, n_skipped bigint, n_malformed bigint",
    )


def fit_transform_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the pipeline on a time-based split, save and reload it, then score the holdout set."""
    path = output_dir or work_folder(spark, "chain")
    observations = read_table(spark, data_dir, "observations")
    train_df = observations.filter(~is_held_out() & all_finite(FEATURES_AND_LABEL))
    regression_chain(FEATURES).fit(train_df).save(path)
    scored = PipelineModel.load(path).transform(observations.filter(is_held_out()))
    label = F.when(is_finite("label"), F.col("label")).alias("label")
    return scored.select("obs_id", label, "prediction")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a time-based split; report train and test metrics and coefficient standard errors."""

    def get_metrics(summary: TrainingSummary | RegressionSummary) -> tuple:
        mse_and_rmse = summary.meanSquaredError, summary.rootMeanSquaredError
        return (
            summary.numInstances,
            *mse_and_rmse,
            summary.meanAbsoluteError,
            summary.r2,
        )

    df = usable_observations(spark, data_dir)
    model = GradientDescentRegression.converging().fit(df.filter(~is_held_out()))
    standard_errors = model.summary.coefficientStandardErrors
    test_summary = model.evaluate(df.filter(is_held_out()))
    return create_dataframe(
        spark,
        [
            ("train", *get_metrics(model.summary), *standard_errors),
            ("test", *get_metrics(test_summary), *[None] * len(standard_errors)),
        ],
        "row_set string, n bigint, mse double, rmse double, mae double, r2 double, "
        "se_w0 double, se_w1 double, se_w2 double, se_intercept double",
    )


def impute_train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an imputation and regression pipeline, then reload it to score all requests."""
    path = output_dir or work_folder(spark, "imputing-chain")
    labelled = read_table(spark, data_dir, "observations").filter(is_finite("label"))
    stages = [MeanImputer(inputCols=FEATURES), *regression_chain(FEATURES).getStages()]
    pipeline_model = Pipeline(stages=stages).fit(labelled)
    require_unique_fit(pipeline_model.stages[-1].summary.moments)
    pipeline_model.save(path)
    scored = PipelineModel.load(path).transform(distinct_requests(spark, data_dir))
    return scored.select("request_id", "n_filled", *FEATURES, "prediction")
