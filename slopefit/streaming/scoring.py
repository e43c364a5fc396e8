"""Score a stream of requests with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.plans.scoring import export_active_model, score_requests
from slopefit.sources.files import work_folder
from slopefit.streaming.runtime import deduplicate_stream, start, stream_table

_OUTPUT_SCHEMA = (
    "request_id bigint, requested_at timestamp, model_id bigint, prediction double"
)


def start_scoring(
    requests: DataFrame, model_path: str, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append one prediction per request id to `job_dir/predictions`."""
    model = GradientDescentRegressionModel.load(model_path)
    scored_df = score_requests(requests, model).select(
        "request_id", "requested_at", "model_id", "prediction"
    )
    deduped_df = deduplicate_stream(scored_df, "request_id")
    return start(deduped_df, f"{job_dir}/predictions", job_dir, interval)


def read_predictions(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the predictions from all committed micro-batches."""
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{job_dir}/predictions")


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the request stream with the active model, writing each prediction exactly once."""
    job_dir = output_dir or work_folder(spark, "stream-scoring")
    model_path = export_active_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    start_scoring(requests, model_path, job_dir).awaitTermination()
    return read_predictions(spark, job_dir)
