"""Monitor the served model's error over sliding event-time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopefit.functions.checks import all_finite
from slopefit.functions.dates import to_micros, micros_between
from slopefit.functions.metrics import mae, rmse
from slopefit.plans.inputs import FEATURES_AND_LABEL, served_residual
from slopefit.sources.files import work_folder
from slopefit.streaming.runtime import LatestByKey, start, stream_table

_SCHEMA = (
    "window_start timestamp, n_on_time bigint, n_late bigint, rmse double, mae double"
)


def window_metrics(spark: SparkSession, job_dir: str) -> LatestByKey:
    """Return the table of current row counts and error metrics for each window."""
    return LatestByKey(spark, f"{job_dir}/windows", ["window_start"], _SCHEMA)


def start_window_error(
    observations: DataFrame,
    job_dir: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    late_after: timedelta = timedelta(hours=48),
    interval: str | None = None,
) -> StreamingQuery:
    """Compute error metrics for on-time rows and count late rows, windowed by `observed_at`.

    Lateness is based on each row's delay from `observed_at` to `received_at`. There is no
    watermark, since it would depend on micro-batch boundaries and drop late rows without counting
    them. The state is only a few numbers per window.
    """
    spark = observations.sparkSession
    valid_df = observations.filter(
        all_finite(FEATURES_AND_LABEL) & F.isnotnull("observed_at")
    )
    is_late = micros_between("observed_at", "received_at") > to_micros(late_after)
    residuals_df = valid_df.withColumns(
        {"late": is_late, "residual": F.when(~is_late, served_residual())}
    )
    by_window = residuals_df.groupBy(
        F.window("observed_at", length, slide)["start"].alias("window_start")
    )
    metrics_df = by_window.agg(
        F.count_if(~F.col("late")).alias("n_on_time"),
        F.count_if("late").alias("n_late"),
        rmse(F.col("residual")).alias("rmse"),
        mae(F.col("residual")).alias("mae"),
    )
    sink = window_metrics(spark, job_dir).sink()
    return start(metrics_df, sink, job_dir, interval, mode="update", small_state=True)


def stream_window_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track model error on the observation stream in 24-hour windows that slide every 6 hours."""
    job_dir = output_dir or work_folder(spark, "window-error")
    start_window_error(
        stream_table(spark, data_dir, "observations"), job_dir
    ).awaitTermination()
    return window_metrics(spark, job_dir).rows()
