"""Train on one stream while scoring another with the latest published model.

The two queries share only a model registry, so they can run in different applications.

For point-in-time correctness, a model must not score a request older than its training data. Each
version therefore records its latest training timestamp and its predecessor: the model trained on
all earlier weeks. Live requests use the published version, and backlogged requests use the latest
predecessor that could have existed at the request time.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopefit.errors import NoTrainingRowsError, NoUsableModelError
from slopefit.functions.checks import all_finite
from slopefit.functions.dates import utc_week
from slopefit.functions.vectors import BAD_FEATURE, OK, linear_prediction
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.registry import ModelRegistry
from slopefit.operators.moment_tables import column_moments
from slopefit.operators.moments import Moments
from slopefit.plans.inputs import FEATURES, FEATURES_AND_LABEL
from slopefit.plans.scoring import NO_MODEL
from slopefit.sources.files import work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.streaming.runtime import (
    deduplicate_stream,
    make_idempotent_sink,
    start,
    stream_table,
)

_SCHEMA = (
    "request_id bigint, requested_at timestamp, status string, model_version int, n_train bigint, "
    "prediction double"
)
_MODEL_TYPE = "struct<version: int, n_train: bigint, terms: array<double>>"


def _lineage(registry: ModelRegistry) -> Iterator[tuple[int, dict]]:
    """Yield (version, metadata) for the published model, then its predecessors, one per week."""
    version = registry.published_version()
    while version:
        metadata = registry.details(version)
        yield version, metadata
        version = metadata.get("predecessor")


def start_trainer(
    observations: DataFrame,
    registry_path: str,
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Retrain on all data so far and publish the model after each micro-batch with valid rows."""
    registry = ModelRegistry(observations.sparkSession, registry_path)

    def train_and_publish(state_df: DataFrame, batch_id: int) -> None:
        weekly_stats = state_df.toArrow().sort_by("week").combine_chunks()
        if not weekly_stats.num_rows:
            return
        weekly_moments = Moments.from_arrow(weekly_stats.to_batches()[0])
        # Row counts only increase, so they identify models already fitted by earlier micro-batches.
        fitted_versions = {
            tuple(metadata.items()): version for version, metadata in _lineage(registry)
        }
        version = None
        for n_weeks, latest_ts in enumerate(
            weekly_stats["newest"].to_pylist(), start=1
        ):
            moments = weekly_moments[:n_weeks].total()
            metadata = {
                "n_train": int(moments.n),
                "newest_row": latest_ts,
                "predecessor": version,
            }
            version = fitted_versions.get(tuple(metadata.items())) or registry.register(
                GradientDescentRegression.converging().fitMoments(moments), **metadata
            )
        if version != registry.published_version():
            registry.publish(version)

    weekly_df = column_moments(
        observations.filter(all_finite(FEATURES_AND_LABEL)),
        FEATURES_AND_LABEL,
        [utc_week("received_at").alias("week")],
        extras=[F.max(F.unix_micros("received_at")).alias("newest")],
    )
    return start(
        weekly_df,
        train_and_publish,
        job_dir,
        interval,
        mode="complete",
        small_state=True,
    )


def versioned_predictions(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the scorer's output table, which records the model version of each prediction."""
    return StoredTable(spark, f"{job_dir}/predictions", _SCHEMA)


def start_scorer(
    requests: DataFrame,
    registry_path: str,
    job_dir: str,
    interval: str | None = None,
    before_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Score each request once, using the models published when its micro-batch is written.

    `status` is `no_model` for a request that predates every model, otherwise `bad_feature` or `ok`.
    `before_batch` runs before each write and may block, for example until a trainer has caught up.
    """
    spark = requests.sparkSession
    registry = ModelRegistry(spark, registry_path)
    output_table = versioned_predictions(spark, job_dir)
    load_model = lru_cache(maxsize=1024)(registry.load)

    def build_eligible_model_col(version: int, metadata: dict) -> Column:
        if load_model(version).numFeatures != len(FEATURES):
            raise NoUsableModelError(
                f"version {version} doesn't take {len(FEATURES)} features"
            )
        model = F.struct(
            *map(F.lit, [version, metadata.get("n_train"), load_model(version).terms])
        )
        predates_model = F.unix_micros("requested_at") <= F.lit(
            metadata.get("newest_row")
        )
        return F.when(predates_model, None).otherwise(model.cast(_MODEL_TYPE))

    def score_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        before_batch()
        candidates = [build_eligible_model_col(*entry) for entry in _lineage(registry)]
        with_model_df = batch_df.withColumn(
            "model", F.coalesce(*candidates, F.lit(None).cast(_MODEL_TYPE))
        )
        *weights, intercept = (
            F.col("model.terms")[i] for i in range(len(FEATURES) + 1)
        )
        status = F.when(F.isnull("model"), NO_MODEL).when(all_finite(FEATURES), OK)
        scored_df = with_model_df.select(
            "request_id",
            "requested_at",
            status.otherwise(BAD_FEATURE).alias("status"),
            F.col("model.version").alias("model_version"),
            "model.n_train",
            linear_prediction(FEATURES, weights, intercept).alias("prediction"),
        )
        output_table.append(scored_df, commit_metadata)
        output_table.consolidate()

    deduped_df = deduplicate_stream(
        requests.select("request_id", "requested_at", *FEATURES), "request_id"
    )
    return start(
        deduped_df, make_idempotent_sink(output_table, score_batch), job_dir, interval
    )


def stream_model_swap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the observation stream while concurrently scoring the request stream.

    The scorer waits for the trainer to catch up before writing, so the result doesn't depend on
    which query is faster. Passing the `output_dir` of an earlier run resumes both queries.
    """
    job_dir = output_dir or work_folder(spark, "model-swap")
    registry_path = f"{job_dir}/registry"
    scorer_dir = f"{job_dir}/scorer"
    observations = stream_table(spark, data_dir, "observations")
    requests = stream_table(spark, data_dir, "score_requests")
    trainer = start_trainer(observations, registry_path, f"{job_dir}/trainer")
    try:
        scorer = start_scorer(
            requests, registry_path, scorer_dir, before_batch=trainer.awaitTermination
        )
        scorer.awaitTermination()
        trainer.awaitTermination()
    finally:
        trainer.stop()
    if not ModelRegistry(spark, registry_path).published_version():
        raise NoTrainingRowsError("there are no usable observations")
    return versioned_predictions(spark, scorer_dir).read()
