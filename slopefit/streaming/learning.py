"""Online training on a stream of labelled rows.

A streaming aggregation maintains the running moments. It partially aggregates rows before the
shuffle and counts each exactly once, so the models are independent of arrival order and micro-batch
boundaries.
"""

import logging
from collections.abc import Iterator
from datetime import date
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slopefit.errors import NoUsableModelError
from slopefit.functions.checks import all_finite
from slopefit.functions.dates import utc_day
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.ml.registry import ModelRegistry
from slopefit.operators.group_fits import solve_groups
from slopefit.operators.moment_tables import collect_moments, column_moments
from slopefit.operators.moments import Moments
from slopefit.plans.inputs import FEATURES, FEATURES_AND_LABEL, TERM_COLUMNS
from slopefit.plans.per_source import source_moments
from slopefit.sources.files import work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.sources.tables import create_dataframe
from slopefit.streaming.runtime import (
    LatestByKey,
    make_idempotent_sink,
    start,
    stream_table,
)

_log = logging.getLogger(__name__)

_UPDATE_SCHEMA = f"received_day date, n bigint, mse_before double, {TERM_COLUMNS}"
_SOURCE_MODEL_SCHEMA = f"source_id bigint, n bigint, {TERM_COLUMNS}"


def daily_updates(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the online learner's table of daily test errors and updated coefficients."""
    return StoredTable(spark, f"{job_dir}/updates", _UPDATE_SCHEMA)


def model_after(
    spark: SparkSession, job_dir: str, day: date
) -> GradientDescentRegressionModel:
    """Load the model version that the online learner saved after the update for `day`."""
    version = (
        daily_updates(spark, job_dir).note.get("versions", {}).get(day.isoformat())
    )
    if version is None:
        raise NoUsableModelError(f"there was no update on {day}")
    return ModelRegistry(spark, f"{job_dir}/registry").load(version)


def _test_then_train(
    daily_moments: dict[date, Moments], terms: np.ndarray, step_size: float
) -> Iterator[tuple]:
    for day in sorted(daily_moments):
        gradient = daily_moments[day].gradient(terms)
        terms = terms - step_size * gradient.slope
        yield day, gradient.n, 2 * gradient.loss, *terms


def _get_unaffected_updates(
    table: StoredTable, daily_moments: dict[date, Moments]
) -> list[tuple]:
    """Return the stored updates before the earliest day that is new or has received more rows."""
    stored_updates = (
        sorted(map(tuple, table.read().collect())) if table.exists() else []
    )
    row_counts = ((day, daily_moments[day].n) for day in sorted(daily_moments))
    return list(
        takewhile(lambda update: update[:2] == next(row_counts), stored_updates)
    )


def start_online_descent(
    observations: DataFrame,
    job_dir: str,
    step_size: float = 0.5,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate the model on each day's rows, then take one gradient step on them.

    A day may span several micro-batches, so the state is one row of moments per day, and the steps
    are replayed from the earliest changed day. Each update is recorded in `daily_updates` and saved
    in the model registry at `job_dir/registry`, where the latest version is published.
    """
    spark = observations.sparkSession
    table = daily_updates(spark, job_dir)
    registry = ModelRegistry(spark, f"{job_dir}/registry")

    def update_model(state_df: DataFrame, note: dict) -> None:
        daily_moments = collect_moments(state_df, "day")
        updates = _get_unaffected_updates(table, daily_moments)
        days_to_replay = {
            day: daily_moments[day] for day in sorted(daily_moments)[len(updates) :]
        }
        terms = np.array(updates[-1][3:]) if updates else np.zeros(len(FEATURES) + 1)
        versions = dict(table.note.get("versions", {}))
        for update in _test_then_train(days_to_replay, terms, step_size):
            day, (*weights, intercept) = update[0].isoformat(), update[3:]
            model = GradientDescentRegressionModel.of(weights, intercept)
            versions[day] = registry.register(model, received_day=day)
            updates.append(update)
        if days_to_replay and np.isfinite(updates[-1][3:]).all():
            registry.publish(versions[max(versions)])
        elif days_to_replay:
            _log.warning(
                "the model has diverged and isn't published; lower the step size"
            )
        table.replace(
            create_dataframe(spark, updates, _UPDATE_SCHEMA),
            note | {"versions": versions},
        )

    valid_df = observations.filter(all_finite(FEATURES_AND_LABEL))
    moments_df = column_moments(
        valid_df, FEATURES_AND_LABEL, [utc_day("received_at").alias("day")]
    )
    sink = make_idempotent_sink(table, update_model)
    return start(moments_df, sink, job_dir, interval, mode="complete", small_state=True)


def source_models(spark: SparkSession, job_dir: str) -> LatestByKey:
    """Return the table holding the latest model for each source."""
    return LatestByKey(spark, f"{job_dir}/models", ["source_id"], _SOURCE_MODEL_SCHEMA)


def start_source_fits(
    observations: DataFrame,
    job_dir: str,
    ridge: float = 0.1,
    min_rows: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a ridge model per source. Each micro-batch refits only the sources with new rows."""
    spark = observations.sparkSession
    moments_df = source_moments(
        observations.filter(all_finite(FEATURES_AND_LABEL)), min_rows
    )
    sink = source_models(spark, job_dir).sink(
        lambda batch_df: solve_groups(batch_df, ["source_id"], len(FEATURES), ridge)
    )
    return start(moments_df, sink, job_dir, interval, mode="update")


def stream_online_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train online on the streamed observations and return each day's error and coefficients."""
    job_dir = output_dir or work_folder(spark, "online-descent")
    start_online_descent(
        stream_table(spark, data_dir, "observations"), job_dir
    ).awaitTermination()
    return daily_updates(spark, job_dir).read()


def stream_source_fits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one model per source from the streamed observations."""
    job_dir = output_dir or work_folder(spark, "source-fits")
    start_source_fits(
        stream_table(spark, data_dir, "observations"), job_dir
    ).awaitTermination()
    return source_models(spark, job_dir).rows()
