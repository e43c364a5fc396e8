"""Gradient descent for many hyperparameter trials in parallel, using shared precomputed moments."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.operators.moment_tables import column_moments
from slopefit.operators.moments import Moments
from slopefit.sources.files import work_folder

_BATCHINGS_PER_PASS = 64
_TRIALS_PER_TASK = 1000
_SCHEMA = "trial_id bigint, terms array<double>, initial_loss double, loss double"


def _batch_moments(
    df: DataFrame, columns: Sequence[str], id_col: str, batchings_df: DataFrame
) -> DataFrame:
    """Aggregate moments by `num_batches, salts, batch`, merging the batches that no trial uses."""
    output_dir = work_folder(df.sparkSession, "batch-moments")
    for chunk in batched(batchings_df.toLocalIterator(), _BATCHINGS_PER_PASS):
        configs = F.array(
            *(F.struct(*(F.lit(value).cast("long") for value in row)) for row in chunk)
        )
        exploded_df = df.select(
            id_col, *columns, F.inline(configs).alias(*batchings_df.columns)
        )
        batch_id = F.least(F.pmod(id_col, F.col("num_batches")), "reach").alias("batch")
        moments_df = column_moments(
            exploded_df, columns, ["num_batches", "salts", batch_id]
        )
        moments_df.write.mode("append").parquet(output_dir)
    return df.sparkSession.read.schema(moments_df.schema).parquet(output_dir)


def _fit_trials_vectorized(trials: pa.Table, moments: pa.Table) -> pa.Table:
    """Fit trials that share the same mini-batches, updating their models as a single matrix."""
    moments = moments.sort_by("batch").combine_chunks()
    batch_moments = Moments.from_arrow(moments.to_batches()[0])
    batch_ids = moments["batch"].to_pylist()
    global_moments = batch_moments.total()
    max_iters = trials["max_iter"].to_numpy()
    terms = np.zeros((len(trials), global_moments.width + 1))
    step_sizes = terms + trials["step_size"].to_numpy()[:, None]
    step_sizes[:, -1] *= trials["fit_intercept"].to_numpy()
    initial_loss = global_moments.gradient(terms).loss
    with np.errstate(over="ignore", invalid="ignore"):
        for epoch_start in range(0, max_iters.max(), trials["num_batches"][0].as_py()):
            for i, batch_id in enumerate(batch_ids):
                active = max_iters > epoch_start + batch_id
                terms[active] -= (
                    step_sizes[active] * batch_moments[i].gradient(terms[active]).slope
                )
        loss = global_moments.gradient(terms).loss
    result_columns = [trials["trial_id"], pa.array(list(terms)), initial_loss, loss]
    return pa.table(result_columns, ["trial_id", "terms", "initial_loss", "loss"])


def fit_trials(
    df: DataFrame, columns: Sequence[str], id_col: str, trials: DataFrame
) -> DataFrame:
    """Fit each trial on unscaled features, starting from zero with a constant step size.

    Args:
        columns: finite scalar feature columns, followed by the label. `df` must not be empty.
        id_col: step t uses the rows whose id is congruent to t modulo `num_batches`.
        trials: valid rows of `trial_id, step_size, max_iter, num_batches, fit_intercept`.

    Returns:
        A DataFrame with columns `trial_id, terms, initial_loss, loss`.
    """
    if trials.isEmpty():
        return df.sparkSession.createDataFrame([], _SCHEMA)
    trials = trials.withColumns(
        {name: F.col(name).cast("long") for name in ("max_iter", "num_batches")}
    )
    batchings_df = trials.groupBy("num_batches").agg(
        F.max("max_iter").alias("reach"),
        F.ceil(F.count("*") / _TRIALS_PER_TASK).alias("salts"),
    )
    moments = _batch_moments(df, columns, id_col, batchings_df)
    moments = moments.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted_df = trials.join(batchings_df, "num_batches")
    salted_df = salted_df.withColumn(
        "salt", F.pmod(F.xxhash64("trial_id"), F.col("salts"))
    )
    cogrouped = salted_df.groupBy("num_batches", "salt").cogroup(
        moments.groupBy("num_batches", "salt")
    )
    return cogrouped.applyInArrow(_fit_trials_vectorized, _SCHEMA)
