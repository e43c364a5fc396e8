"""Model evaluation on labelled data."""

import math
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from slopefit.functions.metrics import regression_metrics
from slopefit.functions.vectors import weighted_sum
from slopefit.operators.blocks import block_sums, to_matrix
from slopefit.operators.joins import MAX_BROADCAST_BYTES, estimate_table_bytes
from slopefit.sources.files import work_folder
from slopefit.sources.tables import create_dataframe

# With more models per pass, codegen would no longer compile the aggregates into a single function.
_MODELS_PER_PASS = 16

# Approximate number of residuals a task holds in memory at a time.
_RESIDUALS_PER_SLICE = 1 << 18

_METRICS_SCHEMA = (
    "terms array<double>, n bigint, mse double, rmse double, mae double, r2 double"
)


def evaluate(
    predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row of `n, mse, rmse, mae, r2`, ignoring rows missing a label or prediction."""
    label = F.col(label_col)
    valid_df = predictions.dropna(subset=[label_col, prediction_col])
    return valid_df.agg(*regression_metrics(label - F.col(prediction_col), label))


def evaluate_models(
    df: DataFrame,
    feature_cols: Sequence[str],
    models: Sequence[Sequence[float]],
    label_col: str = "label",
) -> list[Row]:
    """Compute the `evaluate` metrics for each model, given as weights followed by an intercept.

    Small batches of models are inlined as literals in one aggregation. For a large number of
    models, use `evaluate_catalog`.
    """
    label = F.col(label_col)
    results = []
    for model_batch in batched(models, _MODELS_PER_PASS):
        residuals = {
            f"_residual{index}": label
            - (weighted_sum(feature_cols, weights) + intercept)
            for index, (*weights, intercept) in enumerate(model_batch)
        }
        metrics = (
            F.struct(*regression_metrics(F.col(name), label)) for name in residuals
        )
        results.extend(df.withColumns(residuals).agg(*metrics).first())
    return results


def _evaluate_model_batch(df: DataFrame, models: np.ndarray) -> list[tuple]:
    """Evaluate every row of `models` in a single pass. The label is the last column of `df`."""
    rows_per_slice = max(_RESIDUALS_PER_SLICE // len(models), 1)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        sums = np.zeros((2, len(models)))
        for chunk in np.split(
            matrix, range(rows_per_slice, len(matrix), rows_per_slice)
        ):
            errors = np.abs(
                chunk[:, -1:] - (chunk[:, :-1] @ models[:, :-1].T + models[:, -1])
            )
            sums += [np.square(errors).sum(axis=0), errors.sum(axis=0)]
        return np.append(len(matrix), sums)

    label = F.col(df.columns[-1])
    observation = Observation()
    variance_expr = F.when(F.min(label) < F.max(label), F.var_pop(label)).alias(
        "variance"
    )
    sums = block_sums(
        df.observe(observation, variance_expr), aggregate_batch, 1 + 2 * len(models)
    )
    if not (n := int(sums[0])):
        return []
    variance = observation.get["variance"]
    return [
        (terms, n, mse, math.sqrt(mse), mae, 1 - mse / variance if variance else None)
        for terms, mse, mae in zip(
            models.tolist(), *(sums[1:].reshape(2, -1) / n).tolist()
        )
    ]


def evaluate_catalog(
    df: DataFrame,
    columns: Sequence[str],
    catalog: DataFrame,
    batch_bytes: int = MAX_BROADCAST_BYTES // 4,
) -> DataFrame:
    """Add the `evaluate` metrics to `catalog`, whose `terms` column holds weights and an intercept.

    `columns` lists the features, which must be finite, followed by the label. Models are
    deduplicated and sent to tasks in batches with an estimated size of `batch_bytes` (by default,
    over 100,000 narrow models). Each batch takes one pass of matrix multiplications. The result
    is empty if `df` is empty.
    """
    spark = df.sparkSession
    metrics_path = work_folder(df.sparkSession, "model-errors")
    models_df = catalog.select("terms").distinct()
    num_batches = max(math.ceil(estimate_table_bytes(models_df) / batch_bytes), 1)
    for i in range(num_batches):
        models = models_df.filter(
            F.pmod(F.xxhash64("terms"), num_batches) == i
        ).toArrow()["terms"]
        metrics = []
        if len(models):
            metrics = _evaluate_model_batch(
                df.select(*columns), to_matrix(models.combine_chunks())
            )
        create_dataframe(spark, metrics, _METRICS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(metrics_path)
    return catalog.join(
        spark.read.schema(_METRICS_SCHEMA).parquet(metrics_path), "terms"
    )
