"""Loss and gradient computation for linear models in a single distributed pass.

A model is a vector of `terms`: one weight per feature, followed by the intercept. Partitions emit
partial sums that are divided only after merging, so uneven partition sizes don't bias the means.

The column-based and block-based implementations return sums in the same order: row count, total
weight, loss, loss minus that of the all-zero model, and one gradient entry per term.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.functions.vectors import weighted_sum
from slopefit.operators.blocks import to_block, merge_sums, partition_sums, row_weights

LEADING_SUMS = 4


class Gradient(NamedTuple):
    """The mean loss over `n` rows and its gradient with respect to the terms.

    For Huber loss, `above_zero` is `loss` minus the loss of the all-zero model. The difference is
    computed per row, so it stays precise when an outlier label dominates `loss`.
    """

    n: int
    loss: float
    slope: np.ndarray
    above_zero: float = 0.0

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> "Gradient | None":
        """Build a gradient from aggregated sums, or return None if the row count is zero."""
        n, weight, loss, loss_delta = sums[:LEADING_SUMS]
        if not n:
            return None
        return cls(
            int(n), loss / weight, sums[LEADING_SUMS:] / weight, loss_delta / weight
        )


def _huber_loss_delta[T: (Column, np.ndarray)](
    prediction: T, label: T, clipped: T, baseline: T
) -> T:
    """Return a row's Huber loss minus its loss at a prediction of 0.

    `clipped` and `baseline` are the clipped residuals at `prediction` and at 0. When they are
    equal, the label cancels exactly.
    """
    return clipped * prediction - (clipped - baseline) * (
        label + (clipped + baseline) * 0.5
    )


def column_sums(
    df: DataFrame,
    feature_cols: Sequence[str],
    terms: Sequence[float],
    label_col: str | None = "label",
    threshold: float = math.inf,
    weight_col: str | None = None,
) -> DataFrame:
    """Aggregate the loss and gradient over scalar columns into one row with a `sums` array.

    Uses Huber loss: r^2/2 up to `threshold` and linear beyond it. If `label_col` is None, all
    labels are treated as 0.
    """
    *weights, intercept = map(float, terms)
    prediction = F.col("_prediction")
    label = F.col(label_col) if label_col else F.lit(0.0)
    residual = clipped = F.col("_residual")

    def sum_rows(value: Column) -> Column:
        return F.sum(value * F.col(weight_col) if weight_col else value)

    loss_delta = F.lit(0.0)
    if threshold < math.inf:
        clipped, baseline = (
            F.greatest(F.least(value, F.lit(threshold)), F.lit(-threshold))
            for value in (residual, -label)
        )
        loss_delta = sum_rows(_huber_loss_delta(prediction, label, clipped, baseline))
    n = F.count("*").cast("double")
    leading_sums = (
        n,
        F.sum(weight_col) if weight_col else n,
        sum_rows(clipped * (residual - clipped * 0.5)),
    )
    grad_sums = [sum_rows(clipped * F.col(name)) for name in feature_cols]
    sums = F.array(*leading_sums, loss_delta, *grad_sums, sum_rows(clipped))
    predictions = df.withColumn(
        "_prediction", weighted_sum(feature_cols, weights) + intercept
    )
    return predictions.withColumn("_residual", prediction - label).agg(
        sums.alias("sums")
    )


def make_block_aggregator(
    terms: np.ndarray, label_col: str | None = "label", threshold: float = math.inf
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that computes the loss and gradient sums for a dense or sparse block.

    Equivalent to `column_sums`, using matrix products: r = X w + b - y, then X^T r.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = to_block(batch, len(terms) - 1)
        weight = row_weights(batch)
        label = batch[label_col].to_numpy() if label_col else 0.0
        prediction = block.times(terms[:-1]) + terms[-1]
        residual = prediction - label
        clipped = np.clip(residual, -threshold, threshold)
        multipliers = weight * clipped
        leading_sums = [
            len(batch),
            weight.sum(),
            multipliers @ (residual - clipped * 0.5),
            0.0,
        ]
        if threshold < math.inf:
            baseline = np.clip(-label, -threshold, threshold)
            leading_sums[-1] = weight @ _huber_loss_delta(
                prediction, label, clipped, baseline
            )
        return np.concatenate(
            [leading_sums, block.column_sums(multipliers), [multipliers.sum()]]
        )

    return aggregate_batch


def _mean_gradient_columns(sums: Column, width: int) -> list[Column]:
    weight = F.nullif(F.get(sums, 1), F.lit(0.0))
    grad_sums = F.slice(sums, LEADING_SUMS + 1, width)
    return [
        F.get(sums, 0).cast("long").alias("n"),
        (F.get(sums, 2) / weight).alias("loss"),
        F.when(weight > 0, F.transform(grad_sums, lambda total: total / weight)).alias(
            "grad"
        ),
        (F.get(sums, LEADING_SUMS + width) / weight).alias("grad_intercept"),
    ]


def gradient_by_columns(
    df: DataFrame,
    feature_cols: Sequence[str],
    weights: Sequence[float],
    intercept: float = 0.0,
    label_col: str = "label",
) -> DataFrame:
    """Return one row of `n, loss, grad, grad_intercept` for the squared loss mean(r^2)/2.

    Input values must be finite.
    """
    sums_df = column_sums(df, feature_cols, [*weights, intercept], label_col)
    return sums_df.select(_mean_gradient_columns(F.col("sums"), len(weights)))


def gradient_by_blocks(
    df: DataFrame,
    weights: Sequence[float],
    intercept: float = 0.0,
    features_col: str = "features",
    label_col: str = "label",
) -> DataFrame:
    """Compute the `gradient_by_columns` result for valid numeric arrays using matrix products."""
    input_df = df.select(
        F.col(features_col).alias("values"), F.col(label_col).alias("label")
    )
    totals = merge_sums(
        partition_sums(input_df, make_block_aggregator(np.array([*weights, intercept])))
    )
    # At this point the row count depends only on the number of terms, not on the input size.
    by_slot = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "total"))).alias("sum")
    )
    slots = F.sequence(F.lit(0), F.lit(LEADING_SUMS + len(weights)))
    sums = F.transform(slots, lambda slot: F.coalesce(F.col("sum")[slot], F.lit(0.0)))
    return by_slot.select(sums.alias("sums")).select(
        _mean_gradient_columns(F.col("sums"), len(weights))
    )
