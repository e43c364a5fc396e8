"""Single-pass computation of moments for a narrow table and many random samples of it.

Samples are never materialised and input rows are never shuffled. Each task draws the number of
times each row occurs in each sample, then multiplies that count matrix by the rows' cross products.
Draws are seeded by a caller-supplied row hash, so they don't depend on task scheduling or retries.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidInputError, NoTrainingRowsError
from slopefit.operators.blocks import to_matrix
from slopefit.operators.moments import Moments

# Maximum number of tasks that merge per-partition sums before they are collected.
_MERGE_TASKS = 64

# Each draw is a 16-bit integer, so one 64-bit hash yields four draws.
_LEVELS = 1 << 16
_DRAWS_PER_HASH = 4

# Process rows in slices of about this many counts so that each slice fits in the CPU cache.
_COUNTS_PER_SLICE = 1 << 17


def _generate_uniform_draws(keys: np.ndarray, num_samples: int) -> np.ndarray:
    """Draw `num_samples` uniform uint16s per key with SplitMix64 (Steele, Lea and Flood, 2014)."""
    counters = np.arange(
        1, math.ceil(num_samples / _DRAWS_PER_HASH) + 1, dtype=np.uint64
    )
    bits = keys.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :num_samples]


def poisson_counts() -> np.ndarray:
    """Build a lookup table from uniform draws to Poisson(1) counts for bootstrap resampling."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    thresholds = np.rint(cdf * _LEVELS).astype(np.int64)
    return np.repeat(np.arange(12, dtype=np.uint8), np.diff(thresholds, prepend=0))


def bernoulli_counts(fraction: float) -> np.ndarray:
    """Build a lookup table from uniform draws to 0/1 counts that samples `fraction` of the rows."""
    return (np.arange(_LEVELS) < max(round(fraction * _LEVELS), 1)).astype(np.uint8)


class _Sums(NamedTuple):
    """Sums of z z^T with z = (row - centre, 1), first over all rows and then over each sample.

    `centre` is the mean of the aggregated rows; centring keeps the sums numerically stable.
    """

    centre: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    def around(self, centre: np.ndarray) -> np.ndarray:
        shift = np.eye(len(centre) + 1)
        shift[:-1, -1] = self.centre - centre
        return shift @ self.products @ shift.T

    def merge(self, other: "_Sums") -> "_Sums":
        row_counts = [self.products[0, -1, -1], other.products[0, -1, -1]]
        centre = np.average([self.centre, other.centre], axis=0, weights=row_counts)
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return _Sums(centre, *bounds, self.around(centre) + other.around(centre))


def _compute_sample_sums(
    batch: pa.RecordBatch, count_lookup: np.ndarray, num_samples: int
) -> _Sums:
    keys, *columns = (column.to_numpy() for column in batch.columns)
    matrix = np.array(columns)
    centre = matrix.mean(axis=1)
    augmented = np.vstack([matrix - centre[:, None], np.ones(len(keys))])
    row_idx, col_idx = np.triu_indices(len(augmented))
    cross_products = augmented[row_idx] * augmented[col_idx]
    slice_size = max(_COUNTS_PER_SLICE // num_samples, 1)
    sample_sums = sum(
        cross_products[:, i : i + slice_size]
        @ count_lookup.take(
            _generate_uniform_draws(keys[i : i + slice_size], num_samples)
        )
        for i in range(0, len(keys), slice_size)
    )
    products = np.empty((num_samples + 1, len(augmented), len(augmented)))
    sums = np.vstack([cross_products.sum(axis=1), sample_sums.T])
    products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = sums
    return _Sums(centre, matrix.min(axis=1), matrix.max(axis=1), products)


def _merge_partial_sums(batch: pa.RecordBatch) -> _Sums:
    centres, lows, highs, products = map(to_matrix, batch.columns)
    dim = centres.shape[1] + 1
    product_matrices = products.reshape(len(batch), -1, dim, dim)
    return reduce(_Sums.merge, map(_Sums, centres, lows, highs, product_matrices))


def _sum_partitions(
    df: DataFrame, aggregate_batch: Callable[[pa.RecordBatch], _Sums]
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = map(aggregate_batch, filter(len, batches))
        if first := next(partial_sums, None):
            total = reduce(_Sums.merge, partial_sums, first)
            yield pa.record_batch(
                [pa.array([field.ravel()]) for field in total], _Sums._fields
            )

    return df.mapInArrow(
        sum_batches, ", ".join(f"{name} array<double>" for name in _Sums._fields)
    )


def sampled_moments(
    df: DataFrame,
    columns: Sequence[str],
    key: Column,
    count_lookup: np.ndarray,
    num_samples: int,
) -> tuple[Moments, Moments]:
    """Return the global moments and stacked per-sample moments of finite-valued columns.

    `key` is a 64-bit hash; rows with the same key are sampled together. `count_lookup` comes from
    `poisson_counts` or `bernoulli_counts`.
    """
    keyed_df = df.select(key.alias("_key"), *columns)
    partial_df = _sum_partitions(
        keyed_df, lambda batch: _compute_sample_sums(batch, count_lookup, num_samples)
    )
    shuffled_df = partial_df.withColumn(
        "lane", F.spark_partition_id() % _MERGE_TASKS
    ).repartition("lane")
    collected = (
        _sum_partitions(shuffled_df.drop("lane"), _merge_partial_sums)
        .toArrow()
        .combine_chunks()
    )
    if not collected.num_rows:
        raise NoTrainingRowsError("there are no rows to sample")
    centre, low, high, products = _merge_partial_sums(collected.to_batches()[0])
    if not np.isfinite(products).all():
        raise InvalidInputError("some values are too large to be squared")
    moments = Moments.from_products(products, centre)
    global_moments = Moments(
        moments.n[0], moments.weight[0], moments.mean[0], moments.scatter[0], low, high
    )
    return global_moments, moments[1:]
