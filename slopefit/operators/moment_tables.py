"""Spark aggregations that compute moments.

A moment table has key columns followed by the fields of `Moments`. Every aggregation here uses a
map-side combine, so even a heavily skewed group shuffles only one row per partition.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidInputError
from slopefit.operators.blocks import (
    row_weights,
    split_by_part,
    to_matrix,
    unpack_blocks,
)
from slopefit.operators.moments import Moments

MOMENT_COLUMNS = ("n", "weight", "mean", "scatter", "low", "high")
_SCHEMA = (
    "n bigint, weight double, mean array<double>, scatter array<double>, "
    "low array<double>, high array<double>"
)

# Approximate number of tasks that merge partial moments before they are collected, so that no
# single task or process reads a matrix from every partition.
_MERGE_TASKS = 64


def _unweighted_aggregates(
    columns: Sequence[str],
) -> tuple[Column, list[Column], list[Column]]:
    """Build unweighted aggregates: total weight, means and the scatter matrix's upper triangle."""
    n = F.count("*").cast("double")
    scatter = [
        n * (F.var_pop(col_a) if col_a == col_b else F.covar_pop(col_a, col_b))
        for col_a, col_b in combinations_with_replacement(columns, 2)
    ]
    return n, list(map(F.avg, columns)), scatter


def _weighted_aggregates(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> tuple[Column, list[Column], list[Column]]:
    """Build weighted aggregates: total weight, means and the scatter matrix's upper triangle.

    Spark has no weighted covariance. Plain sums are numerically stable only when centred on the
    weighted means, so those are computed in an initial pass.
    """
    total_weight = F.sum(weight)
    initial_means = df.agg(
        *(F.sum(weight * F.col(name)) / total_weight for name in columns)
    ).first()
    centres = [mean or 0.0 for mean in initial_means]
    centred = [F.col(name) - centre for name, centre in zip(columns, centres)]
    sums = [F.sum(weight * value) for value in centred]
    means = [
        F.try_divide(col_sum, total_weight) + centre
        for col_sum, centre in zip(sums, centres)
    ]
    scatter = [
        F.sum(weight * centred[i] * centred[j])
        - F.try_divide(sums[i], total_weight) * sums[j]
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    ]
    return total_weight, means, scatter


def column_moments(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[Column | str] = (),
    weight_col: str | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute a moment table with one row per group from a few finite scalar columns.

    The label must be last in `columns`. Only built-in aggregates are used, and the unweighted case
    also supports streaming DataFrames. `extras` are additional aggregate expressions.
    """
    if weight_col:
        weight, means, scatter = _weighted_aggregates(df, columns, F.col(weight_col))
    else:
        weight, means, scatter = _unweighted_aggregates(columns)
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        weight.alias("weight"),
        F.array(*means).alias("mean"),
        F.array(*scatter).alias("scatter"),
        F.array(*map(F.min, columns)).alias("low"),
        F.array(*map(F.max, columns)).alias("high"),
        *extras,
    )
    return moments_df if keys else moments_df.filter("n > 0")


def _reduce_partitions(
    df: DataFrame, compute_moments: Callable[[pa.RecordBatch], Moments]
) -> DataFrame:
    """Compute one row of moments per partition and `part`, with one block in memory at a time."""
    part_type = "string" if dict(df.dtypes)["part"] == "string" else "bigint"

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int | str, Moments] = {}
        for batch in batches:
            for part, block in split_by_part(batch):
                moments = compute_moments(block)
                totals[part] = (
                    Moments.merge([totals[part], moments])
                    if part in totals
                    else moments
                )
        if totals:
            records = [
                {"part": part, **moments.to_record()}
                for part, moments in totals.items()
            ]
            yield pa.RecordBatch.from_pylist(records)

    return df.mapInArrow(reduce_partition, f"part {part_type}, {_SCHEMA}")


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    def compute_moments(block: pa.RecordBatch) -> Moments:
        matrix = np.column_stack(
            [to_matrix(block["values"]), block["label"].to_numpy()]
        )
        return Moments.of(matrix, row_weights(block))

    return Moments.merge([compute_moments(block) for block in unpack_blocks(batch)])


def _merge_block_moments(block: pa.RecordBatch) -> Moments:
    return Moments.from_arrow(block).total()


def _merge_partial_moments(partial_df: DataFrame, num_parts: int) -> DataFrame:
    num_salts = math.ceil(_MERGE_TASKS / num_parts)
    salted_df = partial_df.withColumn(
        "lane", F.spark_partition_id() % num_salts
    ).repartition("part", "lane")
    return _reduce_partitions(salted_df, _merge_block_moments)


def block_moments(df: DataFrame, num_parts: int = 1) -> DataFrame:
    """Compute a moment table for dense vectors using the matrix product X^T X on blocks of rows.

    Args:
        df: valid rows with `values, label, part` and optionally `weight`; packed or unpacked.
        num_parts: the number of possible `part` values. The result has a few rows for each.
    """
    return _merge_partial_moments(
        _reduce_partitions(df, _compute_batch_moments), num_parts
    )


def merge_moments(moments_df: DataFrame, part: Column) -> DataFrame:
    """Merge the rows of a moment table into one per value of `part`, an integer or a string."""
    keyed_df = moments_df.select(part.alias("part"), *MOMENT_COLUMNS)
    partial_df = _reduce_partitions(keyed_df, _merge_block_moments)
    return _reduce_partitions(partial_df.repartition("part"), _merge_block_moments)


def collect_moments(moments_df: DataFrame, key: str = "part", *extra_keys: str) -> dict:
    """Collect a moment table to the driver, merging rows with the same key.

    The number of keys must be bounded. With multiple key columns, the result is keyed by tuples.
    """
    arrow_table = moments_df.toArrow().combine_chunks()
    if not arrow_table.num_rows:
        return {}
    moments = Moments.from_arrow(arrow_table.to_batches()[0])
    if not (np.isfinite(moments.scatter).all() and np.isfinite(moments.mean).all()):
        raise InvalidInputError(
            "some values are not finite, or too large to be squared"
        )
    indices_by_key = defaultdict(list)
    for index, record in enumerate(arrow_table.select([key, *extra_keys]).to_pylist()):
        indices_by_key[itemgetter(key, *extra_keys)(record)].append(index)
    return {
        group_key: (
            moments[indices[0]]
            if len(indices) == 1
            else moments[np.array(indices)].total()
        )
        for group_key, indices in indices_by_key.items()
    }


def total_moments(moments_df: DataFrame) -> Moments | None:
    """Merge all groups of an arbitrarily large moment table, or return None if it is empty."""
    keyed_df = moments_df.select(F.lit(0).alias("part"), *MOMENT_COLUMNS)
    return collect_moments(
        _merge_partial_moments(_reduce_partitions(keyed_df, _merge_block_moments), 1)
    ).get(0)


def moments_of_columns(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> Moments | None:
    """Return the global moments of a few finite scalar columns, or None if `df` is empty."""
    moments_df = column_moments(df, columns, weight_col=weight_col)
    return collect_moments(moments_df.withColumn("part", F.lit(0))).get(0)


def moments_of_arrays(
    df: DataFrame, features_col: str = "features", label_col: str = "label"
) -> Moments | None:
    """Return the moments of valid numeric arrays and their labels, or None if `df` is empty."""
    columns = {
        "values": F.col(features_col),
        "label": F.col(label_col),
        "part": F.lit(0),
    }
    input_df = df.select(*(column.alias(name) for name, column in columns.items()))
    return collect_moments(block_moments(input_df)).get(0)
