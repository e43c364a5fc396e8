"""Order statistics, quantiles and ranks, computed without moving all rows to a single partition.

For exact order statistics, each pass builds a histogram and narrows the search to the bucket that
contains a target rank. The first pass uses logarithmic buckets, and each later pass splits a bucket
into thousands, so a trillion values take about four passes. Only bucket aggregates are shuffled, so
duplicate values do not cause skew.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopefit.sources.files import materialize
from slopefit.sources.tables import create_dataframe

_BUCKETS_PER_DOUBLING = 32
_BUCKETS_PER_PASS = 1 << 14

# For n values, rank error is at most n / accuracy from the sketch plus n / points from the grid.
_SKETCH_ACCURACY = 5000
_GRID_POINTS = 2500
_SKETCHES_PER_MERGE = 1024


class _Bracket(NamedTuple):
    """The closed interval [`low`, `high`], with `n` values inside it and `below` smaller values."""

    low: float
    high: float
    n: int
    below: int

    def holds(self, rank: int) -> bool:
        return self.below < rank <= self.below + self.n


def _bracket_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    ]


def _coarse_brackets(values: DataFrame) -> list[_Bracket]:
    """Bucket all values by sign and magnitude. The range of a double bounds the bucket count."""
    magnitude = F.rint(F.log2(F.abs("value")) * _BUCKETS_PER_DOUBLING)
    histogram_df = values.groupBy(F.signum("value"), magnitude).agg(
        *_bracket_aggregates()
    )
    buckets = sorted(histogram_df.select("low", "high", "n").collect())
    offsets = accumulate((bucket.n for bucket in buckets), initial=0)
    return [_Bracket(*bucket, offset) for bucket, offset in zip(buckets, offsets)]


def _finer_bucket(bracket: _Bracket, num_buckets: int) -> Column:
    """Build a (bracket offset, sub-bucket) key for values in the bracket; null for other values."""
    value = bucket = F.col("value")
    if bracket.n > num_buckets:
        bucket = F.rint(
            (value - bracket.low) / (bracket.high - bracket.low) * num_buckets
        )
    bucket_key = F.struct(
        F.lit(bracket.below).cast("long").alias("start"), bucket.alias("bucket")
    )
    return F.when(value.between(bracket.low, bracket.high), bucket_key)


def _refine_brackets(
    values: DataFrame,
    brackets: Iterable[_Bracket],
    ranks: Sequence[int],
    num_buckets: int,
) -> list[_Bracket]:
    """Split disjoint brackets into buckets and collect only those that contain a target rank."""
    bucket_key = F.coalesce(
        *(_finer_bucket(bracket, num_buckets) for bracket in brackets)
    )
    bucketed_df = values.withColumn("place", bucket_key).filter(F.isnotnull("place"))
    histogram_df = bucketed_df.groupBy("place.start", "place.bucket").agg(
        *_bracket_aggregates()
    )
    end_rank = F.col("start") + F.sum("n").over(
        Window.partitionBy("start").orderBy("low")
    )
    brackets_df = histogram_df.select(
        "low", "high", "n", (end_rank - F.col("n")).alias("below")
    )
    rank_filter = " OR ".join(
        f"{rank} BETWEEN below + 1 AND below + n" for rank in ranks
    )
    return [_Bracket(*row) for row in brackets_df.filter(rank_filter).collect()]


def order_statistics(
    rows: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Sequence[int]],
    num_buckets: int = _BUCKETS_PER_PASS,
) -> list[float | None]:
    """Return the k-th smallest `value` for a small number of 1-based ranks k.

    Nulls and NaNs are ignored. `ranks_fn` maps the value count to the target ranks. An
    out-of-range rank yields None.
    """
    values = rows.select(value.cast("double").alias("value")).dropna().persist()
    try:
        initial_brackets = _coarse_brackets(values)
        ranks = ranks_fn(sum(bracket.n for bracket in initial_brackets))
        brackets = [
            bracket for bracket in initial_brackets if any(map(bracket.holds, ranks))
        ]
        while unresolved := [
            bracket for bracket in brackets if bracket.low < bracket.high
        ]:
            resolved = [bracket for bracket in brackets if bracket not in unresolved]
            brackets = resolved + _refine_brackets(
                values, unresolved, ranks, num_buckets
            )
    finally:
        values.unpersist()
    by_rank = {
        rank: bracket.low
        for bracket in brackets
        for rank in ranks
        if bracket.holds(rank)
    }
    return [by_rank.get(rank) for rank in ranks]


def approximate_quantiles(
    rows: DataFrame, key: str, value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return per-group quantiles as `key, pct, n, value`, with a rank error of at most 0.1%.

    Each quantile is an actual value from its group. Sketches are merged in two stages: each task
    merges the sketches of a bounded number of partitions into an evenly spaced quantile grid, then
    each group's grids are merged, weighted by row count.
    """
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    probabilities_csv = ", ".join(
        f"{(point + 1) / _GRID_POINTS}" for point in range(_GRID_POINTS)
    )
    probabilities = F.split(F.lit(probabilities_csv), ", ").cast("array<double>")
    grouped = rows.withColumn("_lane", merge_group).groupBy(key, "_lane")
    grids_df = grouped.agg(
        F.count(value).alias("rows"),
        F.percentile_approx(value, probabilities, _SKETCH_ACCURACY).alias("grid"),
    )
    window = Window.partitionBy(key)
    points_df = grids_df.select(
        key, "rows", F.explode("grid").alias("value")
    ).withColumns(
        {
            "total": F.sum("rows").over(window),
            "reached": F.sum("rows").over(window.orderBy("value")),
        }
    )

    def quantile(percentile: int) -> Column:
        reaches_percentile = F.col("reached") / F.col("total") >= percentile / 100
        quantile_value = F.min(F.when(reaches_percentile, F.col("value")))
        return F.struct(F.lit(percentile).alias("pct"), quantile_value.alias("value"))

    quantiles_df = points_df.groupBy(key, "total").agg(
        F.array(*map(quantile, percentiles)).alias("quantiles")
    )
    exploded_df = quantiles_df.select("*", F.inline("quantiles"))
    return exploded_df.selectExpr(key, "pct", f"total DIV {_GRID_POINTS} AS n", "value")


def with_rank(rows: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each row's ascending rank by `column`, as in SQL RANK. The column must have no nulls.

    Values are range-partitioned and counted in parallel. Only one total per partition is collected.
    """
    counts_df = (
        rows.groupBy(column).agg(F.count("*").alias("_rows")).repartitionByRange(column)
    )
    counts_df = materialize(
        counts_df.withColumn("_range", F.spark_partition_id()), "value-counts"
    )
    partition_sizes = dict(sorted(counts_df.groupBy("_range").sum("_rows").collect()))
    start_ranks = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    joined_df = counts_df.join(
        create_dataframe(rows.sparkSession, start_ranks, "_range int, _start bigint"),
        "_range",
    )
    offset = F.sum("_rows").over(Window.partitionBy("_range").orderBy(column)) - F.col(
        "_rows"
    )
    return rows.join(
        joined_df.select(column, (F.col("_start") + offset).alias(output_col)), column
    )
