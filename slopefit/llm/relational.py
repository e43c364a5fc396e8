"""Aggregation and join helpers for long texts and skewed keys."""

import math
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from slopefit.operators.joins import prefilter_by_keys


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_num_groups(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of groups needed, rounded up to a multiple of the shuffle partitions."""
    num_partitions = _num_shuffle_partitions(df)
    return num_partitions * max(math.ceil(total_size / group_size / num_partitions), 1)


def assign_group(key: str, num_groups: int) -> Column:
    """Hash the `key` column to a group id in [0, num_groups)."""
    return F.pmod(F.xxhash64(key), num_groups).cast("int")


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an integer column, assigning the groups to partitions round-robin.

    With only a few groups per task, hash partitioning would give some tasks twice the average load.
    """
    return df.repartitionById(_num_shuffle_partitions(df), group_col).groupBy(group_col)


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, keeping a join back to `df` eligible for skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. Adding a redundant
    grouping column keeps it from running the aggregation and the join in a single stage.
    """
    return (
        df.groupBy(*keys, (F.hash(*keys) > 0).alias("_side"))
        .agg(*aggregates)
        .drop("_side")
    )


def aggregate_after_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the result of a join by `keys` that include the join keys.

    Spark doesn't split a skewed join whose partitioning the next aggregation relies on. Grouping by
    a struct gives that aggregation its own shuffle, after map-side partial aggregation.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def lookup_join(small_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a small table to a large, wide one, prefiltering the latter to reduce shuffle."""
    return small_df.join(prefilter_by_keys(large_df, small_df, key), key)


def enrich_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `lookup_df` to `df` and set the columns returned by `build_columns(match)`.

    `match` is the matching lookup row as a struct, or null if there is none. `join_keys` maps
    columns of `lookup_df` to the expressions over `df` that they must equal. Packing the lookup
    columns into a single struct avoids name collisions with `df`.
    """
    temp_col = f"fact_{uuid4().hex}"
    match = F.col(temp_col)
    conditions = [expression == match[key] for key, expression in join_keys.items()]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)), conditions, "left"
    )
    return joined.withColumns(build_columns(match)).drop(temp_col)


def identified_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows where either is null."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()


def text_key() -> Column:
    """Hash `text` to distinguish rows with the same id but different text."""
    return F.hash(F.col("text").cast("string"))
