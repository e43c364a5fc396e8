"""Test lookup joins, the as-of join and exact order statistics on skewed data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopefit.operators import joins, ranks
from slopefit.operators.joins import lookup_join, estimate_table_bytes
from slopefit.operators.ranks import approximate_quantiles, order_statistics, with_rank
from slopefit.operators.releases import with_active_release
from slopefit.sources.tables import create_dataframe
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import at


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the join keys are 0 and a third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, 30_000, 1, 32).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(20_000).selectExpr("id AS key", "concat('name', id) AS name")


@pytest.mark.parametrize("limit", [0, 1 << 30], ids=["salted", "broadcast"])
def test_salted_and_broadcast_joins_match_left_join(skewed, lookup, limit):
    joined_df = lookup_join(
        skewed, lookup, "key", F.col("id") % 5 > 0, max_broadcast_bytes=limit
    )
    expected = [
        (
            row_id,
            key,
            f"name{key}" if key is not None and key < 20_000 and row_id % 5 else None,
        )
        for row_id, key in skewed.collect()
    ]
    assert_same_rows(joined_df, expected)


def test_small_lookup_avoids_shuffling_fact_table(skewed, lookup, no_automatic_joins):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, lookup, "key")
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    skewed, lookup, no_automatic_joins
):
    joined_df = lookup_join(skewed, lookup, "key", max_broadcast_bytes=0)
    sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 30_000 / 4


def test_hot_keys_are_salted_up_to_broadcast_limit(spark, monkeypatch):
    fact_df = spark.range(3_000_000).selectExpr(
        "if(id < 2200000, id % 2000, -1) AS key"
    )
    assert joins._salts_per_key(fact_df, "key").filter("_salts > 1").count() == 2001
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert [row.key for row in joins._salts_per_key(fact_df, "key").collect()] == [-1]


def test_table_size_estimate_reflects_contents(spark):
    df = create_dataframe(
        spark,
        [("é" * 5000, [0.0] * 1000), (None, None)],
        "text string, w array<double>",
    )
    assert 18_000 < estimate_table_bytes(df) < 20_000


@pytest.mark.parametrize("count", [0, 1, 60])
def test_active_release_matches_brute_force_search(spark, count):
    hours = (np.random.default_rng(count).integers(0, 40, count) ** 2 // 4).tolist()
    releases = [(at(hours=hour), model_id) for model_id, hour in enumerate(hours)]
    times = [
        at(hours=hour, microseconds=offset)
        for hour in range(-30, 460)
        for offset in (-1, 0)
    ]
    actual = with_active_release(
        create_dataframe(spark, enumerate(times), "id int, time timestamp"),
        "time",
        create_dataframe(
            spark, [*releases, (None, 999)], "released_at timestamp, model_id bigint"
        ),
    )
    expected = [
        (
            row_id,
            max(
                (release for release in releases if release[0] <= time), default=[None]
            )[-1],
        )
        for row_id, time in enumerate(times)
    ]
    assert_same_rows(actual.drop("time"), expected)


@pytest.mark.parametrize("buckets", [3, 1 << 14])
def test_order_statistics_are_exact_with_ties_and_extreme_values(spark, buckets):
    rng = np.random.default_rng(0)
    values = [*rng.standard_normal(300), *(1 + rng.random(300) * 1e-9), *[1.0] * 300]
    values += [0.0, -0.0, 5e-324, -1e308, 1e308, math.inf, math.nextafter(1.0, 2.0)]
    df = create_dataframe(
        spark, [(value,) for value in [*values, None]], "x double"
    ).repartition(3)
    target_ranks = [1, 2, 150, 151, 400, 560, 700, 701, len(values) - 1, len(values)]
    actual = order_statistics(
        df, F.col("x"), lambda n: [*target_ranks, 0, n + 1], buckets
    )
    assert actual == [*(sorted(values)[rank - 1] for rank in target_ranks), None, None]


def test_quantiles_are_within_rank_error_bound_after_two_level_sketch_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(ranks, "_SKETCHES_PER_MERGE", 3)
    df = spark.range(0, 200_001, 1, 16).selectExpr(
        "id = 200000 AS alone", "id * 7919 % 200000 AS x"
    )
    actual = approximate_quantiles(df, "alone", F.col("x"), [1, 50, 99, 100]).collect()
    assert len(actual) == 8
    for row in actual:
        assert row.n == (1 if row.alone else 200_000)
        assert abs(row.value + 1 - row.n * row.pct / 100) <= 0.001 * row.n + 1


def test_with_rank_computes_global_rank_without_single_partition(
    spark, no_automatic_joins
):
    ranked_df = with_rank(
        spark.range(900).selectExpr("id", "id DIV 3 AS x"), "x", "place"
    )
    assert_same_rows(
        ranked_df.select("id", "place"), [(i, i // 3 * 3 + 1) for i in range(900)]
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
