"""Test column expressions for finite checks, feature vectors, dates and hashing."""

import math
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from slopefit.errors import InvalidInputError
from slopefit.functions.checks import elements_finite, is_finite
from slopefit.functions.dates import micros_between, utc_day, utc_week
from slopefit.functions.hashing import hash_bucket
from slopefit.functions.vectors import MAX_LITERAL_WIDTH, MAX_UNROLLED_WIDTH, Features
from slopefit.sources.tables import create_dataframe
from tests.tables import NOT_FINITE, SPARSE_TYPE, at, sparse


def collect_column(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_is_finite_returns_false_not_null_for_invalid_values(spark):
    df = create_dataframe(
        spark, [(value,) for value in (0.0, -1e308, *NOT_FINITE)], "x double"
    )
    assert collect_column(df, is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("element", ["float", "double"])
def test_elements_finite(spark, element):
    arrays = [
        [],
        [1.0, -2.0],
        None,
        [None],
        *([1.0, value, 2.0] for value in NOT_FINITE),
    ]
    df = create_dataframe(spark, [(array,) for array in arrays], f"x array<{element}>")
    assert collect_column(df, elements_finite("x")) == [True, True] + [False] * 6


def test_sparse_vector_validation_reports_first_failed_check(spark):
    cases = [
        (sparse([0, 4], [1.0, 0.0], 5), 1.0, "ok"),
        (sparse([], [], 5), 1.0, "ok"),
        (None, None, "no_features"),
        (sparse(None, [], 9), 1.0, "no_features"),
        (sparse([7, 7], [None], 9), None, "wrong_width"),
        (sparse([5], [math.nan], 5), None, "bad_indices"),
        (sparse([None], [1.0], 5), 1.0, "bad_indices"),
        (sparse([1, 1], [1.0, 1.0], 5), 1.0, "bad_indices"),
        (sparse([], [1.0], 5), 1.0, "bad_indices"),
        (sparse([1], [None], 5), None, "bad_feature"),
        (sparse([1], [1.0], 5), math.inf, "bad_label"),
    ]
    df = create_dataframe(
        spark, cases, f"features {SPARSE_TYPE}, label double, expected string"
    )
    features = Features.of(df)
    expected = [case[-1] for case in cases]
    assert collect_column(df, features.verdict(5, "label")) == expected
    assert collect_column(df, features.is_valid(5, "label")) == [
        status == "ok" for status in expected
    ]


@pytest.mark.parametrize("width", [3, MAX_UNROLLED_WIDTH + 1, MAX_LITERAL_WIDTH + 1])
def test_dot_product_is_consistent_across_vector_types(spark, width):
    weights = np.linspace(-1, 2, width).tolist()
    dense = [2.0, *[0.0] * (width - 2), -3.0]
    entries = [0, width - 1], [2.0, -3.0]
    dfs = [
        create_dataframe(spark, [(dense,)], "features array<float>"),
        create_dataframe(
            spark, [([int(value) for value in dense],)], "features array<int>"
        ),
        create_dataframe(
            spark, [(sparse(*entries, width),)], f"features {SPARSE_TYPE}"
        ),
        spark.createDataFrame([(Vectors.dense(dense),)], ["features"]),
        spark.createDataFrame([(Vectors.sparse(width, *entries),)], ["features"]),
    ]
    for df in dfs:
        assert collect_column(df, Features.of(df).dot(weights)) == [-8.0]


def test_rejects_unsupported_feature_column_type(spark):
    with pytest.raises(InvalidInputError, match="must be a vector"):
        Features.of(create_dataframe(spark, [], "features array<string>"))


def test_utc_day_and_week_ignore_session_time_zone(spark):
    timestamps = [
        at(),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    df = create_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "time timestamp"
    )
    days = [date(2025, 1, 6), date(2025, 1, 5), date(1969, 12, 31)]
    week_starts = [date(2025, 1, 6), date(2024, 12, 30), date(1969, 12, 29)]
    assert collect_column(df, utc_day("time")) == days
    assert collect_column(df, utc_week("time")) == week_starts


def test_elapsed_time_ignores_daylight_saving(spark):
    df = create_dataframe(
        spark, [(at(days=62), at(days=63))], "start timestamp, end timestamp"
    )
    assert collect_column(df, micros_between("start", "end")) == [24 * 3600 * 10**6]


@pytest.mark.parametrize("stride", [1, 10, -(2**32)])
def test_hash_buckets_are_balanced_for_strided_ids(spark, stride):
    sizes = Counter(
        collect_column(spark.range(10_000), hash_bucket(F.col("id") * stride, 10))
    )
    assert sorted(sizes) == list(range(10))
    assert all(abs(size - 1000) <= 200 for size in sizes.values())


def test_hash_buckets_depend_on_seed_but_not_partitioning(spark):
    def collect_buckets(partitions: int, seed: int) -> list[int]:
        return collect_column(
            spark.range(0, 500, 1, partitions), hash_bucket("id", 10, seed)
        )

    assert collect_buckets(1, seed=1) == collect_buckets(7, seed=1)
    assert len(set(zip(collect_buckets(1, seed=1), collect_buckets(1, seed=2)))) > 90
