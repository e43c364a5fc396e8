"""Tests for embedding near-duplicate detection against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from slopefit.llm.embedding_dedup import find_near_duplicate_vectors, choose_lsh_params
from slopefit.sources.tables import create_dataframe
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    components_of,
    with_conflicting_columns,
)
from tests.traffic import measuring_traffic

OUTPUT_COLUMNS = ["n_links", "component_id", "kept"]


def vectors(spark, rows):
    return create_dataframe(spark, rows, "vec_id long, embedding array<double>")


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("tile_rows", [1024, 60, 25])
def test_links_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    points = [point / np.linalg.norm(point) for point in rng.standard_normal((150, 24))]
    points += [
        make_vector_at_cosine(rng, point, rng.choice([0.9499, 0.9501, 0.97]))
        for point in points
    ]
    for _ in range(30):
        points.append(make_vector_at_cosine(rng, points[-1], 0.96))
    points += [make_vector_at_cosine(rng, points[0], 0.975) for _ in range(150)] + [
        points[1]
    ] * 40
    points += [
        make_vector_at_cosine(rng, points[2], rng.choice([0.999] * 5 + [0.95]))
        for _ in range(200)
    ] * 2
    matrix = rng.permutation(np.array(points))
    adjacency = matrix @ matrix.T >= 0.95
    roots = components_of(range(len(matrix)), np.argwhere(adjacency).tolist())
    rows = [(i, (point * 2.0 ** (i % 3)).tolist()) for i, point in enumerate(matrix)]
    result_df = find_near_duplicate_vectors(vectors(spark, rows), tile_rows=tile_rows)
    assert sorted(
        map(tuple, result_df.select("vec_id", *OUTPUT_COLUMNS).collect())
    ) == [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i) for i in range(len(matrix))
    ]


@pytest.mark.parametrize("count", [0, 10**4, 10**7, 10**10])
def test_lsh_params_bound_bucket_size_and_miss_rate(count):
    tables, bits = choose_lsh_params(count, 0.95, 1e-4)
    assert count / 2**bits <= 256
    assert (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** tables <= 1e-4


def test_high_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    points = [
        point / np.linalg.norm(point) for point in rng.standard_normal((10_000, 48))
    ]
    points += [make_vector_at_cosine(rng, point, 0.950001) for point in points]
    result_df = find_near_duplicate_vectors(
        vectors(spark, enumerate(np.array(points).tolist()))
    )
    assert (
        result_df.filter("n_links = 1 AND component_id = vec_id - 10000").count()
        >= 9995
    )
    assert result_df.filter("n_links > 1").count() == 0


def test_shuffle_is_linear_for_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.08 * rng.standard_normal((6000, 32))
    points = np.vstack([cluster, rng.standard_normal((500, 32))])
    with measuring_traffic(spark) as row_counts:
        result_df = find_near_duplicate_vectors(
            vectors(spark, enumerate(points.tolist())), tile_rows=50
        )
        assert result_df.filter("n_links = 5999 AND component_id = 0").count() == 6000
    assert row_counts["shuffled"] < 200 * len(points)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(23, [1.0] * 20_000), (24, [2.0] * 20_000), (None, [1.0, 1.0])]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors(spark, rows), *OUTPUT_COLUMNS)
    )
    assert_extra_columns_unchanged(result_df)
    actual = result_df.select("vec_id", *OUTPUT_COLUMNS).orderBy("vec_id").collect()
    assert list(map(tuple, actual)) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(12)),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(vectors(spark, []))
        .select(*OUTPUT_COLUMNS)
        .collect()
        == []
    )
