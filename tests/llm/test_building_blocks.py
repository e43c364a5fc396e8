"""Tests for tokenization, key prefilters and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slopefit.llm.components import connected_components
from slopefit.llm.relational import aggregate_after_join, aggregate_for_join
from slopefit.llm.words import Words, slice_by_size, split_words
from slopefit.operators.joins import prefilter_by_keys
from slopefit.session import configured
from slopefit.sources.tables import create_dataframe
from tests.compare import get_physical_plan
from tests.llm.corpora import components_of, make_documents_df


@given(st.lists(st.text("ab\0é  \t\n\v\r", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(samples):
    encoded = [sample.encode() for sample in samples]
    words = Words(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    long_words = [
        b"x" * 9000 + b"a",
        b"x" * 9000 + b"b",
        b"12345678abcdefgh",
        b"abcdefgh12345678",
    ]
    assert len(set(Words(long_words).hashes().tolist())) == 4


def test_split_words_matches_bytes_split(spark):
    sample = " a b\tc\x1cd\ve\r\n f\x85 "
    actual = (
        make_documents_df(spark, [(1, sample), (2, None)])
        .select(split_words("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [word.decode() for word in sample.encode().split()],
        [],
    ]


def test_slice_by_size_covers_all_rows_without_splitting_text():
    column = pa.array(["x" * 700_000, None, "y" * 3_000_000, "", "z"])
    chunks = [column[row_slice].to_pylist() for row_slice in slice_by_size(column)]
    assert len(chunks) > 1 and sum(chunks, []) == column.to_pylist()
    assert list(slice_by_size(column[:0])) == []


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    assert filtered_df.filter("id % 50 = 0").count() == 2000
    assert filtered_df.count() < 2050


def test_join_with_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 5000)")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, settings):
        joined_df = df.join(
            aggregate_for_join(df, ["key"], F.min("id").alias("first")), "key"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
        counts_df = aggregate_after_join(
            joined_df, ["key", "first"], F.count_distinct("id").alias("n")
        )
        assert sum(row.n for row in counts_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(counts_df)


def _shuffled_path(rng: random.Random) -> list[tuple[int, int]]:
    nodes = rng.sample(range(-150, 150), 300)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "path": _shuffled_path,
    "hub": lambda rng: [(999, node) for node in range(500)] * 2,
    "sparse": lambda rng: [
        (rng.randrange(400), rng.randrange(400)) for _ in range(220)
    ],
    "empty": lambda rng: [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_union_find(spark, shape):
    edges = GRAPHS[shape](random.Random(1))
    edges_df = create_dataframe(spark, [*edges, (None, 3), (7, 7)], "a long, b long")
    expected = components_of({node for edge in edges for node in edge}, edges)
    actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
