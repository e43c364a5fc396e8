"""Tests for raking against a NumPy reference, and for token shares in the sampled data mix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.mixing import mix_documents, rake, vocabulary_topic, word_count
from slopefit.sources.tables import create_dataframe
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents_df,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = ["rate", "probability", "copies", "target_gap"]


def make_token_counts_df(spark, rows):
    return create_dataframe(
        spark, rows, "doc_id long, source string, lang string, n_tokens long"
    )


def test_raking_matches_numpy(spark):
    tokens = np.random.default_rng(0).integers(20, 100, (3, 2, 2))
    target_marginals = [
        np.array([0.5, 0.3, 0.2]),
        np.full(2, 0.5),
        np.sqrt(tokens.sum(axis=(0, 1))),
    ]
    expected = tokens.astype(float)
    for axis in [0, 1, 2] * 50:
        table = np.moveaxis(expected, axis, -1)
        table *= (
            target_marginals[axis]
            / target_marginals[axis].sum()
            / table.sum(axis=(0, 1))
        )
    rows = [
        (list(map(str, cell)), int(count)) for cell, count in np.ndenumerate(tokens)
    ]
    targets = {"source": {"0": 5, "1": 3, "2": 2}, "lang": 0.0, "topic": 0.5}
    result = rake(
        create_dataframe(spark, rows, "cell array<string>, tokens long"), targets
    )
    assert result.gap <= 1e-5 and result.sweeps > 1
    for row in result.cells.collect():
        assert row.share == pytest.approx(expected[tuple(map(int, row.cell))], abs=1e-5)


def test_sampled_mix_meets_targets_regardless_of_partitioning(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, 'books', 'web') AS source",
        "1 + id % 7 AS n_tokens",
    )

    def count_sampled_tokens(num_partitions: int) -> dict[str, int]:
        targets = {"source": {"books": 0.4, "web": 0.6, "absent": 5.0}}
        mixed_df = mix_documents(
            documents_df.repartition(num_partitions), targets, fraction=0.5
        )
        return dict(
            mixed_df.groupBy("source").agg(F.expr("sum(copies * n_tokens)")).collect()
        )

    assert (
        count_sampled_tokens(1)
        == count_sampled_tokens(7)
        == pytest.approx({"books": 48_000, "web": 72_000}, rel=0.02)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None, 10),
        (1, "a", None, 10),
        (None, "a", "en", 20),
        (2, None, "en", 10**12),
    ]
    rows += [(3, "a", "en", None), (4, "a", "en", 0), (5, "unlisted", "en", 9)]
    result_df = mix_documents(
        with_conflicting_columns(make_token_counts_df(spark, rows), *OUTPUT_COLUMNS),
        {"source": {"a": 1, None: 1}},
    )
    assert_extra_columns_unchanged(result_df)
    actual = result_df.orderBy("doc_id").collect()
    assert [row.rate for row in actual] == pytest.approx(
        [1, 1, 1, 4e-11, 0, 0, 0], abs=1e-15
    )
    assert [row.copies for row in actual] == [1, 1, 1, 0, 0, 0, 0]


def test_warns_on_infeasible_targets(spark):
    documents_df = make_token_counts_df(spark, [(1, "a", "en", 10), (2, "b", "fr", 10)])
    with pytest.warns(UserWarning, match="missed"):
        actual = mix_documents(
            documents_df, {"source": {"a": 9, "b": 1}, "lang": 0.0}
        ).collect()
    assert [(row.rate, row.target_gap) for row in actual] == [
        pytest.approx((1, 0.4))
    ] * 2


def test_handles_empty_input_and_rejects_invalid_targets(spark):
    assert (
        mix_documents(make_token_counts_df(spark, []), {"source": 0.5})
        .select(*OUTPUT_COLUMNS)
        .collect()
        == []
    )
    for targets in ({}, {"source": -1.0}, {"source": {"a": float("nan")}}):
        with pytest.raises(InvalidParams):
            mix_documents(make_token_counts_df(spark, []), targets)


def test_topic_and_word_count_use_full_text(spark):
    texts = [
        "Planets orbit slowly",
        "of " * 90_000 + "SLOWLY, planets",
        "to be",
        "",
        None,
    ]
    result_df = make_documents_df(spark, enumerate(texts)).select(
        vocabulary_topic("text", 1000), word_count("text")
    )
    topics, counts = zip(*result_df.collect())
    assert topics[0] == topics[1] != 0 and topics[2:] == (0, 0, 0)
    assert counts == (3, 90_002, 2, 0, 0)
