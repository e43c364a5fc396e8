"""Tests for the FM-index and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopefit.errors import InvalidParams
from slopefit.llm.fm_index import FMIndex, WaveletTree
from slopefit.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    replace_random_words,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = ["n_words", "n_removed", "removed_spans"]


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    counts = np.sort(np.unique(rng.zipf(1.4, 20_000), return_counts=True)[1])[::-1]
    sequence = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    tree = WaveletTree(sequence)
    symbols = rng.integers(len(counts), size=300)
    positions = rng.integers(20_001, size=300)
    expected = [
        (sequence < s).sum() + (sequence[:pos] == s).sum()
        for s, pos in zip(symbols, positions)
    ]
    assert tree.sorted_position(symbols, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / 20_000)).sum()
    assert sum(64 * len(level[3].words) for level in tree.levels) < entropy + 20_000


_INDEXED_SEQUENCES = st.tuples(
    st.lists(st.integers(1, 3), max_size=14), st.integers(0, 3)
)
_QUERY_SEQUENCES = st.tuples(
    st.lists(st.integers(1, 4), max_size=14), st.integers(0, 4)
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(_INDEXED_SEQUENCES, min_size=1, max_size=6),
    st.lists(_QUERY_SEQUENCES, max_size=4),
)
def test_matching_statistics_match_brute_force(docs, queries):
    text = np.array([symbol for doc, _ in docs for symbol in [*doc, 0]])
    doc_ids = np.array([doc_id for doc, doc_id in docs for _ in range(len(doc) + 1)])
    actual = FMIndex(text, doc_ids, longest=14).matching_statistics(
        np.array([symbol for query, _ in queries for symbol in query], int),
        np.array([len(query) for query, _ in queries], int),
        np.array([cutoff_id for _, cutoff_id in queries], int),
    )

    def get_match_length(suffix: list[int], cutoff_id: int) -> int:
        earlier_docs = [
            b"",
            *(bytes(doc) for doc, doc_id in docs if doc_id < cutoff_id),
        ]
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(bytes(suffix[:n]) in doc for doc in earlier_docs)
        )

    expected = [
        get_match_length(query[pos:], cutoff_id)
        for query, cutoff_id in queries
        for pos in range(len(query))
    ]
    assert actual.tolist() == expected


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized):
        for pos in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_ids[tuple(words[pos : pos + window])] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sorted(results)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    assert brute_force_dedup(rows, window) == sorted(
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in actual
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rng = random.Random(2)
    base = generate_words(rng, 200)
    long_text = generate_words(rng, 60_000)

    def pad_with_random_words(words: list[str]) -> list[str]:
        return generate_words(rng, 30) + words + generate_words(rng, 30)

    corpus = [
        pad_with_random_words(base[100:160]),
        base,
        base,
        pad_with_random_words(base[:49]),
        pad_with_random_words(base[5:55]),
        replace_random_words(rng, base, 2),
        [word.upper() for word in base],
        generate_words(rng, 60) * 3,
        ["same"] * 50,
        ["same"] * 700,
        long_text,
        pad_with_random_words(long_text[-70:]),
    ]
    assert_matches_brute_force(
        spark, [(i - 3, " ".join(words)) for i, words in enumerate(corpus)], 50
    )


@pytest.mark.parametrize("window, shard_words", [(9, 400_000), (9, 100), (1, 400_000)])
def test_small_vocabulary_matches_brute_force_across_shard_sizes(
    spark, tiny_blocks, window, shard_words
):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(70))))
        for i in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, shard_words=shard_words)


def test_deduplicates_high_frequency_passage_across_shards(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 60)
    corpus = [
        generate_words(rng, 40) + passage * (i % 3 == 0) + generate_words(rng, 40)
        for i in range(300)
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(corpus)]
    assert_matches_brute_force(spark, rows, 50, shard_words=4000)


def test_handles_duplicate_ids_nulls_and_whitespace(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x y z a b c")]
    rows += [(2, "one\ttwo a  b\nc three\n"), (2, "x y z")]
    rows += [(3, None), (4, ""), (5, " \n"), (None, "a b c")]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows), *OUTPUT_COLUMNS),
        window=3,
    )
    assert_extra_columns_unchanged(result_df)
    actual = [
        (r.doc_id, r.text, r.n_words, list(map(tuple, r.removed_spans)))
        for r in result_df.collect()
    ]
    assert sorted(actual, key=str) == [
        (1, "a b c", 3, []),
        (1, "a b c", 3, []),
        (1, "x y z a b c", 6, []),
        (2, "", 3, [(0, 3)]),
        (2, "one\ttwo three\n", 6, [(2, 5)]),
        (3, None, 0, []),
        (4, "", 0, []),
        (5, " \n", 0, []),
        (None, "a b c", 3, []),
    ]


def test_accepts_empty_input_and_rejects_invalid_window(spark):
    assert (
        remove_repeated_substrings(make_documents_df(spark, []))
        .select(*OUTPUT_COLUMNS)
        .collect()
        == []
    )
    with pytest.raises(InvalidParams):
        remove_repeated_substrings(make_documents_df(spark, []), window=0)
