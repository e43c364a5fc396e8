"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopefit.errors import InvalidParams
from slopefit.llm import jaccard_join
from slopefit.llm.jaccard_join import (
    find_near_duplicate_groups,
    find_similar_pairs,
    suffix_distance,
)
from slopefit.llm.ngram_order import build_ordered_sets
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    components_of,
    replace_random_words,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.traffic import measuring_traffic


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], int]:
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }


def generate_near_duplicates(rng: random.Random) -> list[tuple[int, str]]:
    """Generate chains of edited, truncated copies with similarities above and below any threshold."""
    corpus = [generate_words(rng, size) for size in (1, 2, 4, 12, 40, 60, 90, 150)]
    corpus += [rng.choices("abc", k=rng.randrange(1, 40)) for _ in range(40)]
    for _ in range(160):
        parent = rng.choice(corpus[:8] + corpus[48:])
        corpus.append(
            replace_random_words(rng, parent, rng.randrange(2))[
                : max(len(parent) - rng.randrange(3), 1)
            ]
        )
    return list(zip(rng.sample(range(-500, 500), len(corpus)), map(" ".join, corpus)))


def assert_groups_match_brute_force(
    spark, rows, n: int, threshold: str, **options: int
) -> None:
    sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    roots = components_of(sets, brute_force_similar_pairs(sets, threshold))
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), n, float(threshold), **options
    ).collect()
    assert sorted(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == sorted((doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_distance_is_lower_bound_on_hamming_distance(left, right, depth):
    bound = suffix_distance(np.array(sorted(left)), np.array(sorted(right)), depth)
    assert abs(len(left) - len(right)) <= bound <= len(left ^ right)
    assert depth < 7 or bound == len(left ^ right)


@pytest.mark.parametrize(
    "n, threshold, block_bytes", [(3, "0.9", 1 << 20), (5, "0.8", 1000)]
)
def test_groups_match_brute_force(spark, n, threshold, block_bytes):
    rows = generate_near_duplicates(random.Random(n))
    assert_groups_match_brute_force(spark, rows, n, threshold, block_bytes=block_bytes)


@pytest.mark.parametrize("n, threshold", [(3, "0.9"), (2, "0.5")])
def test_finds_each_similar_pair_of_distinct_sets_once(spark, n, threshold):
    rows = generate_near_duplicates(random.Random(7))
    sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    min_id_by_set = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), n, float(threshold)
    )
    expected = brute_force_similar_pairs(
        {doc_id: ngrams for ngrams, doc_id in min_id_by_set.items()}, threshold
    )
    actual = [((row.left_id, row.right_id), row.overlap) for row in pairs_df.collect()]
    assert expected and sorted(actual) == sorted(expected.items())
    representatives = {row.doc_id: row.representative for row in members_df.collect()}
    assert all(
        representatives.get(doc_id, doc_id) == min_id_by_set[ngrams]
        for doc_id, ngrams in sets.items()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    at_threshold, below_threshold, long_doc = (
        generate_words(rng, size) for size in (12, 11, 40_000)
    )
    corpus = [
        at_threshold,
        at_threshold[:-1],
        below_threshold,
        below_threshold[:-1],
        long_doc,
        replace_random_words(rng, long_doc, 50),
    ]
    corpus.append(long_doc + generate_words(rng, 5000))
    assert_groups_match_brute_force(
        spark, list(enumerate(map(" ".join, corpus))), 3, "0.9"
    )


def test_orders_ngrams_by_ascending_frequency_and_drops_singletons(spark):
    rows = [
        (i, f"all {'half' * (i < 8)} {'pair' * (i < 2)} only{i}") for i in range(16)
    ]
    actual = build_ordered_sets(
        make_documents_df(spark, rows), 1, Fraction(1, 2), block_bytes=200
    ).collect()
    doc_freqs = Counter(ngram for row in actual for ngram in row.grams)
    first_doc = next(row for row in actual if row.doc_id == 0)
    assert first_doc.size == 4 and [doc_freqs[ngram] for ngram in first_doc.grams] == [
        2,
        8,
        16,
    ]


def test_both_text_passes_share_one_shuffle(spark):
    rng = random.Random(8)
    documents_df = make_documents_df(
        spark, [(i, " ".join(generate_words(rng, 9))) for i in range(2000)]
    )
    with measuring_traffic(spark) as row_counts:
        build_ordered_sets(documents_df, 3, Fraction(9, 10), block_bytes=1 << 20)
    assert 2000 <= row_counts["shuffled"] < 2500


def test_verifies_few_candidates_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(6)
    verified_pairs = []
    original_verify = jaccard_join._PrefixFilterJoin.verify

    def verify_spy(join, candidates):
        verified_pairs.extend(candidates.select("left_id", "right_id").collect())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "verify", verify_spy)
    base_words = generate_words(rng, 200)
    rows = [
        (i, " ".join(replace_random_words(rng, base_words, i % 3))) for i in range(1500)
    ]
    actual = (
        find_near_duplicate_groups(make_documents_df(spark, rows))
        .select("component_id")
        .distinct()
        .collect()
    )
    assert [row.component_id for row in actual] == [0]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "A b"),
        (1, "A b"),
        (2, "a\tB\n"),
        (3, "É b"),
        (4, "é b"),
        (5, None),
        (6, ""),
        (7, " "),
    ]
    rows += [(8, "p q r"), (8, "q r s"), (9, "p q r s"), (None, "a b")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_shingles", "component_id"
    )
    result_df = find_near_duplicate_groups(documents_df, n=3)
    assert_extra_columns_unchanged(result_df)
    actual = sorted(
        result_df.select("doc_id", "n_shingles", "component_id").collect(), key=str
    )
    assert [tuple(row)[1:] for row in actual] == [
        *[(1, 1)] * 3,
        *[(1, 3), (1, 4), (0, 5), (0, 6), (0, 7)],
        *[(2, 8)] * 3,
        (0, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        find_near_duplicate_groups(make_documents_df(spark, []))
        .select("component_id")
        .collect()
        == []
    )
    with pytest.raises(InvalidParams):
        find_near_duplicate_groups(make_documents_df(spark, []), threshold=0)
