"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import random
import re
from fractions import Fraction

import pytest

from slopefit.llm import decontamination
from slopefit.llm.decontamination import (
    find_contained_items,
    flag_contaminated,
    plan_signature,
)
from slopefit.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    replace_random_words,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = ["contaminated", "n_items", "containment"]


def benchmark(spark, rows):
    return create_dataframe(spark, rows, "item_id long, text string")


def containment(document: str, item: str) -> float:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (document, item)
    )
    shingle_size = min(len(item_words), 5)
    doc_shingles, item_shingles = (
        set(zip(*(words[i:] for i in range(shingle_size))))
        for words in (doc_words, item_words)
    )
    return len(doc_shingles & item_shingles) / len(item_shingles)


@pytest.mark.parametrize("threshold, broadcast_bytes", [(0.8, 1 << 20), (0.3, 0)])
def test_items_of_all_sizes_match_brute_force(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [
        generate_words(rng, size) for size in (3, 4, 5, 6, 9, 14, 24, 60, 150, 900)
    ]
    corpus = [
        generate_words(rng, 30_000) + items[4],
        items[2],
        items[5][:-2],
        items[5][:-3],
    ]
    for _ in range(150):
        item = rng.choice(items)
        edited_item = replace_random_words(
            rng, item, rng.randrange(1 + len(item) // 10)
        )
        corpus.append(
            generate_words(rng, rng.randrange(80))
            + edited_item
            + generate_words(rng, 3)
        )
    documents, items = (
        list(enumerate(map(" ".join, table))) for table in (corpus, items)
    )
    pair_scores = [
        (d, i, containment(text, item)) for d, text in documents for i, item in items
    ]
    result_df = find_contained_items(
        make_documents_df(spark, documents),
        benchmark(spark, items),
        threshold=threshold,
    )
    assert_same_rows(result_df, [row for row in pair_scores if row[2] >= threshold])


def test_finds_entire_benchmark_in_single_document(spark):
    rng = random.Random(2)
    items = [" ".join(generate_words(rng, 30)) for _ in range(5000)]
    docs_df = make_documents_df(spark, [(1, "\n".join(items))])
    result_df = find_contained_items(docs_df, benchmark(spark, enumerate(items)))
    assert_same_rows(result_df, [(1, item_id, 1.0) for item_id in range(len(items))])


def test_shingles_are_not_merged_across_duplicate_ids(spark):
    words = generate_words(random.Random(3), 44)
    prefix = " ".join(words[:32])
    suffix = " ".join(words[12:])
    docs_df = make_documents_df(spark, [(1, prefix), (1, prefix), (1, suffix)])
    result_df = find_contained_items(
        docs_df, benchmark(spark, [(7, " ".join(words))]), threshold=0.5
    )
    assert_same_rows(result_df, [(1, 7, 0.7)])


def test_signatures_are_lossless_for_short_items_and_compact_for_long_items():
    plans = [
        plan_signature(2**p, 2 ** (p + 1) - 1, Fraction(4, 5), 1e-9)
        for p in (0, 3, 5, 20)
    ]
    assert plans[:3] == [(1, 1), (6, 3), (15, 3)] and plans[3].length < 20


def test_handles_null_empty_and_duplicate_rows(spark):
    item = "What is the made-up capital of Zorbia?"
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "so what")]
    rows = [
        (1, "So: WHAT is\nthe made up capital of Zorbia"),
        (1, "clean"),
        (2, "so what is it"),
    ]
    rows += [(3, None), (4, ""), (4, ""), (None, item)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), *OUTPUT_COLUMNS, "item_id"
    )
    result_df = flag_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, items), "doc_id")
    )
    assert_extra_columns_unchanged(result_df)
    expected = [(1, True, 2, 1.0)] * 2 + [
        (i, False, 0, 0.0) for i in (2, 3, 4, 4, None)
    ]
    assert_same_rows(result_df.select("doc_id", *OUTPUT_COLUMNS), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "one two three four five six")]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(make_documents_df(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )
