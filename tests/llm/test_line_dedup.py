"""Tests for cross-site boilerplate removal using sketches, with exact counts near the threshold."""

from hashlib import md5

from slopefit.llm.line_dedup import find_boilerplate_lines, remove_boilerplate_lines
from slopefit.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_extra_columns_unchanged, with_conflicting_columns

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def pages(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, source string, text string")


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [5, 100, *range(490, 511), 2000]
    rows = [
        (
            site,
            f"site{site}",
            "\n".join(f"on {n} sites" for n in site_counts if (site + n) % 2000 < n),
        )
        for site in range(2000)
    ]
    actual = find_boilerplate_lines(
        pages(spark, rows * 2), min_sites=500, precision=8
    ).collect()
    by_hash = {bytes(row.line_hash): row for row in actual}
    by_site_count = {
        n: by_hash.get(md5(f"on {n} sites".encode()).digest()) for n in site_counts
    }
    assert [n for n, row in by_site_count.items() if row] == [
        n for n in site_counts if n >= 500
    ]
    assert all(
        by_site_count[n].exact and by_site_count[n].n_sites == n
        for n in range(500, 511)
    )
    assert not by_site_count[2000].exact


def test_threshold_uses_distinct_sites_not_line_frequency(spark):
    rows = [(i, "big", f"house style\nstory {i}") for i in range(200)]
    rows += [
        (200 + i, f"small{i}", f"Accept cookies\nnote {i}\n  Accept cookies\r")
        for i in range(3)
    ]
    result_df = remove_boilerplate_lines(pages(spark, rows), min_sites=3).select(
        *RESULT_COLUMNS
    )
    expected = [(i, text, 2, 0) for i, _, text in rows[:200]]
    assert_same_rows(
        result_df, expected + [(200 + i, f"note {i}", 3, 2) for i in range(3)]
    )


def test_keep_first_preserves_line_in_lowest_id_document(spark):
    rows = [
        (5, "a", "wire story"),
        (3, "b", "wire story"),
        (4, "c", "wire story\nmore"),
    ]
    result_df = remove_boilerplate_lines(
        pages(spark, rows), min_sites=2, keep_first=True
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(3, "wire story"), (4, "more"), (5, "")]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (1, "a", "menu\n\nalone\n"),
        (1, "a", "menu\n\nalone\n"),
        (2, "b", f"{long_text}\n\nmenu"),
    ]
    rows += [
        (3, None, "alone\nmenu"),
        (4, "c", None),
        (5, "d", ""),
        (None, "e", "menu\nalone"),
    ]
    result_df = remove_boilerplate_lines(
        with_conflicting_columns(pages(spark, rows), *RESULT_COLUMNS[2:]), min_sites=2
    )
    assert_extra_columns_unchanged(result_df)
    expected = [(1, "\nalone\n", 4, 1)] * 2 + [
        (2, f"{long_text}\n", 50_002, 1),
        (3, "alone", 2, 1),
    ]
    expected += [(4, None, 0, 0), (5, "", 0, 0), (None, "menu\nalone", 2, 0)]
    assert_same_rows(result_df.select(*RESULT_COLUMNS), expected)


def test_handles_empty_input(spark):
    assert (
        remove_boilerplate_lines(pages(spark, [])).select(*RESULT_COLUMNS).collect()
        == []
    )


def test_removes_large_boilerplate_from_each_row_with_duplicate_id(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(100_000))
    rows = [(1, "a", f"first\n{boilerplate}"), (1, "b", f"{boilerplate}\nlast")]
    result_df = remove_boilerplate_lines(pages(spark, rows), min_sites=2).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(
        result_df, [(1, text, 100_001, 100_000) for text in ("first", "last")]
    )
