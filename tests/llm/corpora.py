"""Helpers for building small test corpora. All words, sites and pages are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.sources.tables import create_dataframe

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra se ti vo wü za".split()
_STOP_WORDS = "a an of the to in and is".split()

# Column names that the operators use internally.
INTERNAL_COLUMNS = "anchor block cell component fact grams hash host line shape size start words".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram repeats."""
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(n_words)]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and paragraphs with a mix of short and long words."""
    words = [
        rng.choice([word, word[:4], rng.choice(_STOP_WORDS)])
        for word in generate_words(rng, n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edited = list(words)
    for i, word in zip(
        rng.sample(range(len(edited)), n_edits), generate_words(rng, n_edits)
    ):
        edited[i] = word
    return edited


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal and output names, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMNS, *output_cols, "odd.name"]}
    )


def assert_extra_columns_unchanged(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    for row in result_df.collect():
        assert {row[name] for name in [*INTERNAL_COLUMNS, "odd.name"]} == {"mine"}


def components_of(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
