"""Tests for license detection and directory-level inheritance. All repositories are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slopefit.llm.license_templates import Template, default_templates
from slopefit.llm.licenses import UNRECOGNIZED, scan_licenses
from slopefit.sources.tables import read_table, create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_extra_columns_unchanged, with_conflicting_columns

OUTPUT_COLUMNS = [
    "own_license",
    "similarity",
    "inherited_license",
    "license_path",
    "license",
]
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def make_files_df(spark, rows):
    return create_dataframe(spark, rows, "repo string, path string, text string")


def longest_text(license_id: str) -> str:
    return max(
        (text for name, text in default_templates() if name == license_id), key=len
    )


def test_each_template_matches_itself(spark):
    templates = default_templates()
    rows = [(name, f"{i}.txt", text) for i, (name, text) in enumerate(templates)]
    actual = scan_licenses(make_files_df(spark, rows)).collect()
    assert all(row.license == row.repo and row.similarity == 1 for row in actual)


def test_detects_headers_despite_comment_markers_and_rewording(spark):
    paragraphs = longest_text("BSD-3-Clause").replace(". ", ".\n *\n * ")
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n * ", paragraphs)
    bsd = f"/* Copyright 2020 Nobody.\n * All rights reserved.\n *\n * {wrapped} */"
    gpl = longest_text("GPL-2.0").replace("This program", "Frobnicator")
    cases = {
        f"{bsd}\nint x;": "BSD-3-Clause",
        f"#!/bin/sh\n# {gpl}\n\nexit 0": "GPL-2.0",
        "x = 1\n// SPDX-License-Identifier: LGPL-2.1-only\ny = 2": "LGPL-2.1",
        "A poem. This work is licenced under CC BY-SA 4.0. The end.": "CC-BY-SA-4.0",
        "Released under the Frobnicator License.": None,
        "You need a license to drive, and permission to park.": None,
    }
    result_df = scan_licenses(
        make_files_df(spark, [("r", f"{i}.c", text) for i, text in enumerate(cases)])
    )
    assert dict(result_df.select("text", "license").collect()) == cases


def test_detects_standalone_license_title_anywhere_in_file(spark):
    cases = [
        ("LICENSE", MIT, "MIT"),
        ("header.py", "# CC BY-NC 4.0\nx = 1", "CC-BY-NC-4.0"),
        (
            "poem.txt",
            "Roses are red\n\nCC BY-NC 4.0\n\nViolets are blue",
            "CC-BY-NC-4.0",
        ),
        ("plain.txt", "A universal remote, version 1.0", "MIT"),
        ("data/LICENSE", "CC0 1.0 Universal", "CC0-1.0"),
        ("data/table.csv", "1,2", "CC0-1.0"),
    ]
    result_df = scan_licenses(
        make_files_df(spark, [("r", path, text) for path, text, _ in cases])
    )
    assert_same_rows(result_df.select("path", "text", "license"), cases)


def test_common_word_does_not_match_license_acronym(spark):
    cases = [
        ("README.md", "## Terms\n\nMIT", "MIT"),
        ("brief.txt", "Wir kommen alle\nmit.", None),
        ("lower.txt", "released under the mit license", "MIT"),
        ("both.txt", "Mit. All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("lib/LICENSE", "mit", "MIT"),
    ]
    result_df = scan_licenses(
        make_files_df(spark, [("r", path, text) for path, text, _ in cases])
    )
    assert_same_rows(result_df.select("path", "text", "license"), cases)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1])
def test_matches_all_passages_at_or_above_threshold(spark, threshold):
    rng = random.Random(0)
    vocab = ["red", "green", "blue", "black"]
    templates = [
        Template("A", "red red red green green green"),
        Template("B", "blue black"),
    ]
    texts = [
        " ".join(rng.choices([*vocab * 2, *"uvwxyz"], k=1 + i % 14))
        for i in range(1000)
    ]
    texts += [f"{text} {extra}" for _, text in templates for extra in ("", "u v w x")]

    def to_unit_vector(text: str) -> Counter:
        log_tf = {word: 1 + math.log(n) for word, n in Counter(text.split()).items()}
        return Counter(
            {word: tf / math.hypot(*log_tf.values()) for word, tf in log_tf.items()}
        )

    def compute_similarity(text: str) -> float | None:
        text_vec = to_unit_vector(text)
        template_vecs = (to_unit_vector(body) for _, body in templates)
        best_score = round(
            max(
                sum(text_vec[word] * vec[word] for word in vocab)
                for vec in template_vecs
            ),
            9,
        )
        return best_score if best_score >= threshold else None

    files_df = make_files_df(
        spark, [("r", str(i), text) for i, text in enumerate(texts)]
    )
    result_df = scan_licenses(files_df, templates, threshold).select(
        "path", "similarity"
    )
    assert_same_rows(
        result_df, [(str(i), compute_similarity(text)) for i, text in enumerate(texts)]
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [Template("A", "license red red green"), Template("B", "license blue")]
    text = "license red green green stranger"
    idf = {"license": math.log(2)}

    def compute_tf_idf(passage: str) -> dict[str, float]:
        counts = Counter(passage.split())
        return {
            word: (1 + math.log(n)) * idf.get(word, math.log(3))
            for word, n in counts.items()
        }

    text_vec = compute_tf_idf(text)
    template_vec = compute_tf_idf(templates[0].text)
    dot_product = sum(text_vec[word] * weight for word, weight in template_vec.items())
    cosine = (
        dot_product
        / math.hypot(*text_vec.values())
        / math.hypot(*template_vec.values())
    )
    actual = scan_licenses(
        make_files_df(spark, [("r", "a", text)]), templates, threshold=0.5
    ).first()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine))


def test_inherits_from_nearest_license_file(spark):
    rng = random.Random(1)
    license_by_text = {MIT: "MIT", APACHE: "Apache-2.0", "Ask us first.": UNRECOGNIZED}

    def random_directory() -> tuple:
        return rng.choice(["big"] * 4 + ["x", "y"]), *rng.choices(
            ["a", "ab", "b"], k=rng.randrange(5)
        )

    license_files = {
        random_directory(): rng.choice(list(license_by_text)) for _ in range(30)
    }
    rows = [
        (repo, "/".join([*dirs, "LICENSE.md"]), text)
        for (repo, *dirs), text in license_files.items()
    ]
    expected = []
    for i in range(300):
        directory, has_own_license = random_directory(), i % 10 == 0
        path = "/".join([*directory[1:], f"license_{i}.py"])
        rows.append(
            (directory[0], path, "# SPDX-License-Identifier: ISC" * has_own_license)
        )
        licensed_ancestors = [
            directory[:depth]
            for depth in range(len(directory), 0, -1)
            if directory[:depth] in license_files
        ]
        inherited = (
            license_by_text[license_files[licensed_ancestors[0]]]
            if licensed_ancestors
            else None
        )
        license_path = (
            "/".join([*licensed_ancestors[0][1:], "LICENSE.md"])
            if licensed_ancestors
            else None
        )
        expected.append(
            (path, inherited, license_path, "ISC" if has_own_license else inherited)
        )
    result_df = scan_licenses(make_files_df(spark, rows)).filter(
        F.col("path").endswith(".py")
    )
    assert_same_rows(result_df.select("path", *OUTPUT_COLUMNS[2:]), expected)


def test_detects_license_lines_in_sample_documents(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    result_df = scan_licenses(
        documents_df.selectExpr("source AS repo", "string(doc_id) AS path", "text")
    )
    markers = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    markers["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    rows = result_df.collect()
    assert {row.license for row in rows} == {None, *markers.values()}
    for row in rows:
        assert row.license in (
            [name for marker, name in markers.items() if marker in row.text] or [None]
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "COPYING", MIT),
        (None, "./src//a.c", None),
        (None, "./src//a.c", None),
    ]
    rows += [
        ("r", None, MIT),
        ("r", "", ""),
        ("r", "long.txt", "words\n" * 200_000 + APACHE),
    ]
    rows += [("r", "old/LICENSE", None), ("r", "old/b.c", ""), ("tie", "c.c", "")]
    rows += [("tie", "LICENSE-1", MIT), ("tie", "LICENSE-2", MIT)]
    result_df = scan_licenses(
        with_conflicting_columns(make_files_df(spark, rows), *OUTPUT_COLUMNS)
    )
    assert_extra_columns_unchanged(result_df)
    assert_same_rows(
        result_df.select("path", "license", "license_path"),
        [
            ("COPYING", "MIT", "COPYING"),
            *[("./src//a.c", "MIT", "COPYING")] * 2,
            (None, None, None),
            ("", None, None),
            ("long.txt", "Apache-2.0", None),
            *(
                (path, UNRECOGNIZED, "old/LICENSE")
                for path in ("old/LICENSE", "old/b.c")
            ),
            *((path, "MIT", "LICENSE-2") for path in ("c.c", "LICENSE-1", "LICENSE-2")),
        ],
    )


def test_handles_empty_input(spark):
    assert (
        scan_licenses(make_files_df(spark, [])).select(*OUTPUT_COLUMNS).collect() == []
    )
