"""Tests for the five stages on a corpus with injected defects, and for cluster requirements."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from slopefit.llm import jobs
from slopefit.sources.files import materialize
from slopefit.sources.tables import read_table, create_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    prose,
    with_conflicting_columns,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Follow us for more of the same."


def write_corpus(spark, data_dir: Path, texts: dict, junk=(), items=()) -> str:
    documents = [
        (
            i,
            text,
            ["en", "fr", None][i // 12 % 3],
            f"site{i % 12}",
            text and len(text) or 0,
        )
        for i, text in texts.items()
    ]
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (
            [(i, int(i not in junk)) for i in texts],
            "doc_id long, quality int",
        ),
        "benchmark": (list(enumerate(items)), "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_dataframe(spark, rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = prose(rng, 24)
    texts = {i: prose(rng, rng.randrange(150, 300)) for i in range(400)}
    texts |= {i: f"{texts[i]}\n{FOOTER}" for i in range(20, 60)}
    texts |= {i: texts[i].upper().replace(" ", "!! ") for i in range(300, 400)}
    texts |= {400: None, 401: "", 402: texts[1], 403: texts[2].replace(" ", " new ", 1)}
    texts |= {404: f"{prose(rng, 200)} {benchmark_item}"} | {
        i: texts[3] for i in range(410, 422)
    }
    data_dir = write_corpus(
        spark, tmp_path, texts, junk=range(300, 400), items=[benchmark_item]
    )
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.where("doc_id = 7")),
        "score",
        "n_removed",
        "component_id",
        "rest",
    )

    remaining_ids = set(texts)
    removed_by_stage = [range(300, 402), range(410, 422), [402, 403], [404]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir), "stage"
        )
        remaining_ids -= set(removed_ids)
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    rows = docs_df.collect()
    assert len(rows) == len(remaining_ids) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert [row.doc_id for row in rows if FOOTER in row.text] == [20]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_extra_columns_unchanged(mixed_df)
    sampled_tokens = sum(row.copies * row.n_tokens for row in mixed_df.collect())
    assert sampled_tokens / sum(len(row.text.split()) for row in rows) == pytest.approx(
        0.5, abs=0.1
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert result_df.select("doc_id", "text", "copies").collect() == []


@pytest.mark.filterwarnings("ignore:a target is missed")
@pytest.mark.parametrize("number, kept", [(0, 2), (1, 4), (2, 3), (3, 4), (4, None)])
def test_each_stage_handles_nulls_in_every_column(spark, tmp_path, number, kept):
    rows = [
        (None, "no id", "en", "a", 5),
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
    ]
    docs_df = create_dataframe(
        spark, [*rows, (3, "some plain words", None, None, None)], DOCUMENTS
    )
    actual = corpus_pipeline.STAGES[number][1](
        spark, docs_df, write_corpus(spark, tmp_path, {})
    ).collect()
    assert len(actual) == kept if kept else {row.doc_id for row in actual} <= {3}


@pytest.mark.parametrize(
    "job", [jobs.source_mixing, jobs.benchmark_decontamination, jobs.line_dedup]
)
def test_plans_avoid_python_udfs_and_cross_joins(spark, sample_dir, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(job(spark, sample_dir), "result")
    assert len(plans) > 1
    for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans)


# This script runs in an empty directory, so its workers can't import the package. On its first
# attempt, every task that reads a table emits all of its rows and then fails.
FAILING_TASKS_SCRIPT = """
import sys
root, data_dir, *names = sys.argv[1:]
sys.path.insert(0, root)
from pyspark import TaskContext
from slopefit.llm import jobs
from slopefit.session import build_session
from slopefit.sources.tables import read_table

def failing_once(batches):
    yield from batches
    assert TaskContext.get().attemptNumber() > 0

def unreliable_table(*place):
    table = read_table(*place)
    return table.mapInArrow(failing_once, table.schema)

jobs.read_table = unreliable_table
spark = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "3"})
for name in names:
    getattr(jobs, name)(spark, data_dir).write.parquet(name)
"""


def test_results_match_after_task_retries_on_workers_without_package(
    spark, sample_dir, tmp_path
):
    job_names = ["embedding_near_dedup", "html_extraction", "ngram_jaccard_join"]
    job_names += ["quality_classifier", "substring_dedup"]
    repo_root = Path(corpus_pipeline.__file__).parent
    command = [
        sys.executable,
        "-c",
        FAILING_TASKS_SCRIPT,
        repo_root,
        sample_dir,
        *job_names,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=600
    )
    assert (
        process.returncode == 0 and b"AssertionError" in process.stderr
    ), process.stderr[-3000:]
    for name in job_names:
        expected = collect_tuples(getattr(jobs, name)(spark, sample_dir))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), expected, tolerance=1e-6
        )
