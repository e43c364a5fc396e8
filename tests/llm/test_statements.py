"""Tests for job outputs against their reference SQL, run in DuckDB on the sample tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from slopefit.llm import jobs
from slopefit.llm.statements import get_job_sql
from tests.compare import assert_same_rows, collect_tuples

JOBS_WITH_SQL = [
    "benchmark_decontamination",
    "embedding_near_dedup",
    "line_dedup",
    "ngram_jaccard_join",
    "substring_dedup",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("benchmark", "documents", "embeddings"):
            connection.read_parquet(str(Path(sample_dir) / f"{table}.parquet")).to_view(
                table
            )
        expected = pa.table(connection.sql(get_job_sql(name)))
    result_df = getattr(jobs, name)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_tuples(expected))
