"""Compare job output with expected rows, ignoring row order and floating-point rounding."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from slopefit.statements import sql_statements


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float fields first, so rounding errors can't misalign the compared rows."""
    exact_key = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_key = [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]
    return exact_key, float_key


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual_rows = sorted(collect_tuples(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_statement(
    actual_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Check columns and rows against the job's SQL statement, run by DuckDB on the same files."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*" if path.is_dir() else str(path)
            ).to_view(path.stem)
        expected = pa.table(connection.sql(sql_statements()[job_name]))
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
